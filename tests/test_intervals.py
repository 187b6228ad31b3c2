"""Forecast intervals against a plain least-squares computation."""

import numpy as np
import pytest

from panelcast.functions.stats import T_975, t_quantile_975
from panelcast.plans.trend_forecast import trend_forecast_intervals
from tests.helpers import CLEAN_SCHEMA

KEYS = ["area_name", "series_name"]


def test_t_quantiles(spark):
    df = spark.range(1, 201).selectExpr("cast(id as int) as df")
    got = {r.df: r.t for r in df.select("df", t_quantile_975(df["df"]).alias("t")).collect()}
    assert got[1] == pytest.approx(12.706205) and got[30] == pytest.approx(2.042272)
    # beyond the table: known values of the 0.975 quantile
    for d, t in ((40, 2.021075), (60, 2.000298), (120, 1.979930), (200, 1.971896)):
        assert got[d] == pytest.approx(t, abs=2e-5)
    assert all(a >= b for a, b in zip([got[d] for d in range(1, 201)], [got[d] for d in range(2, 201)]))
    assert len(T_975) == 30


def test_interval_matches_least_squares(spark):
    # one straight-ish series with noise, long enough to stay one segment at the end
    rng = np.random.default_rng(7)
    years = np.arange(1990, 2008)
    values = 3.0 * (years - 1990) + 50 + rng.normal(0, 0.5, len(years))
    rows = [("A", "S.1", int(y), "S", float(v)) for y, v in zip(years, values)]
    rows += [("one", "S.1", 2000, "S", 1.0)]
    s = spark.createDataFrame(rows, CLEAN_SCHEMA).select(*KEYS, "period", "value")
    out = {(r.area_name, r.period): r for r in trend_forecast_intervals(s, KEYS, 2010).collect()}
    assert all(out[("one", p)].lower is None for p in range(2001, 2011))
    r = out[("A", 2010)]
    from panelcast.operators.segments import segment_frame

    seg = [x.segment for x in segment_frame(s.filter("area_name = 'A'"), KEYS).orderBy("period").collect()]
    mask = np.array(seg) == seg[-1]
    x, y = years[mask].astype(float), values[mask]
    b, a = np.polyfit(x, y, 1)
    n = len(x)
    resid = y - (a + b * x)
    s2 = float(resid @ resid) / (n - 2)
    half = T_975[n - 3] * np.sqrt(s2 * (1 + 1 / n + (2010 - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum()))
    assert r.n_fit == n
    assert r.estimate == pytest.approx(a + b * 2010, rel=1e-9)
    assert r.lower == pytest.approx(a + b * 2010 - half, rel=1e-7)
    assert r.upper == pytest.approx(a + b * 2010 + half, rel=1e-7)
