"""Properties of the segmentation, fits, interpolation and headcounts, against brute force."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from panelcast.operators import segments
from panelcast.plans.trend_forecast import trend_forecast

KEYS = ["area_name", "series_name"]
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

series_st = st.lists(
    st.tuples(st.integers(1972, 2007), st.integers(-1000, 1000)), min_size=1, max_size=36,
    unique_by=lambda t: t[0],
)


def _reference_segments(ys, max_breaks=5, min_length=3):
    """The segmentation rules written out as a plain loop."""
    n = len(ys)
    scores = [(abs((ys[i - 2] - ys[i - 1]) - (ys[i - 1] - ys[i])), i) for i in range(2, n)]
    cands = sorted(i for _, i in sorted(scores, key=lambda t: (-t[0], t[1]))[:max_breaks])
    bounds = [0] + cands + [n]
    kept = [b for j, b in enumerate(bounds) if b == 0 or b == n or bounds[j + 1] - b >= min_length]
    seg = []
    for s, (lo, hi) in enumerate(zip(kept, kept[1:])):
        seg += [s] * (hi - lo)
    return seg


def _frame(spark, pts):
    pts = sorted(pts)
    rows = [("A", "S", p, float(v)) for p, v in pts]
    return spark.createDataFrame(rows, "area_name string, series_name string, period int, value double"), pts


@SETTINGS
@given(pts=series_st, min_length=st.integers(2, 4))
def test_segments_match_brute_force_and_cover_once(spark, pts, min_length):
    df, pts = _frame(spark, pts)
    got = sorted((r.idx, r.segment) for r in segments.segment_frame(df, KEYS, 5, min_length).collect())
    assert [i for i, _ in got] == list(range(len(pts)))
    assert [s for _, s in got] == _reference_segments([v for _, v in pts], 5, min_length)


@SETTINGS
@given(pts=series_st)
def test_fits_match_polyfit_and_residuals_sum_to_zero(spark, pts):
    df, pts = _frame(spark, pts)
    rows = segments.segment_frame(df, KEYS).collect()
    by_seg = {}
    for r in rows:
        by_seg.setdefault(r.segment, []).append(r)
    for seg_rows in by_seg.values():
        x = np.array([r.period for r in seg_rows], dtype=float)
        y = np.array([r.value for r in seg_rows], dtype=float)
        if len(x) == 1:
            assert seg_rows[0].slope is None and seg_rows[0].intercept is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert seg_rows[0].slope == pytest.approx(slope, abs=1e-6, rel=1e-6)
        fitted = seg_rows[0].intercept + seg_rows[0].slope * x
        assert abs(float(np.sum(y - fitted))) < 1e-5 * max(1.0, float(np.abs(y).sum()))


@SETTINGS
@given(slope=st.integers(-50, 50), intercept=st.integers(-1000, 1000), n=st.integers(2, 30))
def test_straight_line_is_recovered(spark, slope, intercept, n):
    pts = [(1980 + i, intercept + slope * i) for i in range(n)]
    df, _ = _frame(spark, pts)
    out = trend_forecast(df, KEYS, 1980 + n + 2).collect()
    for r in out:
        assert r.estimate == pytest.approx(intercept + slope * (r.period - 1980), abs=1e-6)


def test_result_does_not_depend_on_order_or_partitions(spark):
    rows = [("A", "S", 1990 + i, float((i * 7919) % 31)) for i in range(30)]
    rows += [("B", "S", 1990 + i, float((i * 104729) % 17)) for i in range(25)]
    schema = "area_name string, series_name string, period int, value double"
    base = sorted(tuple(r) for r in trend_forecast(spark.createDataFrame(rows, schema), KEYS).collect())
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(7)
    assert sorted(tuple(r) for r in trend_forecast(shuffled, KEYS).collect()) == base
    alone = spark.createDataFrame([r for r in rows if r[0] == "A"], schema)
    assert sorted(tuple(r) for r in trend_forecast(alone, KEYS).collect()) == [r for r in base if r[0] == "A"]
