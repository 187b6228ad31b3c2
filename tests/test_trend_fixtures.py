import pytest
from pyspark.sql import functions as F

from panelcast.operators import panel, segments, trend
from panelcast.plans.trend_forecast import breakpoint_year_counts, trend_backtest, trend_forecast
from tests.helpers import CLEAN_SCHEMA, series_rows

KEYS = ["area_name", "series_name"]
# made-up series for the tests
ONE_KINK = [10, 12, 14, 16, 18, 20, 19, 18, 17, 16, 15, 14]
GAPPY_PERIODS = [p for p in range(1990, 2008) if p not in (1994, 2003)]
GAPPY = [100, 101, 111, 120, 129, 139, 141, 136, 132, 134, 136, 137, 140, 143, 151, 157]


def _series(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA).select(*KEYS, "period", "value")


def _gappy(spark, area="G"):
    rows = [(area, "S.1", p, "S", float(v)) for p, v in zip(GAPPY_PERIODS, GAPPY)]
    return _series(spark, rows)


def _bounds(spark, series, min_length):
    idx = panel.index_series(series)
    top = segments.top_breaks(segments.break_scores(idx), max_breaks=5)
    b = segments.segment_bounds(top, panel.series_extent(series), min_length=min_length)
    return sorted((r.segment, r.start_idx, r.end_idx) for r in b.collect())


def test_one_kink_scores_and_bounds(spark):
    s = _series(spark, series_rows(ONE_KINK, 1990))
    scores = {r.idx: r.score for r in segments.break_scores(panel.index_series(s)).collect()}
    assert scores[6] == 3 and all(v == 0 for k, v in scores.items() if k != 6)
    top = segments.top_breaks(segments.break_scores(panel.index_series(s))).collect()
    assert sorted(r.idx for r in top) == [2, 3, 4, 5, 6]
    for m in (2, 3):
        assert _bounds(spark, s, m) == [(0, 0, 6), (1, 6, 12)]


def test_one_kink_models_and_forecast(spark):
    s = _series(spark, series_rows(ONE_KINK, 1990))
    out = {r.period: r for r in trend_forecast(s, KEYS, 2003).collect()}
    assert len(out) == 14
    assert out[1990].segment == 0 and out[1996].segment == 1
    assert out[1990].estimate == pytest.approx(2 * 1990 - 3970)
    assert out[2001].estimate == pytest.approx(-2001 + 2015)
    assert out[2002].kind == "forecast" and out[2002].estimate == pytest.approx(13)
    assert out[2003].estimate == pytest.approx(12) and out[2003].observed is None
    for end in (2001, 1995):
        rows = trend_forecast(s, KEYS, end).collect()
        assert len(rows) == 12 and all(r.kind == "history" for r in rows)


@pytest.mark.parametrize(
    "min_length,expected",
    [
        (3, [(0, 2, 1, -1890), (2, 9, 3.434783, -6725.130435), (9, 16, 3.013699, -5895.589041)]),
        (2, [(0, 2, 1, -1890), (2, 7, 6.046512, -11932.372093), (7, 9, -4, 8128),
             (9, 14, 1.686047, -3238.139535), (14, 16, 6, -11885)]),
    ],
)
def test_gaps_and_pruning(spark, min_length, expected):
    s = _gappy(spark)
    scores = [r.score for r in segments.break_scores(panel.index_series(s)).orderBy("idx").collect()]
    assert scores == [9, 1, 0, 1, 8, 7, 1, 6, 0, 1, 2, 0, 5, 2]
    bounds = _bounds(spark, s, min_length)
    assert [(b[1], b[2]) for b in bounds] == [(e[0], e[1]) for e in expected]
    frame = segments.segment_frame(s, KEYS, 5, min_length)
    models = sorted(trend.fit_segments(frame).collect(), key=lambda r: r.segment)
    for m, (start, end, slope, intercept) in zip(models, expected):
        assert m.n == end - start
        assert m.slope == pytest.approx(slope, abs=1e-6)
        assert m.intercept == pytest.approx(intercept, abs=1e-5)
    fc = {r.period: r.estimate for r in trend_forecast(s, KEYS, 2009, 5, min_length).collect()
          if r.kind == "forecast"}
    want = {3: (155.917808, 158.931507), 2: (163, 169)}[min_length]
    assert fc[2008] == pytest.approx(want[0], abs=1e-5) and fc[2009] == pytest.approx(want[1], abs=1e-5)


def test_degenerate_series_do_not_affect_each_other(spark):
    rows = []
    rows += series_rows([5], 2000, area="one")
    rows += series_rows([5, 7], 2000, area="two")
    rows += series_rows([5, 7, 12], 2000, area="three")
    rows += series_rows([4] * 10, 2000, area="flat")
    rows += series_rows([None, None], 2000, area="empty")
    s = _series(spark, rows)
    out = trend_forecast(s, KEYS, 2003).collect()
    by_area = {}
    for r in out:
        by_area.setdefault(r.area_name, {})[r.period] = r
    assert "empty" not in by_area
    assert all(r.estimate is None for r in by_area["one"].values())
    assert by_area["two"][2002].estimate == pytest.approx(9)
    assert by_area["three"][2003].estimate == pytest.approx(15)
    flat = by_area["flat"]
    assert sorted({r.segment for r in flat.values()}) == [0, 1]
    assert all(r.estimate == pytest.approx(4) for r in flat.values())
    assert _bounds(spark, s.filter(F.col("area_name") == "flat"), 3) == [(0, 0, 6), (1, 6, 10)]
    assert _bounds(spark, s.filter(F.col("area_name") == "one"), 3) == [(0, 0, 1)]


def test_fused_pass_agrees_with_step_operators(spark):
    s = _gappy(spark).unionByName(_series(spark, series_rows(ONE_KINK, 1990, area="K")))
    for m in (2, 3):
        idx = panel.index_series(s)
        top = segments.top_breaks(segments.break_scores(idx))
        bounds = segments.segment_bounds(top, panel.series_extent(s), min_length=m)
        assigned = {(r.area_name, r.period): r.segment for r in segments.assign_segments(idx, bounds).collect()}
        fused = {(r.area_name, r.period): r.segment for r in segments.segment_frame(s, KEYS, 5, m).collect()}
        assert assigned == fused


def test_backtest_holds_out_last_points(spark):
    s = _series(spark, series_rows(ONE_KINK, 1990)).unionByName(
        _series(spark, series_rows([1, 2, 3, 4], 1990, area="short")))
    rows = sorted(trend_backtest(s, KEYS, holdout=3).collect(), key=lambda r: r.period)
    assert [r.period for r in rows] == [1999, 2000, 2001]
    # fit on 1990..1998 gives the falling segment from 1996: y = -x + 2015
    assert [r.forecast for r in rows] == pytest.approx([16, 15, 14])
    assert [r.observed for r in rows] == [16, 15, 14]


def test_breakpoint_years(spark):
    s = _series(spark, series_rows(ONE_KINK, 1990, area="a")).unionByName(
        _series(spark, series_rows(ONE_KINK, 1990, area="b")))
    rows = breakpoint_year_counts(s).collect()
    assert [(r.series_name, r.period, r.n_series) for r in rows] == [("S", 1996, 2)]
