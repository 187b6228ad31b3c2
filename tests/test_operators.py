"""Operators used outside the fused pipelines, and the stored-panel sinks."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import panel, revisions, segments, trend
from panelcast.plans import ingest as ingest_plan
from panelcast.sources import panel_store
from tests.helpers import CLEAN_SCHEMA, series_rows

KEYS = ["area_name", "series_name"]
ONE_KINK = [10, 12, 14, 16, 18, 20, 19, 18, 17, 16, 15, 14]


def _series(spark):
    rows = series_rows(ONE_KINK, 1990) + series_rows([5], 2000, area="one")
    return spark.createDataFrame(rows, CLEAN_SCHEMA).select(*KEYS, "period", "value")


def _segmented(s):
    idx = panel.index_series(s)
    bounds = segments.segment_bounds(segments.top_breaks(segments.break_scores(idx)), panel.series_extent(s))
    return segments.assign_segments(idx, bounds)


def test_join_based_fit_extrapolate_and_fitted(spark):
    s = _series(spark)
    seg = _segmented(s)
    models = trend.fit_segments(seg)
    fitted = {(r.area_name, r.period): r.fitted for r in trend.fitted_values(seg, models).collect()}
    assert fitted[("A", 1990)] == pytest.approx(10) and fitted[("A", 2001)] == pytest.approx(14)
    assert fitted[("one", 2000)] is None
    ext = {(r.area_name, r.period): r for r in trend.extrapolate(models, panel.series_extent(s), KEYS, 2003).collect()}
    assert sorted(ext) == [("A", 2002), ("A", 2003), ("one", 2001), ("one", 2002), ("one", 2003)]
    assert ext[("A", 2002)].estimate == pytest.approx(13) and ext[("A", 2002)].segment == 1
    assert ext[("one", 2001)].estimate is None
    stats = {r.segment: r for r in trend.segment_stats(seg.filter(F.col("area_name") == "A")).collect()}
    assert stats[0].sxy / stats[0].sxx == pytest.approx(2)
    assert stats[1].mean_y - (stats[1].sxy / stats[1].sxx) * stats[1].mean_x == pytest.approx(2015)


def test_select_order_and_clean_text_values(spark):
    rows = [("A", "S.1", 1990 + i, "S", str(v)) for i, v in enumerate([3, "..", 5, " 6 ", "7,0"])]
    text_panel = spark.createDataFrame(rows, "area_name string, series_code string, period int, series_name string, value string")
    clean = revisions.clean_values(text_panel)
    assert sorted((r.period, r.value) for r in clean.collect()) == [(1990, 3.0), (1992, 5.0), (1993, 6.0)]
    assert revisions.clean_values(text_panel, drop_missing=False).count() == 5
    chosen = panel.select_series(clean, entities=["A"], series=["S"], start=1991, end=1993)
    assert sorted(r.period for r in chosen.collect()) == [1992, 1993]
    head = panel.ordered_series(clean, limit=2).collect()
    assert sorted((r.pos, r.period) for r in head) == [(0, 1990), (1, 1992)]


def test_panel_store_round_trip_and_ingest_rerun(spark, tmp_path):
    long = spark.createDataFrame(
        [("A", "S.1", "S", 1990, 1.0), ("A", "S.1", "S", 1991, None), ("B", "T.2", "T", 1990, 2.5)],
        "area_name string, series_code string, series_name string, period int, value double")
    path = str(tmp_path / "panel")
    panel_store.write_panel(long, path, partition_by=["series_code"])
    back = panel_store.read_panel(spark, path)
    assert sorted(tuple(r[c] for c in long.columns) for r in back.collect()) == sorted(tuple(r) for r in long.collect())
    assert "PartitionFilters: [isnotnull(series_code" in back.filter(F.col("series_code") == "T.2")._jdf.queryExecution().executedPlan().toString()
    lines = spark.createDataFrame(
        [("f.csv", 1, "h"), ("f.csv", 2, "0," + ",".join(["1.5"] * 36) + ",A,S.1,S"), ("f.csv", 3, "bad line")],
        "file_name string, line_no int, line string")
    out = str(tmp_path / "ingest")
    for _ in range(2):
        result = ingest_plan.ingest(lines, out)
    assert ingest_plan.read_ingested(spark, result).count() == 36
    assert spark.read.parquet(result.quarantine_path).count() == 1


def test_ingest_files_from_a_folder(spark, tmp_path):
    folder = tmp_path / "bulk"
    folder.mkdir()
    header = "row," + ",".join(f"Y{y}" for y in range(1972, 2008)) + ",Area,Code,Name"
    good = "0," + ",".join(["2.5"] * 35 + [".."]) + ',"Borea, Rep.",B.2,"Output, ""real"""'
    # made-up files: one with a cut-short line and carriage returns, one repeating a line
    (folder / "a.csv").write_text("\r\n".join([header, good, "1,2,3"]) + "\r\n")
    (folder / "b.csv").write_text("\n".join([header, good]) + "\n")
    result = ingest_plan.ingest_files(spark, str(folder), str(tmp_path / "out"))
    panel = ingest_plan.read_ingested(spark, result).collect()
    assert len(panel) == 36
    assert {r.area_name for r in panel} == {"Borea, Rep."} and {r.series_name for r in panel} == {'Output, "real"'}
    assert sum(r.value is None for r in panel) == 1
    bad = spark.read.parquet(result.quarantine_path).collect()
    assert [(r.file_name, r.line_no, r.line) for r in bad] == [("a.csv", 3, "1,2,3")]


def test_line_numbers_survive_small_splits(spark, tmp_path):
    from panelcast.sources import wide_csv

    folder = tmp_path / "many"
    folder.mkdir()
    expected = []
    for f in range(3):
        # made-up text lines of varying length, some with carriage returns and empty lines
        lines = [f"file{f} line {i} " + "x" * (i * 7 % 23) + ("\r" if i % 5 == 0 else "") for i in range(1, 120)]
        lines[10] = ""
        (folder / f"part{f}.csv").write_text("\n".join(lines) + "\n")
        expected += [(f"part{f}.csv", i + 1, t) for i, t in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = wide_csv.read_wide_files(spark, str(folder))
        assert df.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(expected)


def test_series_extent_with_gaps(spark):
    rows = series_rows([5, None, 7, 8], 1990) + series_rows([1], 2004, area="B")
    extent = panel.series_extent(spark.createDataFrame(rows, CLEAN_SCHEMA), ["area_name"])
    found = {tuple(r) for r in extent.select("area_name", "n_obs", "first_period", "last_period", "first_forecast").collect()}
    assert found == {("A", 3, 1990, 1993, 1994), ("B", 1, 2004, 2004, 2005)}
