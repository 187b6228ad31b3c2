"""Panels that are stored once, extended by later records and read by every analysis."""

import os

import pytest

from panelcast.operators import panel, revisions
from panelcast.plans import ingest, panel_jobs, poverty_jobs, trend_jobs
from panelcast.sources import panel_store, tables
from tests.oracle import assert_same


def test_upsert_replaces_superseded_rows(spark, data_dir, tmp_path):
    feed = tables.observations(spark, os.path.join(data_dir, "odd"))
    path = str(tmp_path / "panel")
    releases = [row.release for row in feed.select("release").distinct().orderBy("release").collect()]
    # the newest release first: older records that come later must not win
    panel_jobs.upsert_panel(feed.filter(feed["release"] == releases[-1]), path)
    panel_jobs.upsert_panel(feed.filter(feed["release"] != releases[-1]), path)
    panel_jobs.upsert_panel(feed, path)
    stored = panel_jobs.load_current_panel(spark, path)
    assert assert_same(stored, revisions.current_panel(feed).toPandas())


def test_analyses_agree_on_feed_and_stored_panel(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    both = poverty_jobs.stored_panel_analyses(spark, root).cache()
    keys = ["area_name", "series_name", "period", "kind", "estimate"]
    assert assert_same(both.filter("analysis = 'trend'").select(keys),
                       trend_jobs.trend_forecast(spark, root).select(keys).toPandas())
    keys = ["area_name", "period", "kind"]
    assert assert_same(both.filter("analysis = 'poverty'").selectExpr(*keys, "estimate as headcount_pct"),
                       poverty_jobs.poverty_forecast(spark, root).select(*keys, "headcount_pct").toPandas())


def test_incomplete_version_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    assert panel_store.published(spark, path) is None
    panel_store.publish(spark.range(3), path)
    kept = panel_store.publish(spark.range(5), path)
    os.makedirs(os.path.join(path, "version-00000009-stopped"))
    assert panel_store.published(spark, path) == kept
    assert spark.read.parquet(kept).count() == 5


def test_second_ingest_replaces_the_first(spark, tmp_path):
    def lines(*values):
        rows = [("a.csv", 1, "header")]
        rows += [("a.csv", i + 2, ",".join(["x", v, *[""] * 35, "Area", "C.1", "Name"])) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "file_name string, line_no int, line string")

    ingest.ingest(lines("1", "2"), str(tmp_path))
    ingest.ingest(lines("3"), str(tmp_path))
    stored = spark.read.parquet(panel_store.published(spark, str(tmp_path / "panel")))
    assert [row.value for row in stored.filter("value is not null").collect()] == [3.0]


def test_backfill(spark):
    clean = spark.createDataFrame([("A", "C", 2000, "Feed", 1.0), ("A", "C", 2001, "Feed", 2.0)],
                                  "area_name string, series_code string, period int, series_name string, value double")
    bulk = spark.createDataFrame(
        [("b", 2, "A", "C", "Late", 2001, 7.0), ("a", 9, "A", "C", "Bulk", 2001, 5.0),
         ("a", 3, "A", "C", "Bulk", 2002, None), ("a", 4, "A", "C", "Bulk", 2003, 6.0)],
        "file_name string, line_no int, area_name string, series_code string, series_name string, period int, value double")
    got = sorted(tuple(row)[2:] for row in panel.backfill(clean, bulk).collect())
    assert got == [(2000, "Feed", 1.0, "feed", None), (2001, "Feed", 2.0, "feed", 5.0), (2003, "Bulk", 6.0, "bulk", 6.0)]


def test_segment_break_summary(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    bounds = trend_jobs.segment_bounds(spark, root).toPandas()
    bounds["length"] = bounds["end_idx"] - bounds["start_idx"]
    want = bounds.groupby(["area_name", "series_name"])["length"].agg(["sum", "count", "mean"]).reset_index()
    want["count"] -= 1
    want.columns = ["area_name", "series_name", "n_obs", "n_breaks", "mean_segment_length"]
    assert assert_same(trend_jobs.segment_break_summary(spark, root), want)
