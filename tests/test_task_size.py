"""What a task sorts must not grow with the table: plans and partitions, on small made-up records."""

import re
from datetime import datetime

import pytest

from panelcast.operators.revisions import current_panel, deal_out, panel_as_of, panel_history
from panelcast.plans import panel_jobs, trend_jobs
from panelcast.plans.panel_jobs import load_series_in_parts
from panelcast.plans.vintages import series_versions
from panelcast.sources import tables
from panelcast.sources.wide_csv import panel_from_distinct_lines
from tests.test_quality_fixtures import OBS_SCHEMA


def feed(spark):
    at = datetime(2006, 4, 1)
    return spark.createDataFrame([(i, f"A{i % 9}", "C.1", "Name", 1980 + i // 9, str(i), "RA", at, at) for i in range(90)], OBS_SCHEMA)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_merged_after_they_are_dealt_out(spark):
    """Nothing is sorted below the exchange, where a task holds a whole input split."""
    above, below = plan_of(current_panel(feed(spark))).split("Exchange")
    assert "Sort" in above and "Sort" not in below


def test_series_versions_are_dealt_into_parts(spark):
    versions = series_versions(feed(spark), 7)
    assert versions.rdd.getNumPartitions() == 7 and versions.count() == 90


def test_parts_follow_the_number_of_records(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "observations.parquet"))
    series = load_series_in_parts(spark, str(tmp_path), records=20)
    assert series.rdd.getNumPartitions() == 5 and series.count() == 90


def test_many_records_are_dealt_into_more_partitions(spark):
    dealt = deal_out(feed(spark), "area_name", "period", most=5)
    assert dealt.rdd.getNumPartitions() == 18 and dealt.count() == 90


def test_a_merge_of_many_records_has_a_fixed_number_of_partitions(spark):
    """Spark would join partitions until each is as large as its settings allow, whatever the records in it."""
    many = spark.range(400_001).selectExpr("id", "cast(id as string) as name")
    assert "REPARTITION_BY_NUM" in plan_of(deal_out(many, "name"))
    assert "REPARTITION_BY_COL" in plan_of(deal_out(many.limit(9), "name"))


def test_latest_values_are_found_where_records_were_merged(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "observations.parquet"))
    latest = panel_jobs.latest_values(spark, str(tmp_path))
    assert plan_of(latest).count("Exchange") == 1
    assert {(r.area_name, r.period, r.value) for r in latest.collect()} == {(f"A{i}", 1989, 81.0 + i) for i in range(9)}


def test_a_merge_sorts_by_a_number_first(spark):
    """Names are slow to compare; the result holds the same rows, also for years below zero."""
    at = datetime(2006, 4, 1)
    rows = [(i, "A", "C.1", "Name", i % 3 - 1, str(i), "RA", at, at) for i in range(9)]
    merged = panel_as_of(spark.createDataFrame(rows, OBS_SCHEMA), at)
    assert re.search(r"Sort \[_\w+#\d+L ASC", plan_of(merged))
    assert sorted((r.period, r.value) for r in merged.collect()) == [(-1, 6.0), (0, 7.0), (1, 8.0)]


@pytest.mark.parametrize("job", [
    trend_jobs.forecast_accuracy_by_series,
    panel_jobs.growth_rates,
    panel_jobs.indicator_correlations,
    panel_jobs.latest_values,
    trend_jobs.optimal_segments,
    panel_jobs.ordered_series_head,
    panel_jobs.panel_as_of,
    lambda spark, root: panel_history(tables.observations(spark, root)),
    trend_jobs.segment_assignment,
])
def test_records_are_dealt_out_by_area_and_indicator(spark, data_dir, job):
    dealt = r"hashpartitioning\(area_name#\d+, series_code#\d+, \d+\), REPARTITION_BY_"
    assert re.search(dealt, plan_of(job(spark, f"{data_dir}/sf0.001")))


@pytest.mark.parametrize("job", [
    panel_jobs.gap_filled_panel, panel_jobs.growth_rates, panel_jobs.ordered_series_head,
    trend_jobs.break_scores, trend_jobs.optimal_segments, trend_jobs.segment_assignment])
def test_series_are_sorted_in_parts(spark, tmp_path, job):
    feed(spark).write.parquet(str(tmp_path / "observations.parquet"))
    assert "REPARTITION_BY_NUM" in plan_of(job(spark, str(tmp_path)))


def test_distinct_lines_become_a_panel_without_a_shuffle(spark):
    line = "0," + ",".join(["1"] * 36) + ",A,C.1,Name"
    panel = panel_from_distinct_lines(spark.createDataFrame([("a.csv", 2, line)], "file_name string, line_no int, line string"))
    assert panel.count() == 36 and "Exchange" not in plan_of(panel)
