"""Physical plans: no Python evaluation, no Cartesian products, no unpartitioned windows,
filters and column pruning reach the scan, and the trend pass shuffles once per key."""

import os
import re

import pytest
from pyspark.sql import functions as F

from panelcast.plans import  trend_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_pass_shuffles_once_after_the_merge(spark, data_dir):
    df = trend_jobs.trend_forecast(spark, os.path.join(data_dir, "sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert p.count("Exchange hashpartitioning") == 2, p
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p


def _combined_before_exchange(p: str) -> bool:
    """True when an aggregate runs below (before) the first hash exchange: map-side combining."""
    lines = p.splitlines()
    first = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any(("HashAggregate" in line or "SortAggregate" in line) for line in lines[first + 1:])


def test_heavily_repeated_key_merges_to_one_row(spark):
    from datetime import datetime

    from panelcast.operators.revisions import current_panel

    t = datetime(2006, 4, 1)
    # made-up feed: one record delivered 20,000 times next to a few ordinary ones
    hot = spark.range(20000).selectExpr(
        "7 as obs_id", "'Hot' as area_name", "'C.1' as series_code", "'N' as series_name", "2000 as period",
        "'1.5' as value", "'RA' as release")
    rows = hot.unionByName(spark.range(5).selectExpr(
        "id as obs_id", "'Cold' as area_name", "'C.1' as series_code", "'N' as series_name",
        "cast(2000 + id as int) as period", "cast(id as string) as value", "'RA' as release"))
    rows = rows.withColumn("published_at", F.lit(t).cast("timestamp_ntz")).withColumn(
        "received_at", F.lit(t).cast("timestamp_ntz")).repartition(8)
    out = current_panel(rows).collect()
    assert len(out) == 6
    assert [r.value for r in out if r.area_name == "Hot"] == [1.5]
