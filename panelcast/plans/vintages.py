"""Comparing forecasts made from different vintages of the panel.

The panel as known at an earlier instant and the current panel come out of one
aggregate over the feed: the earlier winner is the maximum over only the
records received by then (``max_by`` skips rows whose ordering is null). Both
vintages are stacked with a ``vintage`` column and forecast in a single trend
pass partitioned by series, so the feed is scanned and shuffled once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_number
from panelcast.operators.revisions import PANEL_KEY, as_of_timestamp, by_key, winner_order
from panelcast.plans.trend_forecast import trend_summary

SERIES = ["area_name", "series_name"]
RECORDS = 50_000  # per task; a series is sorted in each of its versions


def vintage_series(observations: DataFrame, as_of: str | datetime) -> DataFrame:
    """Clean series rows of both vintages: ``area_name, series_name, vintage, period, value``.

    ``vintage`` is ``then`` for the panel as known at ``as_of`` and ``now`` for the
    current panel.
    """
    known = F.col("received_at") <= as_of_timestamp(as_of)
    record = F.struct("series_name", "value")
    merged = by_key(observations).groupBy(*PANEL_KEY).agg(
        F.max_by(record, winner_order()).alias("_now"),
        F.max_by(F.when(known, record), F.when(known, winner_order())).alias("_then"),
    )
    now = F.struct(F.lit("now").alias("vintage"), F.col("_now.series_name").alias("series_name"),
                   parse_number("_now.value").alias("value"))
    then = F.struct(F.lit("then").alias("vintage"), F.col("_then.series_name").alias("series_name"),
                    parse_number("_then.value").alias("value"))
    both = F.when(F.col("_then").isNull(), F.array(now)).otherwise(F.array(now, then))
    rows = merged.select("area_name", "period", F.explode(both).alias("_v")).select(
        "area_name", "_v.series_name", "_v.vintage", "period", "_v.value"
    )
    return rows.filter(F.col("value").isNotNull())


def forecast_vintage_change(observations: DataFrame, as_of: str | datetime, predict_end=2015,
                            max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Per series known at both vintages: the trend forecast at ``predict_end`` then and now.

    ``change`` is the current forecast minus the earlier one; forecasts are null
    where a vintage's last observation is not before ``predict_end`` or its last
    segment has one point.
    """
    series = vintage_series(observations, as_of).repartition(*SERIES)
    summary = trend_summary(series, [*SERIES, "vintage"], predict_end, max_breaks, min_length)

    def pick(col: str, vintage: str):
        return F.max(F.when(F.col("vintage") == vintage, F.col(col)))

    per_series = summary.groupBy(*SERIES).agg(
        pick("n_obs", "then").alias("n_obs_then"),
        pick("n_obs", "now").alias("n_obs_now"),
        pick("forecast_end", "then").alias("forecast_then"),
        pick("forecast_end", "now").alias("forecast_now"),
        F.count("*").alias("_vintages"),
    )
    return per_series.filter(F.col("_vintages") == 2).select(
        *SERIES, "n_obs_then", "n_obs_now", "forecast_then", "forecast_now",
        (F.col("forecast_now") - F.col("forecast_then")).alias("change"),
    )


def series_versions(observations: DataFrame, parts: int = 1) -> DataFrame:
    """Clean series as they were after each release that changed them: ``area_name, series_name, at, until, period, value``.

    ``at`` is the publication that made the version, ``until`` the one that ended it (null for the latest). A value is
    repeated only for versions of its own series, so a release costs as much as the series that it touches.
    Series are dealt into ``parts`` partitions.
    """
    won = F.max_by(F.struct("series_name", parse_number("value").alias("value")), F.struct("received_at", "obs_id"))
    steps = by_key(observations).groupBy(*PANEL_KEY, "published_at").agg(won.alias("_r"))
    by_time = Window.partitionBy(*PANEL_KEY).orderBy("published_at")
    steps = steps.withColumn("_before", F.lag("_r").over(by_time)).where(~F.col("_r").eqNullSafe(F.col("_before")))
    values = steps.select("area_name", "_r.series_name", "period", "_r.value", F.col("published_at").alias("_from"),
                          F.lead("published_at").over(by_time).alias("_to")).where("value is not null").repartition(parts, *SERIES)
    changes = F.collect_set(F.col("_from")).over(Window.partitionBy(*SERIES))
    ends = F.collect_set(F.col("_to")).over(Window.partitionBy(*SERIES))
    values = values.withColumn("_times", F.array_sort(F.array_union(changes, ends)))
    current = F.filter("_times", lambda t: (t >= F.col("_from")) & (F.col("_to").isNull() | (t < F.col("_to"))))
    return values.select(*SERIES, "period", "value", "_times", F.explode(current).alias("at")).select(
        *SERIES, "at", F.array_min(F.filter("_times", lambda t: t > F.col("at"))).alias("until"), "period", "value")


def forecast_stability(observations: DataFrame, predict_end: int = 2015, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Per series, how much its forecast for ``predict_end`` moved from publication to publication.

    Every publication counts, also those that left the series as it was. A series has no forecast while it has fewer
    than two values or one for ``predict_end`` or later.
    """
    releases = observations.groupBy("published_at").count().collect()
    times, records = [row[0] for row in releases], sum(row[1] for row in releases)
    published = F.array(*[F.lit(time).cast("timestamp_ntz") for time in times]) if times else F.array().cast("array<timestamp_ntz>")
    # the end of a version is the same on all its rows, so it may be part of the key
    versions = trend_summary(series_versions(observations, 1 + records // RECORDS), [*SERIES, "at", "until"], predict_end, max_breaks, min_length)
    held = F.size(F.filter(published, lambda t: (t >= F.col("at")) & (F.col("until").isNull() | (t < F.col("until")))))
    found = versions.where("n_obs >= 2 and forecast_end is not null").withColumn("_held", held)
    moved = found.groupBy(*SERIES).agg(
        F.sum("_held").cast("long").alias("n_forecasts"), F.min("forecast_end").alias("min_estimate"),
        F.max("forecast_end").alias("max_estimate"), F.max_by("forecast_end", "at").alias("last_estimate"))
    low, high, last = F.col("min_estimate"), F.col("max_estimate"), F.col("last_estimate")
    spread = F.when(last == 0, None).when(high - low <= 1e-6 * F.greatest(F.abs(low), F.abs(high)), 0.0).otherwise(100 * (high - low) / F.abs(last))
    return moved.withColumn("spread_pct", spread)
