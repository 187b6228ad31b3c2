"""Data-quality checks on the revision feed, the bulk files and the requests.

Each check is a grouped aggregate or an anti/semi join keyed by what it checks.
Exact distinct counts are computed as two grouped aggregates (first per
distinct value, then per group), which both combine partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import is_number
from panelcast.session import broadcast_if_small, checkpointed


def duplicate_records(observations: DataFrame) -> DataFrame:
    """``obs_id`` values delivered more than once, with their number of copies."""
    return observations.groupBy("obs_id").agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)


def unparseable_values(observations: DataFrame) -> DataFrame:
    """Distinct records whose value text is present but not a number by the number rule."""
    bad = observations.filter(F.col("value").isNotNull() & ~is_number("value"))
    return bad.dropDuplicates(["obs_id"]).select("obs_id", "area_name", "series_code", "period", "release", "value")


def release_summary(observations: DataFrame) -> DataFrame:
    """Per release: rows, distinct records, distinct missing records and the arrival window."""
    per_record = observations.groupBy("release", "obs_id").agg(
        F.count("*").alias("_rows"),
        F.max((~is_number("value")).cast("int")).alias("_missing"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return per_record.groupBy("release").agg(
        F.sum("_rows").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.sum("_missing").cast("bigint").alias("n_missing"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )


def unknown_keys(observations: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    """Observation keys missing from the register or catalog, with the rows concerned.

    ``area``: an area name not in ``areas``; ``series``: a code not in
    ``indicators``; ``name``: a code whose name differs from the catalog's. The
    catalog is a short list of indicators that does not grow with the data; it
    is broadcast once its size is checked. The feed is scanned once: its counts per
    distinct key are checkpointed and all three checks read them.
    """
    catalog = broadcast_if_small(indicators.select("series_code", F.col("series_name").alias("_catalog_name")))
    # one row per distinct (area, code, name): small, and read by all three checks,
    # so it is computed once rather than once per check
    counts = checkpointed(
        observations.groupBy("area_name", "series_code", "series_name").agg(F.count("*").alias("n"))
    )
    by_area = counts.groupBy("area_name").agg(F.sum("n").alias("n_rows"))
    area_rows = by_area.join(areas.select("area_name"), "area_name", "left_anti").select(
        F.lit("area").alias("kind"), F.col("area_name").alias("key_text"), "n_rows"
    )
    by_pair = counts.groupBy("series_code", "series_name").agg(F.sum("n").alias("n_rows"))
    with_catalog = by_pair.join(catalog, "series_code", "left")
    series_rows = (
        with_catalog.filter(F.col("_catalog_name").isNull())
        .groupBy("series_code").agg(F.sum("n_rows").alias("n_rows"))
        .select(F.lit("series").alias("kind"), F.col("series_code").alias("key_text"), "n_rows")
    )
    name_rows = with_catalog.filter(
        F.col("_catalog_name").isNotNull() & ~F.col("series_name").eqNullSafe(F.col("_catalog_name"))
    ).select(
        F.lit("name").alias("kind"),
        F.concat_ws(" | ", "series_code", "series_name").alias("key_text"),
        "n_rows",
    )
    return area_rows.unionByName(series_rows).unionByName(name_rows)


def series_completeness(panel: DataFrame) -> DataFrame:
    """Per series with clean values: length, span, gaps inside the span, and all panel keys."""
    has = F.col("value").isNotNull()
    stats = panel.groupBy("area_name", "series_name").agg(
        F.count(F.when(has, 1)).alias("n_obs"),
        F.min(F.when(has, F.col("period"))).alias("first_period"),
        F.max(F.when(has, F.col("period"))).alias("last_period"),
        F.count("*").alias("n_keys"),
    )
    return stats.filter(F.col("n_obs") > 0).select(
        "area_name", "series_name", "n_obs", "first_period", "last_period",
        (F.col("last_period") - F.col("first_period") + 1 - F.col("n_obs")).cast("bigint").alias("gaps"),
        "n_keys",
    )


def coverage_by_period(panel: DataFrame) -> DataFrame:
    """Per indicator and period: areas with a clean value and areas whose value is missing."""
    return panel.groupBy("series_code", "period").agg(
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("n_areas"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"),
    )


def request_validation(requests: DataFrame, areas: DataFrame, indicators: DataFrame) -> DataFrame:
    """Checks of every request: known area (exact or near), known indicator, range, horizon, repeats.

    ``repeat_of`` is the smallest other request id with the same area, indicator,
    range and horizon (nulls equal), when it is smaller than the request's own.
    The first id of each group comes from a grouped aggregate joined back on the
    group, so a group repeated very many times is combined map-side and split by
    adaptive skew handling rather than sorted in one task.
    """
    same = ["area_name", "series_name", "start_period", "end_period", "predict_end"]
    firsts = requests.groupBy(*same).agg(F.min("request_id").alias("_first"))
    r = requests.alias("r")
    f = firsts.alias("f")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in same]
    with_first = r.join(f, cond, "left").select("r.*", "f._first")

    exact = areas.select(F.col("area_name").alias("_a")).distinct()
    near = areas.select(F.lower(F.trim(F.col("area_name"))).alias("_near")).distinct()
    names = broadcast_if_small(indicators.select(F.col("series_name").alias("_s")).distinct())
    checked = (
        with_first.join(exact, F.col("area_name") == F.col("_a"), "left")
        .join(near, F.lower(F.trim(F.col("area_name"))) == F.col("_near"), "left")
        .join(names, F.col("series_name") == F.col("_s"), "left")
    )
    known = F.col("_a").isNotNull()
    return checked.select(
        "request_id",
        known.alias("area_known"),
        (~known & F.col("_near").isNotNull()).alias("area_near"),
        F.col("_s").isNotNull().alias("series_known"),
        (F.col("start_period") <= F.col("end_period")).alias("range_ok"),
        F.col("predict_end").isNotNull().alias("has_horizon"),
        F.when(F.col("_first") < F.col("request_id"), F.col("_first")).alias("repeat_of"),
    )
