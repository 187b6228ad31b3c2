"""Merging the revision feed into the current panel, and auditing revisions.

The feed holds one row per delivered record. A value first published in one
release may be revised by later releases, and records may arrive late or twice.
The winner of a key ``(area_name, series_code, period)`` is its row with the
latest ``published_at``, then the latest ``received_at``, then the largest
``obs_id``. That is a maximum over a total order, so the merge does not depend on
row order, on how often a record was delivered, or on how the feed is split into
batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelcast.functions.numbers import parse_number

PANEL_KEY = ("area_name", "series_code", "period")
PANEL_COLUMNS = ("area_name", "series_code", "period", "series_name", "value", "release")


def winner_order() -> Column:
    """The order in which a record supersedes another record of the same key."""
    return F.struct("published_at", "received_at", "obs_id")


def deal_out(records: DataFrame, *keys: str, most: int = 400_000) -> DataFrame:
    """Records dealt out by ``keys`` into partitions of about ``most`` at the most, so that a task's memory stays bounded.

    They are counted first; of whole Parquet tables that reads the file footers only.
    """
    count = records.count()
    if count <= most:
        return records.repartition(*keys)  # without a number, Spark joins partitions that turn out small
    return records.repartition(max(-(-count // most), records.sparkSession.sparkContext.defaultParallelism), *keys)


def by_key(records: DataFrame) -> DataFrame:
    """Records dealt out by area and indicator, so that a merge sorts a small part of them at a time.

    Spark sorts the rows of a merge by key. Merging within the input's splits first would sort
    each of these as a whole, for few rows saved: most of a key's records come in different releases.
    What is then worked out per area and indicator needs no further shuffle.
    """
    return deal_out(records, "area_name", "series_code")


def grouped_by_key(records: DataFrame) -> GroupedData:
    """``by_key``, grouped. A number made of the key comes first, as names that are often equal are slow to sort by.

    It keeps a series together in period order, so that what is stored compresses well. Keys with an equal number stay apart.
    """
    number = F.shiftleft(F.xxhash64("area_name", "series_code"), 16).bitwiseXOR(F.col("period").cast("long"))
    return by_key(records).groupBy(number.alias("_number"), *PANEL_KEY)


def current_panel(observations: DataFrame) -> DataFrame:
    """One row per key with the winning record's name, release and value as a number.

    A missing value in a later release replaces an earlier number.
    """
    won = F.max_by(F.struct("series_name", "value", "release"), winner_order())
    return (
        grouped_by_key(observations)
        .agg(won.alias("_w"))
        .select(
            *PANEL_KEY,
            F.col("_w.series_name").alias("series_name"),
            parse_number("_w.value").alias("value"),
            F.col("_w.release").alias("release"),
        )
    )


def as_of_timestamp(as_of: str | datetime) -> Column:
    text = as_of.isoformat(sep=" ") if isinstance(as_of, datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def panel_as_of(observations: DataFrame, as_of: str | datetime) -> DataFrame:
    """The current panel as it was known at ``as_of``: only records received by then."""
    return current_panel(observations.filter(F.col("received_at") <= as_of_timestamp(as_of)))


def clean_values(panel: DataFrame, drop_missing: bool = True) -> DataFrame:
    """Panel rows with values read as numbers; with ``drop_missing``, missing ones dropped.

    Values of the current panel are already numbers (the merge reads them by the
    number rule); a panel that still holds text, such as a freshly unpivoted wide
    file, is read here the same way.
    """
    value = F.col("value")
    if dict(panel.dtypes).get("value") == "string":
        value = parse_number(value)
    out = panel.select("area_name", "series_code", "period", "series_name", value.alias("value"))
    return out.filter(F.col("value").isNotNull()) if drop_missing else out


def panel_history(observations: DataFrame) -> DataFrame:
    """One row per record that was ever the current one of its key, with ``known_from`` and ``known_to``.

    ``known_to`` is null while a record is still current. Of records that arrive at the same instant only the winner counts.
    """
    won = F.max_by(F.struct("published_at", "obs_id", "series_name", "value", "release"), winner_order())
    arrivals = by_key(observations).groupBy(*PANEL_KEY, "received_at").agg(won.alias("_r"))
    order = F.struct("_r.published_at", "received_at", "_r.obs_id")
    by_arrival = Window.partitionBy(*PANEL_KEY).orderBy("received_at")
    best = F.max(order).over(by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ever = arrivals.withColumn("_best", best).filter(F.col("_best") == order)
    return ever.select(
        *PANEL_KEY, F.col("_r.series_name").alias("series_name"), parse_number("_r.value").alias("value"),
        F.col("_r.release").alias("release"), F.col("received_at").alias("known_from"),
        F.lead("received_at").over(by_arrival).alias("known_to"))


def release_steps(observations: DataFrame) -> DataFrame:
    """Every key's value in each release, next to that of the key's previous release (null for the first).

    A release's row for a key is its latest-received record.
    """
    per_release = (
        by_key(observations).groupBy(*PANEL_KEY, "release")
        .agg(
            F.max_by(F.struct("published_at", "value"), F.struct("received_at", "obs_id")).alias("_r")
        )
        .select(
            *PANEL_KEY,
            "release",
            F.col("_r.published_at").alias("published_at"),
            parse_number("_r.value").alias("value"),
        )
    )
    by_publication = Window.partitionBy(*PANEL_KEY).orderBy("published_at", "release")
    return per_release.select(
        "*",
        F.lag("release").over(by_publication).alias("prev_release"),
        F.lag("value").over(by_publication).alias("prev_value"),
    )


def release_revisions(observations: DataFrame) -> DataFrame:
    """Every value that a release changed compared with the key's previous release.

    Values compare by the number rule; a missing value differs from any number, and two missing
    values are equal. The first release of a key is never listed.
    """
    return release_steps(observations).filter(
        F.col("prev_release").isNotNull() & ~F.col("value").eqNullSafe(F.col("prev_value"))
    ).select(*PANEL_KEY, "release", "prev_release", "prev_value", "value")


def release_drift(observations: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Per release and indicator, how many values moved by more than ``threshold`` of the previous release's value.

    Only values that are numbers in both releases are compared; any change from 0 counts.
    """
    moved = F.abs(F.col("value") - F.col("prev_value")) > F.lit(float(threshold)) * F.abs("prev_value")
    compared = release_steps(observations).filter("value is not null and prev_value is not null")
    return compared.groupBy("release", "series_code").agg(
        F.count("*").alias("n_compared"), F.count_if(moved).alias("n_moved"))


def late_arrivals(observations: DataFrame) -> DataFrame:
    """Records that arrived after a newer release of the same key had arrived.

    ``newer_release`` is the release of the latest-published record received
    strictly earlier. Repeated deliveries of a record are listed once.

    A record is late exactly when some release published after its own had
    already delivered a record of the same key before it arrived. So each
    release's earliest arrival per key is taken first (a grouped minimum that
    combines on the map side, leaving one row per key and release), and every
    record is compared only with its key's releases, of which there are few
    whatever the number of records. A key with very many records is therefore
    never gathered into one window.
    """
    records = observations.dropDuplicates(["obs_id"]).select(
        "obs_id", *PANEL_KEY, "release", "published_at", "received_at"
    )
    releases = observations.groupBy(*PANEL_KEY, "published_at").agg(
        F.min("received_at").alias("_first_received"), F.max("release").alias("_release")
    )
    r = records.alias("r")
    f = releases.alias("f")
    cond = [F.col(f"r.{k}") == F.col(f"f.{k}") for k in PANEL_KEY] + [
        F.col("f.published_at") > F.col("r.published_at"),
        F.col("f._first_received") < F.col("r.received_at"),
    ]
    # a record's own columns are the same in every copy, so they can be grouping keys
    own = [F.col(f"r.{c}").alias(c) for c in ("obs_id", *PANEL_KEY, "release", "received_at")]
    return r.join(f, cond).groupBy(*own).agg(
        F.max_by(F.col("f._release"), F.col("f.published_at")).alias("newer_release")
    )
