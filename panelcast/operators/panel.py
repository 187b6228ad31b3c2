"""Operators on the long panel: selection, reshaping, alignment and series shape.

A *series* is the rows sharing a key (by default ``area_name, series_name``), in
period order. ``period`` is any integer axis with step 1, such as a year.
Window operators partition by the series key only, so a whole table of series
is handled in one pass with one shuffle, and no series is larger than its own
number of periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ("area_name", "series_name")


def select_series(
    panel: DataFrame,
    entities: Sequence[str] | None = None,
    series: Sequence[str] | None = None,
    start: int | None = None,
    end: int | None = None,
    entity_col: str = "area_name",
    series_col: str = "series_name",
) -> DataFrame:
    """Rows of the given entities and series names within an inclusive period range.

    Names compare exactly (case, spaces and Unicode count). The filters reach the
    Parquet scan as pushed predicates.
    """
    cond = F.lit(True)
    if entities is not None:
        cond = cond & F.col(entity_col).isin(list(entities))
    if series is not None:
        cond = cond & F.col(series_col).isin(list(series))
    if start is not None:
        cond = cond & (F.col("period") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("period") <= F.lit(end))
    return panel.filter(cond)


def unpivot_periods(
    wide: DataFrame,
    id_cols: Sequence[str],
    period_cols: Mapping[str, int],
    value_name: str = "raw_value",
) -> DataFrame:
    """One row per input row and period column; blank and null cells are kept.

    ``period_cols`` maps each column to its period. Spark plans this as one scan
    and an ``Expand``, not one scan per column.
    """
    names = list(period_cols)
    long = wide.unpivot(list(id_cols), names, "_period_col", value_name)
    lookup = F.create_map(*[x for name in names for x in (F.lit(name), F.lit(int(period_cols[name])))])
    return long.select(
        *id_cols, lookup[F.col("_period_col")].cast("int").alias("period"), value_name
    )


def align_indicators(
    panel: DataFrame,
    code_to_column: Mapping[str, str],
    keys: Sequence[str] = ("area_name", "period"),
    code_col: str = "series_code",
    complete_only: bool = True,
) -> DataFrame:
    """Several indicators side by side, one column each, per key.

    With ``complete_only`` only keys that have a value for every indicator stay.
    """
    codes = list(code_to_column)
    aligned = (
        panel.filter(F.col(code_col).isin(codes) & F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(*[F.max(F.when(F.col(code_col) == c, F.col("value"))).alias(code_to_column[c]) for c in codes])
    )
    if complete_only:
        aligned = aligned.dropna(subset=[code_to_column[c] for c in codes])
    return aligned


def align_series(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Pairs two derived series point by point on their key and period.

    Rows are matched on values, never on position, so differing gaps or row
    order cannot misalign them.
    """
    return left.join(right, [*keys, "period"], how)


def series_extent(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series: number of observations, first and last period, first forecast period."""
    return series.groupBy(*keys).agg(
        F.count("*").alias("n_obs"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        (F.max("period") + 1).alias("first_forecast"),
    )


def series_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("period")


def index_series(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Adds ``idx``, the 0-based position of each row in period order."""
    return series.withColumn("idx", (F.row_number().over(series_window(keys)) - 1).cast("int"))


def ordered_series(series: DataFrame, keys: Sequence[str] = SERIES_KEY, limit: int | None = None) -> DataFrame:
    """Rows of every series in period order with ``pos``; optionally only the first ``limit``.

    The per-series limit plans as a ``WindowGroupLimit`` below the window, so only
    the first rows of each series are sorted and kept.
    """
    pos = (F.row_number().over(series_window(keys)) - 1).cast("int")
    out = series.withColumn("pos", pos)
    if limit is not None:
        out = out.filter(F.col("pos") < limit)
    return out


def growth_rates(series: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Percentage change between consecutive observations; gaps between periods allowed.

    Null when the previous value is 0. The first observation of a series has no row.
    """
    w = series_window(keys)
    prev_value = F.lag("value").over(w)
    prev_period = F.lag("period").over(w)
    out = series.select(*keys, "period", "value", prev_period.alias("prev_period"), prev_value.alias("_prev"))
    return out.filter(F.col("prev_period").isNotNull()).select(
        *keys,
        "period",
        "prev_period",
        F.when(F.col("_prev") != 0, F.lit(100.0) * (F.col("value") / F.col("_prev") - F.lit(1.0))).alias("growth_pct"),
    )


def backfill(clean: DataFrame, bulk: DataFrame) -> DataFrame:
    """Clean values, completed with bulk values where a key has none; ``source`` tells which one a row holds.

    ``bulk`` is a long panel with ``file_name, line_no``; if lines disagree, the first by file and line wins.
    """
    keys = ["area_name", "series_code", "period"]
    first = F.min_by(F.struct("series_name", "value"), F.struct("file_name", "line_no"))
    lines = bulk.filter(F.col("value").isNotNull()).groupBy(*keys).agg(first.alias("_bulk"))
    feed = clean.select(*keys, F.struct("series_name", "value").alias("_feed"))
    chosen = F.coalesce("_feed", "_bulk")
    return feed.join(lines, keys, "full").select(
        *keys, chosen["series_name"].alias("series_name"), chosen["value"].alias("value"),
        F.when(F.col("_feed").isNotNull(), "feed").otherwise("bulk").alias("source"),
        F.col("_bulk.value").alias("bulk_value"))


def latest_values(clean: DataFrame, keys: Sequence[str] = ("area_name", "series_code"),
                  carry: Sequence[str] = ("release",)) -> DataFrame:
    """The latest period with a value per key, its value and the ``carry`` columns."""
    latest = F.max_by(F.struct("period", "value", *carry), "period")
    return clean.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys, "_l.period", "_l.value", *[F.col(f"_l.{c}").alias(c) for c in carry]
    )


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)
