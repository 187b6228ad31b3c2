"""Segment lines: sums, least-squares fits, fitted values and extrapolation.

Each segment gets its own least-squares line of value on the real period
(``slope = Sxy / Sxx``, ``intercept = mean_y - slope * mean_x``). Segments are
fitted independently and neighbouring lines need not meet. A one-point segment
has no slope: its model is null, and so are its estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import SERIES_KEY, col_or_lit


def segment_stats(segmented: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per segment: n, first and last period, means of x and y, and the centred sums Sxx, Sxy.

    Input rows carry ``period``, ``value`` and ``segment``. Grouping on the series
    key plus segment reuses the series partitioning, so it adds no shuffle after
    a segmentation.
    """
    x = F.col("period").cast("double")
    y = F.col("value")
    return segmented.groupBy(*keys, "segment").agg(
        F.count("*").alias("n"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
    )


def fit_segments(segmented: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The model table: per segment n, first and last period, slope and intercept."""
    x = F.col("period").cast("double")
    y = F.col("value")
    return segmented.groupBy(*keys, "segment").agg(
        F.count("*").alias("n"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )


def line_at(period: Column | str) -> Column:
    """The segment line evaluated at ``period``; null when the model is null."""
    p = F.col(period) if isinstance(period, str) else period
    return F.col("intercept") + F.col("slope") * p.cast("double")


def fitted_values(segmented: DataFrame, models: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Each observation next to its segment's line at its period."""
    joined = segmented.join(models.select(*keys, "segment", "slope", "intercept"), [*keys, "segment"], "left")
    return joined.select(
        *keys, "period", "segment", F.col("value").alias("observed"), line_at("period").alias("fitted")
    )


def extrapolate(models: DataFrame, extent: DataFrame, keys: Sequence[str] = SERIES_KEY, predict_end=2015) -> DataFrame:
    """The last segment's line over every period after the last observation up to ``predict_end``.

    ``extent`` gives each series' ``last_period``. Nothing is produced when
    ``predict_end`` is not after it. ``predict_end`` may be an int or a Column.
    """
    last = models.groupBy(*keys).agg(F.max_by(F.struct("segment", "slope", "intercept"), "segment").alias("_m"))
    base = last.join(extent.select(*keys, "last_period"), list(keys))
    pe = col_or_lit(predict_end)
    years = F.when(pe.isNotNull() & (F.col("last_period") < pe), F.sequence(F.col("last_period") + 1, pe))
    return base.select(*keys, F.explode(years).alias("period"), "_m.*").select(
        *keys, "period", "segment", line_at("period").alias("estimate")
    )


def compare_trend(trend: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Estimates and observations stacked in one table labelled by ``line``.

    Every trend row gives an ``estimate`` row (null estimates kept); every history
    row also gives an ``observed`` row. Both come out of one pass over the trend
    rows (an explode), not a self-union that would compute the trend twice.
    """
    est = F.struct(F.lit("estimate").alias("line"), F.col("estimate").alias("value"))
    obs = F.struct(F.lit("observed").alias("line"), F.col("observed").alias("value"))
    lines = F.when(F.col("kind") == "history", F.array(est, obs)).otherwise(F.array(est))
    return trend.select(*keys, "period", F.explode(lines).alias("_l")).select(
        *keys, "_l.line", "period", "_l.value"
    )
