"""Segmented-trend forecasting of every series at once.

The chain index -> score -> top-k -> prune -> segment -> fit runs as window
functions over the series key (``segment_frame``). History rows and forecast
rows come out of the same pass: the last row of each series is exploded over
the periods up to ``predict_end``, so there is no join and no union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import prediction_half_width, t_quantile_975
from panelcast.operators.panel import SERIES_KEY, col_or_lit
from panelcast.operators.segments import segment_frame
from panelcast.operators.trend import line_at

TREND_COLUMNS = ("period", "kind", "segment", "observed", "estimate")


def trend_forecast(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    predict_end=2015,
    max_breaks: int = 5,
    min_length: int = 3,
) -> DataFrame:
    """History and forecast rows of every series: ``keys, period, kind, segment, observed, estimate``.

    ``series`` holds ``keys, period, value`` with one row per key and period and no
    missing values. ``history`` rows carry the observation and its segment line;
    ``forecast`` rows run from the last observed period + 1 to ``predict_end``
    (an int, or a Column such as a request's own horizon; null gives none) on the
    last segment's line. History is never truncated and its gaps are not filled.
    """
    keys = list(keys)
    frame = segment_frame(series, keys, max_breaks, min_length)
    pe = col_or_lit(predict_end)
    is_last = F.col("idx") == F.col("n") - 1
    extend = is_last & pe.isNotNull() & (F.col("period") < pe)
    periods = F.when(extend, F.sequence(F.col("period"), pe)).otherwise(F.array(F.col("period")))
    rows = frame.select(*keys, "period", "value", "segment", "slope", "intercept", F.explode(periods).alias("_p"))
    history = F.col("_p") == F.col("period")
    return rows.select(
        *keys,
        F.col("_p").alias("period"),
        F.when(history, F.lit("history")).otherwise(F.lit("forecast")).alias("kind"),
        "segment",
        F.when(history, F.col("value")).alias("observed"),
        line_at("_p").alias("estimate"),
    )


def trend_backtest(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    holdout: int = 3,
    max_breaks: int = 5,
    min_length: int = 3,
) -> DataFrame:
    """Forecast accuracy: refit without the last ``holdout`` observations and forecast them.

    Series with fewer than ``holdout + 2`` observations give no rows. One row per
    held-out observation: ``keys, period, observed, forecast``. The held-out rows
    ride along in the same window pass and take the last fitted segment's line.
    """
    keys = list(keys)
    by_period = Window.partitionBy(*keys).orderBy("period")
    whole = Window.partitionBy(*keys)
    sized = series.withColumn("_total", F.count("*").over(whole)).withColumn(
        "_pos", F.row_number().over(by_period) - 1
    )
    sized = sized.filter(F.col("_total") >= holdout + 2)
    fit = F.col("_pos") < F.col("_total") - holdout
    frame = segment_frame(sized, keys, max_breaks, min_length, fit=fit)
    return frame.filter(~F.col("_fit")).select(
        *keys, "period", F.col("value").alias("observed"), line_at("period").alias("forecast")
    )


def forecast_accuracy(backtest: DataFrame, by: Sequence[str] = ("series_name",)) -> DataFrame:
    """Mean absolute error and mean absolute percentage error of a backtest, per group.

    Only rows with a forecast count; the percentage skips observations equal to 0
    and is null when none remain.
    """
    err = F.abs(F.col("forecast") - F.col("observed"))
    pct = F.when(F.col("observed") != 0, F.lit(100.0) * err / F.abs(F.col("observed")))
    return backtest.filter(F.col("forecast").isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n_points"), F.avg(err).alias("mae"), F.avg(pct).alias("mape")
    )


def breakpoint_year_counts(series: DataFrame, keys: Sequence[str] = SERIES_KEY, by: str = "series_name",
                           max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Per group and period, how many series start a new segment (other than the first) there."""
    frame = segment_frame(series, keys, max_breaks, min_length)
    starts = frame.filter(F.col("segment") > 0).groupBy(*keys, "segment").agg(F.min("period").alias("period"))
    return starts.groupBy(by, "period").agg(F.count("*").alias("n_series"))


def trend_summary(series: DataFrame, keys: Sequence[str] = SERIES_KEY, predict_end=2015,
                  max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """One headline row per series: length, number of segments and the last segment's line.

    ``forecast_end`` is the last segment's line at ``predict_end`` when that is
    after the last observation, else null. Grouping reuses the series
    partitioning of the segmentation pass, so it adds no shuffle.
    """
    keys = list(keys)
    frame = segment_frame(series, keys, max_breaks, min_length)
    last = F.max_by(F.struct("segment", "first_period", "slope", "intercept"), "segment")
    per_series = frame.groupBy(*keys).agg(
        F.count("*").alias("n_obs"),
        F.max("period").alias("last_period"),
        last.alias("_l"),
    )
    pe = col_or_lit(predict_end)
    end = F.col("_l.intercept") + F.col("_l.slope") * pe.cast("double")
    return per_series.select(
        *keys,
        "n_obs",
        (F.col("_l.segment") + 1).cast("int").alias("n_segments"),
        F.col("_l.first_period").alias("last_segment_start"),
        "last_period",
        F.col("_l.slope").alias("last_slope"),
        F.col("_l.intercept").alias("last_intercept"),
        F.when(F.col("last_period") < pe, end).alias("forecast_end"),
    )


def trend_forecast_intervals(series: DataFrame, keys: Sequence[str] = SERIES_KEY, predict_end=2015,
                             max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Forecast rows of every series with a 95% prediction interval from the last segment's fit.

    ``keys, period, segment, estimate, lower, upper, n_fit``. The interval is the
    ordinary least-squares prediction interval of the last segment's line (Student
    t with ``n_fit - 2`` degrees of freedom); it is null when that segment has
    fewer than three points. It describes the scatter around the last segment
    only and does not cover a future change of trend.
    """
    keys = list(keys)
    frame = segment_frame(series, keys, max_breaks, min_length)
    pe = col_or_lit(predict_end)
    last = frame.filter((F.col("idx") == F.col("n") - 1) & pe.isNotNull() & (F.col("period") < pe))
    sse = F.col("seg_syy") - F.col("slope") * F.col("seg_sxy")
    rows = last.select(
        *keys, "segment", "slope", "intercept", "seg_mean_x", "seg_sxx",
        F.col("seg_n").alias("n_fit"), sse.alias("_sse"),
        F.explode(F.sequence(F.col("period") + 1, pe)).alias("period"),
    )
    estimate = line_at("period")
    half = prediction_half_width(
        t_quantile_975(F.col("n_fit") - 2), F.col("_sse"), F.col("n_fit"), F.col("seg_sxx"),
        F.col("period").cast("double"), F.col("seg_mean_x"),
    )
    return rows.select(
        *keys, "period", "segment", estimate.alias("estimate"),
        (estimate - half).alias("lower"), (estimate + half).alias("upper"), "n_fit",
    )
