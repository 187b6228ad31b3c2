"""Trend jobs: segmentation tables, models, forecasts and backtests of every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import optimal_segments as best
from panelcast.operators import panel, robust_trend, segments, trend
from panelcast.operators import similar_series as similar
from panelcast.plans import trend_forecast as tf
from panelcast.plans import reconciled_forecast as reconciled
from panelcast.plans import release_refresh as refresh
from panelcast.plans import tuned_trend, vintages
from panelcast.plans.panel_jobs import POPULATION_CODE, load_clean_values, load_series, load_series_in_parts
from panelcast.session import checkpointed, new_run_dir
from panelcast.sources import tables

KEYS = list(panel.SERIES_KEY)


def break_scores(spark: SparkSession, root: str) -> DataFrame:
    """The break score of every position from 2 on of every series."""
    return segments.break_scores(panel.index_series(load_series_in_parts(spark, root)))


def top_breaks(spark: SparkSession, root: str, max_breaks: int = 5) -> DataFrame:
    """The ``max_breaks`` highest-scoring break candidates of every series, ranked."""
    return segments.top_breaks(break_scores(spark, root), max_breaks=max_breaks)


def segment_bounds(spark: SparkSession, root: str, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Kept segment ranges, from the one-pass segmentation (agrees with ``segments.segment_bounds``)."""
    frame = _segmented(spark, root, max_breaks, min_length)
    return frame.groupBy(*KEYS, "segment").agg(
        F.min("idx").alias("start_idx"), (F.max("idx") + 1).cast("int").alias("end_idx")
    )


def segment_break_summary(spark: SparkSession, root: str, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Per series: observations, kept trend breaks and mean segment length in observations."""
    found = _segmented(spark, root, max_breaks, min_length).groupBy(*KEYS).agg(
        F.count("*").alias("n_obs"), F.count_distinct("segment").alias("_segments"))
    return found.select(*KEYS, "n_obs", (F.col("_segments") - 1).alias("n_breaks"),
                        (F.col("n_obs") / F.col("_segments")).alias("mean_segment_length"))


def segment_assignment(spark: SparkSession, root: str, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Segment of every observation, from the one-pass segmentation (agrees with ``segments.assign_segments``)."""
    return _segmented(spark, root, max_breaks, min_length).select(*KEYS, "period", "idx", "segment", "value")


def segment_bounds_stepwise(spark: SparkSession, root: str, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Segment ranges built step by step: index, score, top-k, prune (``segments`` operators)."""
    series = load_series(spark, root)
    breaks = segments.top_breaks(segments.break_scores(panel.index_series(series)), max_breaks=max_breaks)
    return segments.segment_bounds(breaks, panel.series_extent(series), min_length=min_length)


def segment_assignment_stepwise(spark: SparkSession, root: str, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    """Segment of every observation, built step by step from the ``segments`` operators."""
    series = load_series(spark, root)
    indexed = panel.index_series(series)
    breaks = segments.top_breaks(segments.break_scores(indexed), max_breaks=max_breaks)
    bounds = segments.segment_bounds(breaks, panel.series_extent(series), min_length=min_length)
    return segments.assign_segments(indexed, bounds)


def _segmented(spark: SparkSession, root: str, max_breaks: int = 5, min_length: int = 3) -> DataFrame:
    return segments.segment_frame(load_series_in_parts(spark, root), KEYS, max_breaks, min_length)


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: count, span, means and the centred sums of its least-squares line."""
    return trend.segment_stats(_segmented(spark, root))


def segment_models(spark: SparkSession, root: str) -> DataFrame:
    """The least-squares line of value on year of every segment: the trend model table."""
    return trend.fit_segments(_segmented(spark, root))


def fitted_values(spark: SparkSession, root: str) -> DataFrame:
    """Every observation next to its segment line's value at its year."""
    frame = _segmented(spark, root)
    return frame.select(
        *KEYS, "period", "segment", frame["value"].alias("observed"), trend.line_at("period").alias("fitted")
    )


def trend_extrapolation(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """The last segment's line over the years after each series' last observation up to ``predict_end``."""
    out = tf.trend_forecast(load_series_in_parts(spark, root), KEYS, predict_end)
    return out.filter(out["kind"] == "forecast").select(*KEYS, "period", "segment", "estimate")


def trend_forecast(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """History and forecast rows of the segmented trend of every series, to ``predict_end``."""
    return tf.trend_forecast(load_series_in_parts(spark, root), KEYS, predict_end, 5, 3)


def one_series_forecast(spark: SparkSession, root: str, area: str, indicator: str, start: int = 1972, end: int = 2007,
                        predict_end: int = 2015) -> DataFrame:
    """Trend and forecast of one indicator in one area, from its observations between ``start`` and ``end``."""
    chosen = panel.select_series(load_clean_values(spark, root), [area], [indicator], start, end)
    return tf.trend_forecast(chosen.select(*KEYS, "period", "value"), KEYS, predict_end)


def trend_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Trend estimates and observations of every series stacked in one labelled table."""
    return trend.compare_trend(trend_forecast(spark, root))


def trend_backtest(spark: SparkSession, root: str, holdout: int = 3) -> DataFrame:
    """Forecasts of each series' last ``holdout`` observations from a fit without them."""
    return tf.trend_backtest(load_series_in_parts(spark, root), KEYS, holdout, 5, 3)


def forecast_accuracy_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error of the segmented trend per indicator (MAE and MAPE)."""
    return tf.forecast_accuracy(trend_backtest(spark, root))


def breakpoint_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator and year, how many series start a new trend segment there."""
    return tf.breakpoint_year_counts(load_series_in_parts(spark, root))


def trend_summary(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """One headline row per series of the segmented trend."""
    return tf.trend_summary(load_series_in_parts(spark, root), KEYS, predict_end)


def forecast_vintage_change(spark: SparkSession, root: str, as_of: str = "2007-06-30 00:00:00",
                            predict_end: int = 2015) -> DataFrame:
    """Per series, the trend forecast at ``predict_end`` from the panel known at ``as_of`` and from today's."""
    return vintages.forecast_vintage_change(tables.observations(spark, root), as_of, predict_end)


def trend_forecast_intervals(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """Forecast rows of every series with a 95% prediction interval from the last segment's fit."""
    return tf.trend_forecast_intervals(load_series_in_parts(spark, root), KEYS, predict_end)


def tuned_trend_forecast(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """Forecast of every series with the number of trend breaks that best forecasts its last three observations."""
    return tuned_trend.tuned_trend_forecast(load_series_in_parts(spark, root), KEYS, predict_end=predict_end)


def release_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What each release touched, as the releases are loaded one by one into a new store under the shared folder."""
    folder = new_run_dir(spark, "release_refresh")
    return refresh.load_releases(tables.observations(spark, root), f"{folder}/store", f"{folder}/releases")


def optimal_segments(spark: SparkSession, root: str) -> DataFrame:
    """The segments that fit every series best overall, with a price on each break."""
    return best.optimal_segments(load_series_in_parts(spark, root), KEYS)


def suspect_values(spark: SparkSession, root: str) -> DataFrame:
    """Values far off their own series' long-run trend, such as typing and unit errors."""
    return robust_trend.suspect_values(load_series_in_parts(spark, root), KEYS)


def reconciled_forecast(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """Population forecasts of areas and regions, adjusted so that the areas of a region add up to it."""
    population = load_clean_values(spark, root).where(F.col("series_code") == POPULATION_CODE)
    # areas and regions are forecast in branches of their own, which share this input
    values = checkpointed(population.select("area_name", "period", "value"))
    return reconciled.reconciled_forecast(values, tables.areas(spark, root), predict_end)


def forecast_stability(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """How much every series' forecast for ``predict_end`` moved from release to release."""
    return vintages.forecast_stability(tables.observations(spark, root), predict_end)


def similar_series(spark: SparkSession, root: str) -> DataFrame:
    """For every series, the ten areas in which the same indicator developed most alike."""
    return similar.similar_series(load_series(spark, root))
