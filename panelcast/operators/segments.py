"""Trend breaks and segments of every series.

Take one series in period order, positions ``i = 0 .. n-1``, values ``y``.

* **Score.** For ``i >= 2``, ``|(y[i-2] - y[i-1]) - (y[i-1] - y[i])|``, computed in
  that order. It belongs to the last of the three points, so the vertex of a kink
  ends the old segment. Gaps between periods are ignored: only positions count.
* **Candidates.** The ``max_breaks`` highest scores, zeros included; ties go to
  the lower position.
* **Boundaries.** ``0``, the candidates ascending, and ``n``. A boundary ``b`` is
  kept if ``b = 0``, ``b = n`` or ``next(b) - b >= min_length``, where ``next`` is
  the following boundary of the *unpruned* list, so a run of close boundaries
  keeps its last member. The first segment may be shorter than ``min_length``.

The step-by-step operators below each produce one table of that chain.
``segment_frame`` computes the whole chain as window functions over the series
key in one pass: one shuffle and three local sorts, with no join. Because a
series has at most ``max_breaks`` candidates, pruning and segment numbering are
done on a small per-series array of candidate positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import SERIES_KEY, series_window


def score_expr(keys: Sequence[str], value: str = "value") -> Column:
    w = series_window(keys)
    y0 = F.lag(value, 2).over(w)
    y1 = F.lag(value, 1).over(w)
    y = F.col(value)
    return F.abs((y0 - y1) - (y1 - y))


def break_scores(indexed: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Score of every position ``idx >= 2`` of every series (input from ``index_series``)."""
    scored = indexed.select(*keys, "idx", "period", score_expr(keys).alias("score"))
    return scored.filter(F.col("idx") >= 2)


def top_breaks(scores: DataFrame, keys: Sequence[str] = SERIES_KEY, max_breaks: int = 5) -> DataFrame:
    """The ``max_breaks`` highest scores of every series, ranked 1..k (ties: lower idx first).

    Plans as a ``WindowGroupLimit``, so each task keeps only k rows per series
    before the full window sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("idx"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= max_breaks).select(*keys, "rank", "idx", "period", "score")


def segment_bounds(
    breaks: DataFrame,
    extent: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    min_length: int = 3,
) -> DataFrame:
    """Kept boundaries as segments ``[start_idx, end_idx)``, numbered from 0.

    ``breaks`` holds the candidate positions (``idx``) and ``extent`` the length of
    every series (``n_obs``). The series ends come from ``extent``, so series too
    short to have candidates still get their one segment ``[0, n)``.
    """
    ends = extent.select(*keys, F.col("n_obs").cast("int").alias("n"))
    starts = ends.select(*keys, F.lit(0).alias("b"), "n")
    lasts = ends.select(*keys, F.col("n").alias("b"), "n")
    cands = breaks.select(*keys, F.col("idx").alias("b")).join(ends, list(keys))
    bounds = starts.unionByName(cands).unionByName(lasts)
    w = Window.partitionBy(*keys).orderBy("b")
    nxt = F.lead("b").over(w)
    kept = bounds.withColumn("_next", nxt).filter(
        (F.col("b") == 0) | (F.col("b") == F.col("n")) | (F.col("_next") - F.col("b") >= min_length)
    )
    segs = kept.select(*keys, "b", "n", F.lead("b").over(w).alias("end_idx"), F.row_number().over(w).alias("_rn"))
    return segs.filter(F.col("b") < F.col("n")).select(
        *keys,
        (F.col("_rn") - 1).cast("int").alias("segment"),
        F.col("b").cast("int").alias("start_idx"),
        F.col("end_idx").cast("int").alias("end_idx"),
    )


def assign_segments(indexed: DataFrame, bounds: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Labels every row with the segment whose range ``[start_idx, end_idx)`` holds it.

    An as-of lookup written as a union and a running window: each segment start
    is placed among the rows at its position, and every row takes the segment
    of the latest start at or before it. No row is paired with the ranges of
    its series, so the work is linear in rows plus segments.
    """
    keys = list(keys)
    rows = indexed.select(*keys, "idx", "period", "value", F.lit(None).cast("int").alias("_seg"), F.lit(1).alias("_row"))
    starts = bounds.select(
        *keys, F.col("start_idx").alias("idx"), F.lit(None).cast("int").alias("period"),
        F.lit(None).cast("double").alias("value"), F.col("segment").alias("_seg"), F.lit(0).alias("_row"),
    )
    w = Window.partitionBy(*keys).orderBy("idx", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = rows.unionByName(starts).withColumn("segment", F.last("_seg", ignorenulls=True).over(w))
    return marked.filter(F.col("_row") == 1).select(*keys, "period", "idx", F.col("segment").cast("int"), "value")


def last_segment_start(breaks: Column, most: Column, n: Column, min_length: int) -> Column:
    """Where the last segment starts if only the ``most`` highest-ranked breaks are candidates.

    ``breaks`` is a small array of (idx, rank) by position; ``n`` is the length of the series.
    """
    cands = F.transform(F.filter(breaks, lambda b: b["rank"] <= most), lambda b: b["idx"])
    kept = F.filter(cands, lambda b, i: F.coalesce(F.try_element_at(cands, i + 2), n) - b >= min_length)
    return F.coalesce(F.array_max(kept), F.lit(0))


def segment_frame(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    max_breaks: int = 5,
    min_length: int = 3,
    fit: Column | None = None,
) -> DataFrame:
    """Every row of every series with its position, segment and segment line, in one pass.

    Adds ``idx``, ``n`` (rows used for fitting), ``segment``, ``seg_n``,
    ``first_period``, ``last_period``, ``slope`` and ``intercept`` to each row, and
    the segment's ``seg_mean_x``, ``seg_sxx``, ``seg_sxy`` and ``seg_syy`` (centred
    sums, for error estimates). The line is the least-squares fit of value on
    period over the segment; slope and intercept are null for a one-point segment.

    ``fit`` is an optional boolean column marking the rows to fit on; they must be
    the first rows of each series in period order. The remaining rows fall into
    the last segment and receive its line, which is how a backtest holds out the
    last observations.
    """
    keys = list(keys)
    by_period = series_window(keys)
    whole = Window.partitionBy(*keys)
    fit_col = F.lit(True) if fit is None else fit
    idx = F.col("idx")
    df = series.withColumn("_fit", fit_col).withColumn("idx", (F.row_number().over(by_period) - 1).cast("int"))
    df = df.withColumn("n", F.count(F.when(F.col("_fit"), 1)).over(whole).cast("int"))
    df = df.withColumn("_score", F.when((idx >= 2) & F.col("_fit"), score_expr(keys)))
    by_score = Window.partitionBy(*keys).orderBy(F.col("_score").desc_nulls_last(), idx)
    df = df.withColumn("_cand", F.col("_score").isNotNull() & (F.row_number().over(by_score) <= max_breaks))
    # The candidates of a series are at most max_breaks positions, so each row can
    # hold them as a small sorted array; the window needs no ordering of its own.
    cands = F.array_sort(F.collect_list(F.when(F.col("_cand"), idx)).over(whole))
    df = df.withColumn("_cands", cands)
    n = F.col("n")
    kept = F.filter(
        F.col("_cands"),
        lambda b, i: F.coalesce(F.try_element_at(F.col("_cands"), i + 2), n) - b >= min_length,
    )
    # segment = number of kept boundaries after 0 that lie at or before the row
    df = df.withColumn("segment", F.size(F.filter(kept, lambda b: b <= idx)).cast("int"))
    seg = Window.partitionBy(*keys, "segment")
    x = F.when(F.col("_fit"), F.col("period").cast("double"))
    y = F.when(F.col("_fit"), F.col("value"))
    return df.select(
        "*",
        F.count(x).over(seg).alias("seg_n"),
        F.min(F.when(F.col("_fit"), F.col("period"))).over(seg).alias("first_period"),
        F.max(F.when(F.col("_fit"), F.col("period"))).over(seg).alias("last_period"),
        F.regr_slope(y, x).over(seg).alias("slope"),
        F.regr_intercept(y, x).over(seg).alias("intercept"),
        F.avg(x).over(seg).alias("seg_mean_x"),
        F.regr_sxx(y, x).over(seg).alias("seg_sxx"),
        F.regr_sxy(y, x).over(seg).alias("seg_sxy"),
        F.regr_syy(y, x).over(seg).alias("seg_syy"),
    ).drop("_score", "_cand", "_cands")
