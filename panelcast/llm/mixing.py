"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words. Every document of a source is taken as often
as the target holds the whole source (certain copies); what is left is filled by a
sample. Longer documents are likelier to be in it, in proportion to their size: they hold context that
short ones lack. Each document draws random odds u / (1 - u), divided by the odds
of its inclusion probability; the smallest values are taken until the remaining words are
met. The draw depends on the document's id and the seed only, so reruns agree.

The cut-off value of a source is found by counting words in ever finer ranges of the
ranking value, so a source with a large share of all rows is never sorted in one task.

Null texts have size 0 and are never needed by the sample. A null source is a source of its own, ordered last.
Rows with the same id and size draw the same number and are taken together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import word_count
from panelcast.session import checkpointed

MAX_COPIES = 3
LEVELS, BITS = 4, 12  # ranges per source and level: 2 ** BITS; together 48 bits of the ranking value


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Words to take of each source, from one row per source (``source``, ``source_size``).

    The total is shared by weight; no source gives more than ``MAX_COPIES`` times its own
    size, and what it can't give is shared among the others. In order of how early a source
    reaches its limit, the share per weight with the first k sources at their limits first
    rises and then falls with k; its largest value is the one that fits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    limit = MAX_COPIES * F.col("source_size")
    by_limit = Window.orderBy("reached", F.col("source").asc_nulls_last())
    everything, earlier = Window.partitionBy(), by_limit.rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    return (sources.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("reached", F.col("limit") / F.col("weight"))
            .withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .select("source", "source_size", F.least(
                F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def ranking_value(id_column: Column, inclusion: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to the integers from 0 to 2^48 in the same order."""
    u = (F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    inclusion = F.least(F.greatest(inclusion, F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = (u / (1 - u)) / (inclusion / (1 - inclusion))
    return F.floor(odds / (1 + odds) * float(2 ** (LEVELS * BITS))).cast("long")


def _cut_offs(sizes: DataFrame) -> DataFrame:
    """Per source the ranking value up to which documents are taken (``cut``).

    Each level sums words by range, finds the range in which the remainder is met, and
    looks closer at that range only.
    """
    open_ranges = sizes.select("source", "rest").distinct().select(
        "source", F.col("rest").alias("missing"), F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * BITS
        open_ranges = checkpointed(open_ranges)
        inside = sizes.alias("s").join(open_ranges.alias("o"), F.col("s.source").eqNullSafe(F.col("o.source")) & (
            F.shiftright("rank", shift + BITS) == F.col("o.prefix"))).where("size > 0")
        sums = inside.groupBy("s.source", "missing", F.shiftright("rank", shift).alias("prefix")).agg(
            F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("prefix")
        through = F.sum("words").over(upto)
        ranges = sums.withColumn("before", through - F.col("words")).where("before < missing")
        last = ranges.groupBy("source").agg(F.max_by(F.struct("prefix", "missing", "before", "words"), "prefix").alias("r"))
        open_ranges = last.select(
            "source", (F.col("r.missing") - F.col("r.before")).alias("missing"), F.col("r.prefix").alias("prefix"),
            F.col("r.words").alias("words"))
    # take the last document if that brings the words closer to the target
    return open_ranges.select("source", F.when(
        F.col("words") <= 2 * F.col("missing"), F.col("prefix")).otherwise(F.col("prefix") - 1).alias("cut"))


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), seed: int = 17,
) -> DataFrame:
    """One row per document: ``id``, ``digest``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3)."""
    sized = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size")))
    sources = checkpointed(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size").cast("double") * F.col("size")).alias("squares")))
    targets = source_targets(sources.drop("squares"), weights)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(copies + 1e-9)
    targets = checkpointed(
        targets.withColumn("certain", certain).withColumn("part", F.greatest(copies - certain, F.lit(0.0)))
        .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size")))
    sampled = targets.where("part > 1e-9 and rest >= 0.5")

    def with_source(rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        other = other.withColumnRenamed("source", "_source")
        return rows.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    # with these probabilities, the sample is expected to hold the remaining words
    per_word = with_source(sampled.select("source", "rest"), sources).select(
        "source", "rest", (F.col("rest") / F.col("squares")).alias("per_word"))
    rank = ranking_value(F.col("id"), F.col("size") * F.col("per_word"), seed)
    ranked = with_source(sized, per_word).select("source", "size", "rest", rank.alias("rank"))
    cuts = checkpointed(_cut_offs(ranked))
    every = with_source(with_source(sized, targets), with_source(per_word.drop("rest"), cuts), "left")
    extra = F.coalesce(rank <= F.col("cut"), F.lit(False)).cast("long")
    return every.select("id", "digest", "size", "source_size", "target", (F.col("certain") + extra).alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    per_id = (mix(docs, id_col, text_col, **options).groupBy("id", "digest").agg(F.max("copies").alias("copies"))
              .where("copies > 0").alias("taken"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    same = F.col("rows.id").eqNullSafe(F.col("taken.id")) & (F.col("rows.digest") == F.col("taken.digest"))
    return (rows.alias("rows").join(per_id, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
