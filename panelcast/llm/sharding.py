"""Deal documents into shards of nearly equal size, with equal texts in the same shard.

Longest processing time first: groups of equal texts, largest first, each go to the shard
that holds the fewest bytes so far, which a heap tells. The number of groups grows with the
corpus, the plan doesn't: a group of at least 1 / ``UNITS`` of all bytes is dealt on its own, and there are
at most ``UNITS`` of those; smaller ones go into ``UNITS`` bundles by their hash, and each bundle is dealt as one group.

A document's size is the number of UTF-8 bytes of its text plus 1. Null texts count as empty. Repeated
rows each get a slot. An empty table gives an empty result. Only the id and the text are read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.ordering import numbered
from panelcast.llm.text import text_or_empty
from panelcast.session import checkpointed

UNITS = 1 << 14


def least_loaded(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Deal (key, size) pairs, largest first, each to the shard with the least load; (key, shard) pairs."""
    loads = [(0, shard) for shard in range(shards)]
    dealt = []
    for key, size in sorted(sizes, key=lambda pair: (-pair[1], pair[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        dealt.append((key, shard))
    return dealt


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    Slots follow a hash of the id, so every shard is in random order, the same on each run.
    """
    text = text_or_empty(text_col)
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("group", F.lit(UNITS))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    alone = F.col("size") * UNITS >= total
    units = groups.groupBy(F.when(alone, F.col("group")).alias("group"), F.when(~alone, bundle).alias("bundle")).agg(
        F.sum("size").alias("size")).collect()  # at most twice UNITS rows
    dealt = least_loaded([((u["group"] is None, u["bundle"] if u["group"] is None else u["group"]), u["size"])
                          for u in units], shards)
    spark = docs.sparkSession
    single = spark.createDataFrame([(key, shard) for (bundled, key), shard in dealt if not bundled], "group long, own int")
    shared = spark.createDataFrame([(key, shard) for (bundled, key), shard in dealt if bundled], "bundle long, common int")
    placed = (rows.withColumn("bundle", bundle).join(F.broadcast(single), "group", "left")
              .join(F.broadcast(shared), "bundle", "left")
              .select("id", "size", "text_crc32", F.coalesce("own", "common").alias("shard"),
                      F.xxhash64("id", F.lit("slot")).alias("draw")))
    return numbered(placed, "shard", "draw", "id", "text_crc32").select(
        "id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
