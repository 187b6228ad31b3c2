"""Exact de-duplication with keyed state that never expires.

Documents pass through a stream whose state store, RocksDB on disk, keeps one entry
per distinct digest: the row that stays (largest document id), its locator and the
number of rows seen. A digest that was seen before is only a hit; hits are confirmed
on the full text, so two texts that share a digest are never merged.

Null texts count as empty. Of rows with the same text *and* the same id exactly one
stays. A null id loses against any other id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.decisions import apply_decisions
from panelcast.llm.text import text_or_empty
from panelcast.session import new_run_dir, session_conf

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a store per partition that reserves disk space ahead would take more room than small states need
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Few texts are hits: let Spark filter the others out before the shuffle, by a Bloom filter of at most 8 MB.
_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def digest_state(arrivals: DataFrame, checkpoint: str) -> DataFrame:
    """Run a stream of (digest, id, locator) to its end; one row per digest ever seen.

    ``arrivals`` is a streaming DataFrame. The same ``checkpoint`` continues from the
    stored state: later runs only read what arrived since. Returns digest, ``keep_id``,
    ``keep_locator`` and ``group_size``.
    """
    spark = arrivals.sparkSession
    seen = arrivals.groupBy("digest").agg(
        F.max(F.struct("id", "locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    with session_conf(spark, _STATE_CONF):
        query = (seen.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint).start())
        query.awaitTermination()
    state = spark.read.format("statestore").load(checkpoint)
    # the state keeps columns in the order of the aggregates
    kept, size = (F.col("value").getField(name) for name in state.schema["value"].dataType.names[-2:])
    return state.select(
        F.col("key").getField(state.schema["key"].dataType.names[0]).alias("digest"),
        kept.getField("id").alias("keep_id"), kept.getField("locator").alias("keep_locator"),
        size.alias("group_size"))


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: id, digest, the id that stays, the group's size, and whether it stays itself."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact_dedup")
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    (texts.select("digest", "id", F.monotonically_increasing_id().alias("locator"))
     .write.parquet(f"{folder}/arrivals"))
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    stream = spark.readStream.schema(arrivals.schema).parquet(f"{folder}/arrivals")
    hits = digest_state(stream, f"{folder}/state").where("group_size > 1")
    hits.write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    # full bytes of every hit: grouping by the text itself combines copies before the shuffle
    confirmed = texts.join(hits.where("group_size > 1").select("digest"), "digest").select("text").distinct()
    with session_conf(spark, _FILTER_CONF):
        (confirmed.groupBy(digest(F.col("text")).alias("digest")).agg(F.count(F.lit(1)).alias("texts"))
         .where("texts > 1").write.parquet(f"{folder}/collisions"))
    collisions = spark.read.parquet(f"{folder}/collisions")
    plain = (arrivals.join(hits, "digest", "left")
             .select("id", "digest", F.coalesce("keep_id", "id").alias("keep_id"),
                     F.coalesce("group_size", F.lit(1)).alias("group_size"),
                     F.coalesce(F.col("locator") == F.col("keep_locator"), F.lit(True)).alias("kept")))
    if collisions.isEmpty():
        return plain
    # texts that only share their digest: settle those groups on the text
    apart = texts.join(collisions.select("digest"), "digest")
    by_text = Window.partitionBy("text").orderBy(F.desc_nulls_last("id"))
    whole = by_text.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    settled = apart.select("id", "digest", F.max("id").over(whole).alias("keep_id"),
                           F.count(F.lit(1)).over(whole).alias("group_size"),
                           (F.row_number().over(by_text) == 1).alias("kept"))
    return plain.join(collisions.select("digest"), "digest", "left_anti").select(settled.columns).unionByName(settled)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row for every distinct text: the one with the largest id."""
    return apply_decisions(docs, duplicate_groups(docs, id_col, text_col), id_col, text_col, sha256)
