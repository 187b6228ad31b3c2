"""Jobs over the stored tables: each reads whole tables of a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import exact_dedup, language, line_quality, main_text, mixing, packing, quality_rules, repeated_passages, sharding, simhash, tokens, toxicity
from panelcast.llm.text import held_out
from panelcast.llm.training import labelled_texts
from panelcast.session import checkpointed


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = tokens.token_pieces(_table(spark, folder, "documents"), tokenizer_file())
    stored = checkpointed(pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(stored).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind each verdict."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), *quality_rules.COUNTS, "base_failed", "kept", "distance")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    docs = _table(spark, folder, "documents")
    apart = held_out("doc_id", 4, 2)
    model = language.fit(docs.where(~apart).select("text", "lang"))
    return language.classify(docs, model, keep=("doc_id", apart.alias("held_out")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good the lines of every document are, learned from the labelled three quarters."""
    docs = _table(spark, folder, "documents")
    apart = held_out("doc_id", 4, 2)
    sample = labelled_texts(docs, _table(spark, folder, "labels"), "quality", ~apart, per_label=1500)
    scored = line_quality.score(docs, line_quality.train(sample), keep=("doc_id", apart.alias("held_out")))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled two thirds."""
    docs = _table(spark, folder, "documents")
    apart = held_out("doc_id", 3, 1)
    sample = labelled_texts(docs, _table(spark, folder, "labels"), "toxic", ~apart, per_label=1500)
    scored = toxicity.score(docs, toxicity.train(sample), keep=("doc_id", apart.alias("held_out")))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one holds."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, for eight shards of nearly equal bytes."""
    return sharding.assign_shards(_table(spark, folder, "documents"), shards=8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
