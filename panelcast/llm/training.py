"""Bounded training samples for the models of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import checkpointed


def sample_per_label(rows: DataFrame, label: str, per_label: int, *keys: str | Column) -> DataFrame:
    """About ``per_label`` rows of every label (all rows of rarer ones), chosen by a hash of ``keys``."""
    counts = F.broadcast(checkpointed(rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))))
    draw = F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1_000_000)) / 1_000_000.0
    return rows.join(counts, label).where(draw < per_label / F.col("_n")).drop("_n")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``text`` and ``label`` of a bounded sample of labelled documents that satisfy ``learn``.

    Documents without a label or text are left out. The sample is bounded, so it can be broadcast
    to find its texts in one pass over the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).where(learn).select(
        F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = checkpointed(sample_per_label(known, "label", per_label, "id"))
    return checkpointed(docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                        .join(F.broadcast(chosen), "id").select("text", "label"))
