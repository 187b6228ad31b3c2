"""Apply decisions taken per document to the documents themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty
from panelcast.session import new_run_dir


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = F.xxhash64, once: bool = False,
) -> DataFrame:
    """``docs`` without the rows that ``decisions`` (id, digest of the text, kept) drops.

    Only dropped rows are listed for the join. Where a document was delivered several
    times and one delivery stays, exactly one row is returned; with ``once`` also where all were kept.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "decisions")
    per_id = decisions.groupBy("id", "digest").agg(F.max("kept").alias("stays"), (
        F.min("kept") & (F.lit(not once) | (F.count(F.lit(1)) == 1))).alias("all_stay"))
    per_id.where("not all_stay").write.parquet(f"{folder}/dropped")
    # the list grows with the documents, so it is never broadcast
    dropped = spark.read.parquet(f"{folder}/dropped").hint("merge").alias("dropped")
    # the row travels as one struct, so that no column name of the input can clash
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       digest(text_or_empty(text_col)).alias("digest")).alias("rows")
    same = F.col("rows.id").eqNullSafe(F.col("dropped.id")) & (F.col("rows.digest") == F.col("dropped.digest"))
    left = rows.join(dropped, same, "left_anti").select("row.*")
    partly = dropped.where("stays").alias("dropped")
    if partly.isEmpty():
        return left
    once = rows.join(partly, same, "left_semi").groupBy("id", "digest").agg(F.first("row").alias("row"))
    return left.unionByName(once.select("row.*"))
