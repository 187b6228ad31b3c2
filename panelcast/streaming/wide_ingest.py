"""Ingesting bulk CSV files continuously as they land in a folder.

Landed files are read as text lines in parallel splits, so no file is ever
held in one row or one task, and each micro-batch numbers its lines exactly
within their files (``wide_csv.number_lines``), skips headers and quarantines
malformed lines just as the batch ingest does.

Valid lines with identical text must count once across all files ever seen.
Each batch reduces its valid lines to distinct texts (combined map-side, so a
line repeated very often is reduced before it moves) and drops those already
in the *seen lines* table, which is partitioned by batch and by a hash bucket
of the text, so the comparison reads only the buckets the batch touches. All
outputs of a batch go to folders named by its batch id, and a batch compares
only with earlier batches, so a batch replayed after a failure rewrites
exactly the same output: nothing is lost or doubled across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources import wide_csv
from panelcast.streaming.common import AVAILABLE_NOW, bucket_of, path_exists, write_batch_dir

SEEN_SCHEMA = "line string, batch_id long, bucket int"
PANEL_COLUMNS = ["area_name", "series_code", "series_name", "period", "value"]


def watch_wide_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the text lines of files landing in ``folder``, with their file facts."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return wide_csv.raw_lines(reader.text(folder))


def _ingest_batch(batch: DataFrame, batch_id: int, out_dir: str, buckets: int) -> None:
    spark = batch.sparkSession
    seen_path = os.path.join(out_dir, "seen")
    flagged = wide_csv.flag_lines(wide_csv.data_lines(wide_csv.number_lines(batch))).persist()
    try:
        bad = flagged.filter(~F.col("valid")).select("file_name", "line_no", "line")
        write_batch_dir(bad, os.path.join(out_dir, "quarantine"), batch_id)
        valid = flagged.filter(F.col("valid")).select("file_name", "line_no", "line")
        fresh = wide_csv.distinct_valid_lines(valid).withColumn("bucket", bucket_of(["line"], buckets))
        if path_exists(spark, seen_path):
            # with a schema, batches without valid lines (no files) can be read too
            earlier = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).filter(F.col("batch_id") < batch_id)
            fresh = fresh.join(earlier.select("bucket", "line"), ["bucket", "line"], "left_anti")
        fresh = fresh.persist()
        try:
            seen_rows = fresh.select("bucket", "line").hint("rebalance", "bucket")
            seen_rows.write.mode("overwrite").partitionBy("bucket").parquet(
                os.path.join(seen_path, f"batch_id={batch_id:012d}")
            )
            panel = wide_csv.panel_from_distinct_lines(fresh.select("file_name", "line_no", "line"))
            write_batch_dir(panel, os.path.join(out_dir, "panel"), batch_id)
        finally:
            fresh.unpersist()
    finally:
        flagged.unpersist()


def start_wide_ingest(lines: DataFrame, out_dir: str, checkpoint_path: str, buckets: int = 64,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a stream of landed lines (from ``watch_wide_files``) into ``out_dir``."""
    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: _ingest_batch(batch, batch_id, out_dir, buckets))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_ingested_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "panel")).select(*PANEL_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).select("file_name", "line_no", "line")
