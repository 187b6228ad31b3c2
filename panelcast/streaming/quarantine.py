"""Quarantining unreadable observation values continuously.

Each micro-batch keeps its bad records (value present but not a number) once per
``obs_id``, drops those that an earlier batch already quarantined, and writes the
rest to a folder named by its batch id. A record may arrive however late: nothing is
forgotten. A batch replayed after a failure compares with earlier batches only and
rewrites its own folder, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.numbers import is_number
from panelcast.streaming.common import AVAILABLE_NOW, path_exists, write_batch_dir

COLUMNS = ["obs_id", "area_name", "series_code", "period", "release", "value"]


def bad_records(observations: DataFrame) -> DataFrame:
    """Records with an unreadable value, each ``obs_id`` kept once."""
    bad = observations.filter(F.col("value").isNotNull() & ~is_number("value"))
    return bad.select(*COLUMNS).dropDuplicates(["obs_id"])


def quarantine_batch(batch: DataFrame, batch_id: int, quarantine_path: str) -> None:
    """Write the bad records of one batch that no earlier batch has."""
    fresh = bad_records(batch)
    if path_exists(batch.sparkSession, quarantine_path):
        stored = batch.sparkSession.read.schema(f"{fresh._jdf.schema().toDDL()}, batch_id long").parquet(quarantine_path)
        fresh = fresh.join(stored.filter(F.col("batch_id") < batch_id).select("obs_id"), "obs_id", "left_anti")
    write_batch_dir(fresh.select(*COLUMNS), quarantine_path, batch_id)


def start_value_quarantine(
    observations: DataFrame, quarantine_path: str, checkpoint_path: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Start adding newly seen bad records to the quarantine table."""
    return (
        observations.writeStream.foreachBatch(
            lambda batch, batch_id: quarantine_batch(batch, batch_id, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine table."""
    return spark.read.parquet(quarantine_path).select(*COLUMNS)
