"""The stored long panel: ``area_name, series_code, series_name, period, value``."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType([
    T.StructField("area_name", T.StringType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def write_panel(panel: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store a long panel as Parquet; a rerun replaces the earlier output.

    ``partition_by`` (for example ``["series_code"]``) lets later scans prune
    whole folders by indicator.
    """
    writer = panel.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def published(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table at ``path``; None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    found = [status.getPath() for status in fs.listStatus(folder) if status.getPath().getName().startswith("version-")]
    # Spark adds the marker once all files of a write are in place
    whole = [v.getName() for v in found if fs.exists(v.suffix("/_SUCCESS"))]
    return os.path.join(path, max(whole)) if whole else None


def publish(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Store ``table`` as the newest version of the one at ``path`` and return the version's folder.

    Readers keep seeing the version before until this one is complete, so a stopped run changes nothing.
    Older versions stay on disk; remove them once no reader needs them.
    """
    last = published(table.sparkSession, path)
    number = int(os.path.basename(last).split("-")[1]) + 1 if last else 0
    version = os.path.join(path, f"version-{number:08d}-{uuid.uuid4().hex}")
    table.write.partitionBy(*partition_by).parquet(version)
    return version


def read_panel(spark: SparkSession, path: str, schema: T.StructType = PANEL_SCHEMA) -> DataFrame:
    """Scan a stored long panel with a fixed schema, so no inference pass is run."""
    return spark.read.schema(schema).parquet(path)
