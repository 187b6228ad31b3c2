"""Jobs over bulk CSV lines: parsing, quarantine, ingest, and forecasting what they hold."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import revisions
from panelcast.operators.reshape import panel_to_wide
from panelcast.plans import ingest as ingest_plan
from panelcast.plans import trend_forecast as tf
from panelcast.session import new_run_dir, shared_dir
from panelcast.sources import tables, wide_csv


def wide_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed bulk CSV data line split into its forty text fields."""
    return wide_csv.fields(tables.wide_lines(spark, root))


def unpivot_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed bulk line turned into one row per year cell, cell text kept as is."""
    return wide_csv.unpivot_fields(wide_fields(spark, root))


def wide_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bulk CSV data lines that are not forty well-formed fields, with file and line number."""
    return wide_csv.quarantine(tables.wide_lines(spark, root))


def wide_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bulk CSV data lines that occur more than once, with their first file and line."""
    lines = wide_csv.data_lines(tables.wide_lines(spark, root))
    grouped = lines.groupBy("line").agg(
        F.count("*").alias("copies"), F.min(F.struct("file_name", "line_no")).alias("_first")
    )
    return grouped.filter(F.col("copies") > 1).select(
        "line", "copies", F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line_no")
    )


def ingest_wide_release(spark: SparkSession, root: str) -> DataFrame:
    """Stores quarantine and long panel under the shared folder, in place of those of earlier runs over ``root``."""
    out = shared_dir(spark, "panelcast", "ingest_wide_release", hashlib.sha256(root.encode()).hexdigest()[:16])
    result = ingest_plan.ingest(tables.wide_lines(spark, root), out)
    return ingest_plan.read_ingested(spark, result)


def wide_series(panel_with_source: DataFrame) -> DataFrame:
    """Non-null long-panel values as series; per key and period the smallest (file, line) wins."""
    won = F.min_by(F.col("value"), F.struct("file_name", "line_no"))
    return (
        panel_with_source.filter(F.col("value").isNotNull())
        .groupBy("area_name", "series_name", "period")
        .agg(won.alias("value"))
    )


def wide_to_forecast(spark: SparkSession, root: str, predict_end: int = 2015) -> DataFrame:
    """Ingest the bulk lines, forecast every series they hold, and store the forecast table."""
    out = new_run_dir(spark, "wide_to_forecast")
    lines = tables.wide_lines(spark, root)
    wide_csv.quarantine(lines).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    panel_path = os.path.join(out, "panel")
    wide_csv.long_panel(lines, keep_source=True).write.mode("overwrite").parquet(panel_path)
    stored = spark.read.parquet(panel_path)
    forecast = tf.trend_forecast(wide_series(stored), ["area_name", "series_name"], predict_end, 5, 3)
    forecast_path = os.path.join(out, "forecast")
    forecast.write.mode("overwrite").parquet(forecast_path)
    return spark.read.parquet(forecast_path)


def panel_export_wide(spark: SparkSession, root: str) -> DataFrame:
    """Write the current panel as wide CSV under the shared folder and return the file read back."""
    wide = panel_to_wide(revisions.current_panel(tables.observations(spark, root)), tables.indicators(spark, root))
    out = os.path.join(new_run_dir(spark, "panel_export_wide"), "csv")
    wide_csv.write_wide_csv(wide, out)
    return wide_csv.read_wide_table(spark, out, wide.schema)
