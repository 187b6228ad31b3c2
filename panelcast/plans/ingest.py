"""Ingesting bulk CSV lines into a stored long panel, with quarantine."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import panel_store, wide_csv


@dataclass(frozen=True)
class IngestResult:
    panel_path: str
    quarantine_path: str


def ingest(lines: DataFrame, out_dir: str, first_period: int = wide_csv.FIRST_PERIOD,
           n_periods: int = wide_csv.N_PERIODS, partition_by: tuple[str, ...] = ()) -> IngestResult:
    """Quarantine malformed lines and store the long panel of the rest under ``out_dir``.

    Both tables are published as new versions, the panel last: a rerun replaces what readers
    see, and a stopped run leaves the earlier panel readable.
    """
    quarantine_path = panel_store.publish(
        wide_csv.quarantine(lines, n_periods + 4), os.path.join(out_dir, "quarantine"))
    panel_path = panel_store.publish(
        wide_csv.long_panel(lines, first_period, n_periods), os.path.join(out_dir, "panel"), partition_by)
    return IngestResult(panel_path, quarantine_path)


def read_ingested(spark: SparkSession, result: IngestResult) -> DataFrame:
    return panel_store.read_panel(spark, result.panel_path).select(
        "area_name", "series_code", "series_name", "period", "value"
    )


def ingest_files(spark: SparkSession, csv_path: str, out_dir: str, first_period: int = wide_csv.FIRST_PERIOD,
                 n_periods: int = wide_csv.N_PERIODS, partition_by: tuple[str, ...] = ()) -> IngestResult:
    """Ingest the bulk CSV files under ``csv_path``: quarantine and long panel under ``out_dir``."""
    return ingest(wide_csv.read_wide_files(spark, csv_path), out_dir, first_period, n_periods, partition_by)
