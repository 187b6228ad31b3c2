"""Reading the Parquet tables of an indicator-panel store.

The store is a folder with one Parquet dataset per table: ``observations`` (the
revision feed), ``areas`` (the area register), ``indicators`` (the catalog),
``wide_lines`` (bulk CSV files as text lines) and ``requests`` (forecast requests).
Only the columns a query uses are read, and its filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("observations", "areas", "indicators", "wide_lines", "requests")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the store at ``root``."""
    return spark.read.parquet(table_path(root, name))


def observations(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "observations")


def areas(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "areas")


def indicators(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "indicators")


def wide_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "wide_lines")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "requests")
