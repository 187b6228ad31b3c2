"""Reshaping the long panel back into the wide layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import broadcast_if_small


def panel_to_wide(panel: DataFrame, indicators: DataFrame, first_period: int = 1972, n_periods: int = 36) -> DataFrame:
    """One row per (area, indicator) with one ``y<year>`` column per period.

    The series name is the catalog's. The catalog is a short list that does not
    grow with the data; it is broadcast once its size is checked. The pivot is
    one grouped aggregate with one conditional maximum per year, so the wide rows
    come out of a single shuffle of the long panel.
    """
    years = range(first_period, first_period + n_periods)
    cells = [F.max(F.when(F.col("period") == y, F.col("value"))).alias(f"y{y}") for y in years]
    wide = panel.groupBy("area_name", "series_code").agg(F.max("series_name").alias("_panel_name"), *cells)
    catalog = broadcast_if_small(indicators.select("series_code", F.col("series_name").alias("_catalog_name")))
    named = wide.join(catalog, "series_code", "left")
    return named.select(
        "area_name", "series_code",
        F.coalesce(F.col("_catalog_name"), F.col("_panel_name")).alias("series_name"),
        *[f"y{y}" for y in years],
    )
