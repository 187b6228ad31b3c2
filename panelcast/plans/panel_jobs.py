"""Jobs over the current panel: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import fill, panel, revisions, summaries
from panelcast.session import new_run_dir
from panelcast.sources import panel_store, tables, wide_csv
from panelcast.streaming.panel_upsert import winners, winning_records

INCOME_CODE = "NNI.PCAP.KN"
POPULATION_CODE = "POP.TOTL"
REPORTED_HEADCOUNT_CODE = "POV.HCR.LN"
SHARE_CODES = ("ISH.QNT.1", "ISH.QNT.2", "ISH.QNT.3", "ISH.QNT.4", "ISH.QNT.5")


def load_current_panel(spark: SparkSession, root: str) -> DataFrame:
    """The current panel: read from ``root`` if ``upsert_panel`` stored one there, else merged from its revision feed.

    So every job over the panel can be given the folder of a stored panel instead of a table store.
    """
    stored = panel_store.published(spark, root)
    if stored:
        return spark.read.parquet(stored).select(*revisions.PANEL_COLUMNS)
    return revisions.current_panel(tables.observations(spark, root))


def load_clean_values(spark: SparkSession, root: str) -> DataFrame:
    """The clean values of the store's current panel."""
    return revisions.clean_values(load_current_panel(spark, root))


def load_series(spark: SparkSession, root: str) -> DataFrame:
    """Clean values as series rows ``area_name, series_name, period, value``."""
    return load_clean_values(spark, root).select("area_name", "series_name", "period", "value")


def load_series_in_parts(spark: SparkSession, root: str, records: int = 100_000) -> DataFrame:
    """``load_series``, each series in one partition, for jobs that sort series several times.

    There is a partition for every ``records`` rows of the source, and at least two, which bounds the memory of a task;
    they are counted in file footers.
    """
    source = panel_store.published(spark, root) or tables.table_path(root, "observations")
    return load_series(spark, root).repartition(
        max(2, 1 + spark.read.parquet(source).count() // records), "area_name", "series_name")


def upsert_panel(observations: DataFrame, panel_path: str) -> None:
    """Merge observation records into the panel stored at ``panel_path``: one row per area, indicator and year.

    New records replace the rows that they supersede. The result is a new version of the stored panel.
    """
    spark = observations.sparkSession
    rows, stored = winning_records(observations), panel_store.published(spark, panel_path)
    if stored:
        rows = winners(rows.unionByName(spark.read.parquet(stored)))
    panel_store.publish(rows, panel_path)


def current_panel(spark: SparkSession, root: str, panel_path: str | None = None) -> DataFrame:
    """One row per (area, indicator, year): the latest-published record's name, release and value as a number.

    The feed is merged into the panel stored at ``panel_path``, or into a new one under the shared folder.
    """
    panel_path = panel_path or new_run_dir(spark, "current_panel")
    upsert_panel(tables.observations(spark, root), panel_path)
    return load_current_panel(spark, panel_path)


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """From when until when every value was the current one; the history is stored under the shared folder."""
    history = revisions.panel_history(tables.observations(spark, root))
    return spark.read.parquet(panel_store.publish(history, new_run_dir(spark, "panel_history")))


def backfilled_panel(spark: SparkSession, root: str) -> DataFrame:
    """The clean values completed with those that only the bulk CSV files hold, and the bulk value of every key."""
    bulk = wide_csv.long_panel(tables.wide_lines(spark, root), keep_source=True)
    return panel.backfill(load_clean_values(spark, root), bulk)


def indicator_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the yearly growth of every two indicators over the areas and years they share."""
    return summaries.growth_correlations(growth_rates(spark, root))


def clean_values(spark: SparkSession, root: str) -> DataFrame:
    """The current panel's rows whose value is a number: the input of every analysis."""
    return load_clean_values(spark, root)


def panel_as_of(spark: SparkSession, root: str, as_of: str = "2007-06-30 00:00:00") -> DataFrame:
    """The current panel as known at ``as_of``, from the records received by then."""
    return revisions.panel_as_of(tables.observations(spark, root), as_of)


def select_series_range(
    spark: SparkSession,
    root: str,
    series_name: str = "Net national income per head (constant base-year units)",
    start: int = 1985,
    end: int = 2000,
) -> DataFrame:
    """One indicator's clean values for every area within an inclusive year range."""
    chosen = panel.select_series(load_clean_values(spark, root), series=[series_name], start=start, end=end)
    return chosen.select("area_name", "series_name", "period", "value")


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Per series: number of observations, first and last year, first forecast year."""
    return panel.series_extent(load_series(spark, root))


def ordered_series_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` observations of every series in year order, with their positions."""
    head = panel.ordered_series(load_series_in_parts(spark, root), limit=n)
    return head.select("area_name", "series_name", "pos", "period", "value")


def growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percentage change of every series between consecutive observations."""
    return panel.growth_rates(load_series_in_parts(spark, root))


def gap_filled_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every series with the missing years inside its span filled by linear interpolation."""
    return fill.gap_fill(load_series_in_parts(spark, root))


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The most recent clean value of every indicator of every area, with its release."""
    usable = load_current_panel(spark, root).filter(F.col("value").isNotNull())
    return panel.latest_values(usable)


def quintile_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The five income-share indicators side by side per area and year, complete survey years only."""
    cols = {code: f"q{i + 1}" for i, code in enumerate(SHARE_CODES)}
    return panel.align_indicators(load_clean_values(spark, root), cols)
