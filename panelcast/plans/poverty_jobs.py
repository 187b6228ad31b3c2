"""Poverty jobs: inequality, headcounts, their comparison with reported figures and regional totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import lognormal, panel, poverty, summaries
from panelcast.plans import poverty_forecast as pf
from panelcast.plans import trend_jobs
from panelcast.plans.panel_jobs import (
    INCOME_CODE,
    POPULATION_CODE,
    REPORTED_HEADCOUNT_CODE,
    load_clean_values,
    upsert_panel,
)
from panelcast.session import checkpointed, new_run_dir
from panelcast.sources import tables


POVERTY_CODES = (INCOME_CODE, POPULATION_CODE, REPORTED_HEADCOUNT_CODE, *pf.SHARE_CODES)


def poverty_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Clean values of the indicators the poverty jobs use, computed once.

    The forecast reads them in several branches (income trend, surveys,
    interpolation, reported headcounts, population); checkpointing the subset to
    the shared checkpoint folder lets all branches read it instead of each
    scanning and merging the whole feed again.
    """
    subset = load_clean_values(spark, root).filter(F.col("series_code").isin(list(POVERTY_CODES)))
    return checkpointed(subset)


def quintile_sigma(spark: SparkSession, root: str) -> DataFrame:
    """Sigma of every complete survey year, from its five quintile shares."""
    return pf.survey_sigma(load_clean_values(spark, root))


def share_sum_check(spark: SparkSession, root: str, slack: float = 1.0) -> DataFrame:
    """Per survey: the sum of the five shares, whether it is off 100, and whether they rise."""
    return poverty.share_sum_check(pf.aligned_shares(load_clean_values(spark, root)), slack)


def sigma_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """Sigma at every year with observed income, linear between surveys and flat beyond them."""
    return pf.sigma_at_income_years(poverty_inputs(spark, root))


def sigma_carry_forward(spark: SparkSession, root: str, predict_end: int = 2025) -> DataFrame:
    """Sigma of each area's last income year held over the years up to ``predict_end``."""
    return pf.sigma_forward(pf.sigma_at_income_years(poverty_inputs(spark, root)), predict_end)


def _scored(spark: SparkSession, root: str, poverty_line: float = 730.0) -> DataFrame:
    clean = poverty_inputs(spark, root)
    sig = pf.sigma_at_income_years(clean)
    income = pf.income_series(clean).withColumnRenamed("value", "income")
    return poverty.poverty_scores(panel.align_series(sig, income, ["area_name"]), poverty_line=poverty_line)


def poverty_scores(spark: SparkSession, root: str) -> DataFrame:
    """The poverty score of every area and income year."""
    return _scored(spark, root).select("area_name", "period", "income", "sigma", "score")


def poverty_headcounts(spark: SparkSession, root: str) -> DataFrame:
    """The modelled share of the population below the poverty line per area and income year."""
    return poverty.poverty_headcounts(_scored(spark, root)).select("area_name", "period", "score", "headcount_pct")


def poverty_forecast(spark: SparkSession, root: str, predict_end: int = 2025) -> DataFrame:
    """Past and projected poverty headcounts of every area, up to ``predict_end``."""
    return pf.poverty_forecast(poverty_inputs(spark, root), predict_end)


def _reported(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("series_code") == REPORTED_HEADCOUNT_CODE).select("area_name", "period", "value")


def headcount_vs_reported(spark: SparkSession, root: str) -> DataFrame:
    """Modelled and officially reported headcounts in one labelled table."""
    clean = poverty_inputs(spark, root)
    return poverty.compare_headcount(pf.poverty_forecast(clean), _reported(clean))


def headcount_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per area, the mean gap between modelled and reported headcounts where both exist."""
    clean = poverty_inputs(spark, root)
    return summaries.headcount_gap(pf.poverty_forecast(clean), _reported(clean))


def poverty_growth_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Growth elasticity of the headcount between consecutive modelled years of each area."""
    return poverty.growth_elasticity(pf.poverty_forecast(poverty_inputs(spark, root)))


def poverty_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each area's change in modelled poverty between surveys, split into income growth and inequality."""
    clean = poverty_inputs(spark, root)
    income = pf.income_series(clean).withColumnRenamed("value", "income")
    return poverty.change_drivers(panel.align_series(pf.survey_sigma(clean), income, ["area_name"]))


def stored_panel_analyses(spark: SparkSession, root: str) -> DataFrame:
    """The trend and the poverty forecast in one table, both computed from a panel that is stored once."""
    stored = new_run_dir(spark, "stored_panel_analyses")
    upsert_panel(tables.observations(spark, root), stored)
    keys = ["area_name", "series_name", "period", "kind"]
    trend = trend_jobs.trend_forecast(spark, stored).select(F.lit("trend").alias("analysis"), *keys, "estimate")
    headcounts = poverty_forecast(spark, stored).withColumn("series_name", F.lit("headcount_pct"))
    return trend.unionByName(headcounts.select(
        F.lit("poverty").alias("analysis"), *keys, F.col("headcount_pct").alias("estimate")))


def poor_population_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Number of poor people per region and year: headcount share times population."""
    clean = poverty_inputs(spark, root)
    population = clean.filter(F.col("series_code") == POPULATION_CODE).select("area_name", "period", "value")
    return summaries.poor_population_by_region(
        pf.poverty_forecast(clean), population, tables.areas(spark, root)
    )


def region_totals(spark: SparkSession, root: str) -> DataFrame:
    """Population and population-weighted mean income per region and year."""
    return summaries.region_totals(
        load_clean_values(spark, root), tables.areas(spark, root), POPULATION_CODE, INCOME_CODE
    )


def area_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per registered area: indicators reported, span, income presence and survey count."""
    clean = load_clean_values(spark, root)
    return summaries.area_profile(tables.areas(spark, root), clean, INCOME_CODE, pf.SHARE_CODES)


def poverty_outlook(spark: SparkSession, root: str, predict_end: int = 2025) -> DataFrame:
    """Per area, the last modelled headcount against the projected one at the horizon."""
    return pf.poverty_outlook(pf.poverty_forecast(poverty_inputs(spark, root), predict_end))


def lorenz_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Inequality, headcount and poverty gap of every survey, from a lognormal distribution fitted to its five shares."""
    clean = poverty_inputs(spark, root)
    income = pf.income_series(clean).withColumnRenamed("value", "income")
    return lognormal.lorenz_headcounts(panel.align_series(pf.aligned_shares(clean), income, ["area_name"], "left"))
