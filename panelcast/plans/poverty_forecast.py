"""Past and projected poverty headcounts of every area.

* ``sigma`` per survey year from the five quintile shares, interpolated onto the
  years with observed mean income (flat beyond the surveys, null without any),
  and held at the last income year's value over the forecast years.
* Mean income: history rows use the observed income; forecast rows extend the
  last segment of the income's segmented trend (``min_length`` 2 by default).
* The headcount follows from income and sigma by the score and CDF of
  ``panelcast.functions.poverty``; it is null where income is not positive or
  sigma is null or 0.

Every step is keyed by area, so the pipeline partitions by area and no area's
rows leave their partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import fill, panel, poverty
from panelcast.plans.trend_forecast import trend_forecast

INCOME_CODE = "NNI.PCAP.KN"
SHARE_CODES = ("ISH.QNT.1", "ISH.QNT.2", "ISH.QNT.3", "ISH.QNT.4", "ISH.QNT.5")
KEYS = ["area_name"]


def aligned_shares(clean: DataFrame, share_codes: Sequence[str] = SHARE_CODES) -> DataFrame:
    return panel.align_indicators(clean, {c: f"q{i + 1}" for i, c in enumerate(share_codes)})


def income_series(clean: DataFrame, income_code: str = INCOME_CODE) -> DataFrame:
    return clean.filter(F.col("series_code") == income_code).select(*KEYS, "period", "value")


def survey_sigma(clean: DataFrame, share_codes: Sequence[str] = SHARE_CODES) -> DataFrame:
    return poverty.share_dispersion(aligned_shares(clean, share_codes))


def sigma_at_income_years(clean: DataFrame, income_code: str = INCOME_CODE,
                          share_codes: Sequence[str] = SHARE_CODES) -> DataFrame:
    targets = income_series(clean, income_code).select(*KEYS, "period")
    return fill.interpolate(survey_sigma(clean, share_codes), targets, KEYS, "sigma")


def sigma_forward(sigma_hist: DataFrame, predict_end=2025) -> DataFrame:
    return fill.carry_forward(sigma_hist, KEYS, predict_end, "sigma")


def poverty_forecast(
    clean: DataFrame,
    predict_end=2025,
    poverty_line: float = 730.0,
    max_breaks: int = 5,
    min_length: int = 2,
    income_code: str = INCOME_CODE,
    share_codes: Sequence[str] = SHARE_CODES,
) -> DataFrame:
    """``area_name, period, kind, income, sigma, headcount_pct`` for history and forecast years.

    ``clean`` holds clean panel values with ``area_name, series_code, period, value``.
    """
    income = income_series(clean, income_code)
    trend = trend_forecast(income, KEYS, predict_end, max_breaks, min_length)
    sigma_hist = fill.interpolate(survey_sigma(clean, share_codes), income.select(*KEYS, "period"), KEYS, "sigma")
    sigma_all = sigma_hist.unionByName(sigma_forward(sigma_hist, predict_end))
    rows = trend.select(
        *KEYS, "period", "kind",
        F.when(F.col("kind") == "history", F.col("observed")).otherwise(F.col("estimate")).alias("income"),
    ).transform(lambda r: panel.align_series(r, sigma_all, KEYS, "left"))
    scored = poverty.poverty_headcounts(poverty.poverty_scores(rows, poverty_line=poverty_line))
    return scored.select(*KEYS, "period", "kind", "income", "sigma", "headcount_pct")


def poverty_outlook(forecast: DataFrame) -> DataFrame:
    """Per area: the headcount of the last history year against the last projected year.

    ``change_pp`` is the projected minus the last modelled headcount, in percentage
    points; the projection columns are null when an area has no forecast years.
    """
    hist = F.col("kind") == "history"
    last_hist = F.max_by(F.struct("period", "headcount_pct"), F.when(hist, F.col("period")))
    last_fc = F.max_by(F.struct("period", "headcount_pct"), F.when(~hist, F.col("period")))
    per_area = forecast.groupBy(*KEYS).agg(last_hist.alias("_h"), last_fc.alias("_f"),
                                           F.max(F.when(~hist, F.col("period"))).alias("_fp"))
    return per_area.select(
        *KEYS,
        F.col("_h.period").alias("last_history_period"),
        F.col("_h.headcount_pct").alias("last_history_headcount"),
        F.col("_fp").alias("horizon_period"),
        F.when(F.col("_fp").isNotNull(), F.col("_f.headcount_pct")).alias("horizon_headcount"),
        F.when(F.col("_fp").isNotNull(), F.col("_f.headcount_pct") - F.col("_h.headcount_pct")).alias("change_pp"),
    )
