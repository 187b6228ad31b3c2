"""Inequality and poverty from an income distribution fitted to the shares of five equal groups.

Incomes are taken as lognormal. The one parameter that shapes such a distribution, sigma, is the one
whose Lorenz curve comes closest to the observed one at its four inner points. Mean income then places it against the
poverty line. The search runs in numpy, a batch of surveys at a time: a table of curves gives the best region, and
bisection of the slope of the squared error the exact place.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = ("q1", "q2", "q3", "q4", "q5")
POINTS = np.array([NormalDist().inv_cdf(k / 5) for k in range(1, 5)])
STEP, LARGEST = 0.05, 12.0  # spacing and end of the table of curves
SMALLEST = 1e-7  # below this, all incomes count as equal

_below = np.frompyfunc(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)), 1, 1)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    return _below(x).astype(float)


def fit_sigma(shares: np.ndarray) -> np.ndarray:
    """Sigma for each row of five positive shares."""
    curve = np.cumsum(shares, axis=1)[:, :4] / shares.sum(axis=1, keepdims=True)
    grid = np.arange(0, LARGEST + STEP, STEP)
    table = normal_cdf(POINTS[None, :] - grid[:, None])
    errors = sum((table[None, :, k] - curve[:, k, None]) ** 2 for k in range(4))
    near = grid[errors.argmin(axis=1)]
    low, high = np.maximum(near - STEP, 0), near + STEP
    for _ in range(45):
        middle = (low + high) / 2
        place = POINTS[None, :] - middle[:, None]
        falling = ((normal_cdf(place) - curve) * np.exp(-place * place / 2)).sum(axis=1) > 0
        low, high = np.where(falling, middle, low), np.where(falling, high, middle)
    return np.where(high < SMALLEST, 0.0, high)


def poverty_measures(shares: np.ndarray, income: np.ndarray, line: float) -> np.ndarray:
    """For each survey: sigma, Gini index, headcount and poverty gap in percent; nan where it can't be told."""
    found = np.full((len(shares), 4), np.nan)
    usable = (shares > 0).all(axis=1)
    sigma = fit_sigma(shares[usable]) if usable.any() else np.empty(0)
    found[usable, 0], found[usable, 1] = sigma, 2 * normal_cdf(sigma / math.sqrt(2)) - 1
    rows = np.flatnonzero(usable & (income > 0))
    sigma, ratio = found[rows, 0], line / income[rows]
    with np.errstate(divide="ignore", invalid="ignore"):
        place = np.where(ratio == 1, 0.0, np.log(ratio) / sigma)
    found[rows, 2] = 100 * normal_cdf(place + sigma / 2)
    found[rows, 3] = found[rows, 2] - 100 / ratio * normal_cdf(place - sigma / 2)
    return found


def lorenz_headcounts(surveys: DataFrame, line: float = 730.0) -> DataFrame:
    """``area_name, period, sigma, gini, headcount_pct, poverty_gap_pct`` of every survey.

    ``surveys`` holds the shares ``q1`` to ``q5``, from the poorest fifth on, and the mean ``income``. All measures are null if a
    share isn't positive; headcount and gap are null without a positive income.
    """
    @F.pandas_udf("array<double>")
    def measures(q1: pd.Series, q2: pd.Series, q3: pd.Series, q4: pd.Series, q5: pd.Series, income: pd.Series) -> pd.Series:
        shares = np.stack([q.to_numpy(float) for q in (q1, q2, q3, q4, q5)], axis=1)
        found = poverty_measures(shares, income.to_numpy(float, na_value=np.nan), line)
        return pd.Series(list(found))

    rows = surveys.select("area_name", "period", measures(*SHARES, "income").alias("m"))
    names = ("sigma", "gini", "headcount_pct", "poverty_gap_pct")
    return rows.select("area_name", "period", *[
        F.when(~F.isnan(F.col("m")[i]), F.col("m")[i]).alias(name) for i, name in enumerate(names)])
