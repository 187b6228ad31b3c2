"""Summary tables of small panels, worked out by hand."""

import pytest

from panelcast.operators import panel, quality, trend
from panelcast.plans.poverty_forecast import poverty_outlook
from panelcast.plans.trend_forecast import forecast_accuracy

CLEAN = "area_name string, series_code string, period int, series_name string, value double"
FORECAST = "area_name string, period int, kind string, income double, headcount_pct double"


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame([(1, "A", "North"), (2, "B", "North"), (3, "C", "South")],
                                 "area_id int, area_name string, region string")


@pytest.fixture(scope="module")
def clean(spark):
    rows = [("A", "POP", 2000, 10.0), ("A", "INC", 2000, 100.0), ("B", "POP", 2000, 30.0), ("B", "INC", 2000, 200.0),
            ("B", "POP", 2001, 40.0), ("X", "POP", 2000, 5.0), ("A", "S1", 1999, 1.0), ("A", "S2", 1999, 2.0),
            ("A", "S1", 2000, 1.0)]
    return spark.createDataFrame([(a, c, p, f"name of {c}", v) for a, c, p, v in rows], CLEAN)


@pytest.fixture(scope="module")
def forecast(spark):
    return spark.createDataFrame([
        ("A", 2000, "history", 100.0, 40.0), ("A", 2002, "history", 110.0, 30.0), ("A", 2003, "forecast", 110.0, 20.0),
        ("B", 2000, "history", 200.0, 10.0), ("B", 2001, "history", None, None)], FORECAST)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_growth_and_latest_values(spark):
    series = spark.createDataFrame([("A", "S", "n", 2000, 50.0, "r1"), ("A", "S", "n", 2002, 75.0, "r2"),
                                    ("B", "S", "n", 2000, 0.0, "r1"), ("B", "S", "n", 2001, 3.0, "r1")],
                                   "area_name string, series_code string, series_name string, period int, value double, release string")
    assert rows(panel.growth_rates(series)) == [("A", "n", 2002, 2000, 50.0), ("B", "n", 2001, 2000, None)]
    assert rows(panel.latest_values(series)) == [("A", "S", 2002, 75.0, "r2"), ("B", "S", 2001, 3.0, "r1")]


def test_completeness_and_coverage(spark):
    stored = spark.createDataFrame([("A", "S", 2000, "n", 1.0), ("A", "S", 2001, "n", None), ("A", "S", 2003, "n", 2.0),
                                    ("B", "S", 2000, "n", None)], CLEAN)
    assert rows(quality.series_completeness(stored)) == [("A", "n", 2, 2000, 2003, 2, 3)]
    assert rows(quality.coverage_by_period(stored)) == [("S", 2000, 1, 1), ("S", 2001, 0, 1), ("S", 2003, 1, 0)]


def test_trend_against_observations(spark):
    lines = spark.createDataFrame([("A", "n", 2000, "history", 1.0, 1.5), ("A", "n", 2001, "forecast", None, 2.0)],
                                  "area_name string, series_name string, period int, kind string, observed double, estimate double")
    assert rows(trend.compare_trend(lines)) == [
        ("A", "n", "estimate", 2000, 1.5), ("A", "n", "estimate", 2001, 2.0), ("A", "n", "observed", 2000, 1.0)]


def test_forecast_accuracy(spark):
    tested = spark.createDataFrame([("n", 10.0, 12.0), ("n", 0.0, 4.0), ("n", 5.0, None), ("m", 0.0, 1.0)],
                                   "series_name string, observed double, forecast double")
    assert rows(forecast_accuracy(tested)) == [("m", 1, 1.0, None), ("n", 2, 3.0, 20.0)]


def test_poverty_outlook(forecast):
    assert rows(poverty_outlook(forecast)) == [("A", 2002, 30.0, 2003, 20.0, -10.0), ("B", 2001, None, None, None, None)]
