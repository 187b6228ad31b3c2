import pytest
from pyspark.sql import functions as F
from panelcast.plans.poverty_forecast import INCOME_CODE, SHARE_CODES, poverty_forecast
from tests.helpers import CLEAN_SCHEMA

# made-up quintile shares and incomes for the tests
FIRST = [6, 10, 15, 22, 47]
SECOND = [5, 10, 15, 20, 50]


def _panel(spark, second_survey_year=2006):
    income = [800, 830, 850, 900, 1000, 1040, 1100, 1180]
    rows = [("Z", INCOME_CODE, 2000 + i, "income", float(v)) for i, v in enumerate(income)]
    for year, shares in ((2002, FIRST), (second_survey_year, SECOND)):
        rows += [("Z", code, year, code, float(s)) for code, s in zip(SHARE_CODES, shares)]
    # an incomplete survey year must be ignored
    rows += [("Z", SHARE_CODES[0], 2004, SHARE_CODES[0], 1.0)]
    # an area with surveys but no income gives no rows
    rows += [("NoIncome", code, 2002, code, float(s)) for code, s in zip(SHARE_CODES, FIRST)]
    # an area with income but no surveys keeps its rows with null sigma
    rows += [("NoSurvey", INCOME_CODE, 2000 + i, "income", float(v)) for i, v in enumerate(income)]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


EXPECTED = [
    (2000, "history", 800, 0.725948, 51.511305),
    (2001, "history", 830, 0.725948, 49.488564),
    (2002, "history", 850, 0.725948, 48.180646),
    (2003, "history", 900, 0.742103, 45.920110),
    (2004, "history", 1000, 0.758259, 41.320957),
    (2005, "history", 1040, 0.774414, 40.337107),
    (2006, "history", 1100, 0.790569, 38.625028),
    (2007, "history", 1180, 0.790569, 35.266678),
    (2008, "forecast", 1213.214286, 0.790569, 33.966917),
    (2009, "forecast", 1268.928571, 0.790569, 31.903169),
]


def test_poverty_pipeline(spark):
    out = poverty_forecast(_panel(spark), predict_end=2009).collect()
    z = sorted((r for r in out if r.area_name == "Z"), key=lambda r: r.period)
    assert len(z) == len(EXPECTED)
    for r, (period, kind, income, sigma, pct) in zip(z, EXPECTED):
        assert (r.period, r.kind) == (period, kind)
        assert r.income == pytest.approx(income, abs=1e-6)
        assert r.sigma == pytest.approx(sigma, abs=1e-6)
        assert r.headcount_pct == pytest.approx(pct, abs=1e-6)
    assert not [r for r in out if r.area_name == "NoIncome"]
    no_survey = [r for r in out if r.area_name == "NoSurvey"]
    assert len(no_survey) == 10 and all(r.sigma is None and r.headcount_pct is None for r in no_survey)


def test_sigma_stays_at_last_income_year(spark):
    out = poverty_forecast(_panel(spark, second_survey_year=2010), predict_end=2009)
    z = {r.period: r for r in out.filter(F.col("area_name") == "Z").collect()}
    assert z[2007].sigma == pytest.approx(0.766336, abs=1e-6)
    assert z[2008].sigma == pytest.approx(0.766336, abs=1e-6)
    assert z[2008].headcount_pct == pytest.approx(32.294013, abs=1e-6)
    assert z[2009].headcount_pct == pytest.approx(30.209122, abs=1e-6)
