"""Running jobs from the command line with parameters of their own."""

import pytest
from pyspark.sql import functions as F

from panelcast import __main__ as command
from panelcast.plans import trend_jobs


def test_forecast_of_one_series(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    area, indicator = trend_jobs.trend_forecast(spark, root).groupBy("area_name", "series_name").count().orderBy(F.desc("count"), "area_name").first()[:2]
    out = str(tmp_path / "out")
    given = ["one_series_forecast", root, out, "--set", f"area={area}", "--set", f"indicator={indicator}", "--set", "start=1980", "--set", "predict_end=2011"]
    assert command.main(given) == 0
    rows = spark.read.parquet(out).collect()
    assert {(r.area_name, r.series_name) for r in rows} == {(area, indicator)}
    assert min(r.period for r in rows) >= 1980 and max(r.period for r in rows) == 2011


@pytest.mark.parametrize("given", [[], ["--set", "area=A"], ["--set", "area=A", "--set", "indicator=B", "--set", "horizon=3"],
                                   ["--set", "area=A", "--set", "indicator=B", "--set", "start=soon"]])
def test_wrong_parameters_are_reported(given, tmp_path):
    with pytest.raises(SystemExit):
        command.main(["one_series_forecast", "store", str(tmp_path / "out"), *given])
