from pyspark.sql import functions as F

from panelcast.functions.numbers import is_number, parse_number


def test_number_rule(spark):
    cases = [
        ("12.5", 12.5), (" 12.5  ", 12.5), ("3.1416E+02", 314.16), ("1.0319E-01", 0.10319), ("-7", -7.0),
        ("+4.0", 4.0), ("10000717", 10000717.0), ("0", 0.0), ("", None), ("..", None), ("n/a", None),
        ("NaN", None), ("inf", None), ("12,345.6", None), ("1,002", None), ("1d", None), (None, None),
        ("1.", None), ("e5", None), ("12.5\n", None), ("1e999", None), ("-1e999", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = df.select("t", parse_number("t").alias("v"), is_number("t").alias("ok")).collect()
    for (text, want), row in zip(cases, got):
        assert row.t == text
        if want is None:
            assert row.v is None and row.ok is False, text
        else:
            assert abs(row.v - want) < 1e-12 and row.ok is True, text


def test_parse_is_vectorised(spark):
    df = spark.range(3).select(F.lit(" 1.5 ").alias("t"))
    plan = df.select(parse_number("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
