import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from panelcast.operators.revisions import clean_values
from panelcast.sources import wide_csv

# made-up bulk file for the tests: invented areas, codes and values
F1 = [
    ",1972 [YR1972],1973 [YR1973],1974 [YR1974],Country Name,Series Code,Series Name",
    "0,1.5,,3.5,Aland,A.1,Plain rate",
    '1,10,20,30,"Borea, Rep.",B.2,"Output, PPP ""real"""',
    "2,,n/a,0,Aland,C.3,Sparse",
]


def _lines(spark, texts, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def test_f1_parse_unpivot_clean(spark):
    lines = _lines(spark, F1)
    fields = wide_csv.fields(lines, 7).orderBy("line_no").collect()
    assert len(fields) == 3
    assert fields[1].f4 == "Borea, Rep." and fields[1].f6 == 'Output, PPP "real"'
    assert fields[0].f2 == ""
    long = wide_csv.long_panel(lines, 1972, 3)
    assert long.count() == 9
    assert long.filter(F.col("value").isNotNull()).count() == 6
    rows = {(r.area_name, r.series_code, r.period): r.value for r in long.collect()}
    assert rows[("Aland", "C.3", 1974)] == 0.0 and rows[("Aland", "C.3", 1973)] is None
    assert rows[("Borea, Rep.", "B.2", 1973)] == 20.0


def test_bad_lines_go_to_quarantine(spark):
    texts = [
        F1[0],
        F1[1] + "\r",                                # carriage return is removed
        "3,1,2,3,Aland,A.1",                          # cut short
        '4,1,2,3,"Open quote,A.1,Plain rate',         # unclosed quote
        "5,1,2,3,Aland,A.1,Plain rate,extra",         # too many fields
        F1[1],                                        # repeat of line 2 after the return is removed
    ]
    lines = _lines(spark, texts)
    bad = sorted((r.line_no, r.line) for r in wide_csv.quarantine(lines, 7).collect())
    assert [b[0] for b in bad] == [3, 4, 5]
    assert wide_csv.fields(lines, 7).count() == 2
    assert wide_csv.long_panel(lines, 1972, 3).count() == 3


def _python_fields(line):
    try:
        rows = list(csv.reader(io.StringIO(line), strict=True))
    except csv.Error:
        return None
    return rows[0] if len(rows) == 1 else None


def test_parser_matches_python_csv_on_table(spark, data_dir):
    """Every line of the bulk-file table, checked against Python's csv module."""
    from panelcast.sources import tables

    root = os.path.join(data_dir, "odd")
    lines = tables.wide_lines(spark, root)
    local = lines.toPandas()
    want_valid = {}
    for r in local.itertuples():
        if r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        parsed = _python_fields(text)
        ok = parsed is not None and len(parsed) == 40 and text.count('"') % 2 == 0
        want_valid[(r.file_name, r.line_no)] = parsed if ok else None
    got = {(r.file_name, r.line_no): [r[f"f{i}"] for i in range(40)] for r in wide_csv.fields(lines).collect()}
    bad = {(r.file_name, r.line_no) for r in wide_csv.quarantine(lines).collect()}
    assert set(got) | bad == set(want_valid)
    for k, v in want_valid.items():
        if v is None:
            assert k in bad, k
        else:
            assert got[k] == v, k


def test_wide_export_round_trip(spark, tmp_path):
    from panelcast.operators.reshape import panel_to_wide

    panel = spark.createDataFrame(
        [("Borea, Rep.", "B.2", 1972, 'Output, PPP "real"', 1.5), ("Borea, Rep.", "B.2", 1974, 'Output, PPP "real"', None),
         ("Aland", "A.1", 1973, "Plain rate", 2.0), (" Spaced ", "A.1", 1972, "Plain rate", 3.0)],
        "area_name string, series_code string, period int, series_name string, value double")
    cat = spark.createDataFrame([("B.2", 'Output, PPP "real"'), ("A.1", "Plain rate")], "series_code string, series_name string")
    wide = panel_to_wide(panel, cat, 1972, 3)
    out = str(tmp_path / "wide")
    wide_csv.write_wide_csv(wide, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert '"Borea, Rep."' in text and '"Output, PPP ""real"""' in text
    back = wide_csv.read_wide_csv(spark, out, n_periods=0).collect()
    names = {(r.f0, r.f2) for r in back}
    assert ("Borea, Rep.", 'Output, PPP "real"') in names
    typed = wide_csv.read_wide_table(spark, out, wide.schema)
    assert sorted(tuple(r) for r in typed.collect()) == sorted(tuple(r) for r in wide.collect())


def test_read_wide_csv_file(spark, tmp_path):
    path = tmp_path / "bulk.csv"
    path.write_text("\n".join(F1) + "\n")
    rows = wide_csv.read_wide_csv(spark, str(path), n_periods=3).orderBy("f0").collect()
    assert len(rows) == 3
    assert rows[1].f4 == "Borea, Rep." and rows[1].f6 == 'Output, PPP "real"'
    assert rows[2].f2 == "n/a"


@pytest.mark.parametrize("n_fields", [1, 2, 40])
def test_line_pattern_counts_fields(spark, n_fields):
    from panelcast.functions.csv_fields import has_fields

    line = ",".join(['"a,b"'] * n_fields)
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(has_fields(F.col("line"), n_fields).alias("ok")).first().ok
    assert not df.select(has_fields(F.col("line"), n_fields + 1).alias("ok")).first().ok
