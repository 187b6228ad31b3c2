"""Quality checks and revision handling on small made-up feeds."""

from datetime import datetime

from panelcast.operators import quality, revisions

OBS_SCHEMA = (
    "obs_id long, area_name string, series_code string, series_name string, period int, value string, "
    "release string, published_at timestamp_ntz, received_at timestamp_ntz"
)
A = datetime(2006, 4, 1)
B = datetime(2006, 10, 1)


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def feed(spark):
    # made-up records: one key revised by B, one B record arriving after A's re-delivery,
    # a repeated delivery, a marker value, and a late record of the older release
    rows = [
        (1, "X", "C.1", "Name one", 2000, "1.5", "RA", A, datetime(2006, 4, 1, 1)),
        (2, "X", "C.1", "Name one", 2000, " 2.5 ", "RB", B, datetime(2006, 10, 1, 1)),
        (3, "X", "C.1", "Name one", 2001, "..", "RA", A, datetime(2006, 4, 1, 2)),
        (3, "X", "C.1", "Name one", 2001, "..", "RA", A, datetime(2006, 4, 1, 2)),
        (4, "X", "C.1", "Name one", 2001, "7", "RB", B, datetime(2006, 10, 1, 2)),
        (5, "X", "C.1", "Name one", 2002, "3", "RB", B, datetime(2006, 10, 1, 3)),
        (6, "X", "C.1", "Name one", 2002, "4", "RA", A, datetime(2006, 11, 1, 0)),
        (7, "Y", "C.1", "Name one", 2000, "n/a", "RB", B, datetime(2006, 10, 1, 4)),
        (8, "Y", "C.1", "Name one", 2000, "9", "RA", A, datetime(2006, 4, 1, 3)),
        (9, "Nowhere", "C.9", "Unknown", 2000, "1", "RA", A, datetime(2006, 4, 1, 4)),
        (10, "X", "C.1", "Other name", 2003, "1", "RA", A, datetime(2006, 4, 1, 5)),
    ]
    return _obs(spark, rows)


def test_current_panel_latest_release_wins(spark):
    cur = {(r.area_name, r.period): r for r in revisions.current_panel(feed(spark)).collect()}
    assert cur[("X", 2000)].value == 2.5 and cur[("X", 2000)].release == "RB"
    assert cur[("X", 2001)].value == 7.0
    # the late record of the older release does not replace the newer one
    assert cur[("X", 2002)].value == 3.0 and cur[("X", 2002)].release == "RB"
    # a later missing value replaces an earlier number
    assert cur[("Y", 2000)].value is None and cur[("Y", 2000)].release == "RB"


def test_panel_as_of(spark):
    cur = {(r.area_name, r.period): r.value for r in revisions.panel_as_of(feed(spark), "2006-05-01 00:00:00").collect()}
    assert cur[("X", 2000)] == 1.5 and cur[("Y", 2000)] == 9.0 and ("X", 2002) not in cur


def test_late_arrivals(spark):
    late = revisions.late_arrivals(feed(spark)).collect()
    assert [(r.obs_id, r.newer_release) for r in late] == [(6, "RB")]


def test_release_revisions(spark):
    revs = {(r.area_name, r.period, r.release): r for r in revisions.release_revisions(feed(spark)).collect()}
    assert set(revs) == {("X", 2000, "RB"), ("X", 2001, "RB"), ("X", 2002, "RB"), ("Y", 2000, "RB")}
    assert revs[("X", 2001, "RB")].prev_value is None and revs[("X", 2001, "RB")].value == 7.0
    assert revs[("Y", 2000, "RB")].prev_value == 9.0 and revs[("Y", 2000, "RB")].value is None


def test_duplicates_unparseable_and_summary(spark):
    f = feed(spark)
    assert [(r.obs_id, r.copies) for r in quality.duplicate_records(f).collect()] == [(3, 2)]
    bad = sorted((r.obs_id, r.value) for r in quality.unparseable_values(f).collect())
    assert bad == [(3, ".."), (7, "n/a")]
    summary = {r.release: r for r in quality.release_summary(f).collect()}
    assert (summary["RA"].n_rows, summary["RA"].n_records, summary["RA"].n_missing) == (7, 6, 1)
    assert (summary["RB"].n_rows, summary["RB"].n_records, summary["RB"].n_missing) == (4, 4, 1)


def test_unknown_keys(spark):
    areas = spark.createDataFrame([("X",), ("Y",)], "area_name string")
    indicators = spark.createDataFrame([("C.1", "Name one")], "series_code string, series_name string")
    got = {(r.kind, r.key_text): r.n_rows for r in quality.unknown_keys(feed(spark), areas, indicators).collect()}
    assert got == {("area", "Nowhere"): 1, ("series", "C.9"): 1, ("name", "C.1 | Other name"): 1}


def test_request_validation(spark):
    areas = spark.createDataFrame([("Aland",), ("Borea, Rep. of",)], "area_name string")
    indicators = spark.createDataFrame([("Plain rate",)], "series_name string")
    # made-up requests: exact, near (case and trailing space), unknown, reversed, repeats with a null horizon
    reqs = spark.createDataFrame([
        (1, "Aland", "Plain rate", 1990, 2000, 2015),
        (2, "aland ", "Plain rate", 1990, 2000, 2015),
        (3, "Nowhere", "Other", 2000, 1990, None),
        (4, "Aland", "Plain rate", 1990, 2000, 2015),
        (5, "Nowhere", "Other", 2000, 1990, None),
        (6, "Aland", "Plain rate", 1990, 2000, None),
    ], "request_id long, area_name string, series_name string, start_period int, end_period int, predict_end int")
    got = {r.request_id: r for r in quality.request_validation(reqs, areas, indicators).collect()}
    assert (got[1].area_known, got[1].area_near, got[1].series_known, got[1].range_ok) == (True, False, True, True)
    assert (got[2].area_known, got[2].area_near) == (False, True)
    assert (got[3].area_known, got[3].area_near, got[3].series_known, got[3].range_ok, got[3].has_horizon) == (
        False, False, False, False, False)
    assert [got[i].repeat_of for i in range(1, 7)] == [None, None, None, 1, 3, None]
