"""Bulk-file jobs against a brute-force reading with Python's csv module."""

import csv
import io
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelcast.plans import wide_jobs
from tests.test_properties import _reference_segments

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _number(text):
    t = text.strip(" ")
    return float(t) if NUMBER.match(t) else None


def _parse(line):
    if line.count('"') % 2:
        return None
    try:
        rows = list(csv.reader(io.StringIO(line), strict=True))
    except csv.Error:
        return None
    return rows[0] if len(rows) == 1 and len(rows[0]) == 40 else None


@pytest.fixture(scope="module")
def brute(spark, data_dir):
    from panelcast.sources import tables

    root = os.path.join(data_dir, "odd")
    local = tables.wide_lines(spark, root).toPandas().sort_values(["file_name", "line_no"])
    data = []
    for r in local.itertuples():
        if r.line_no > 1:
            data.append((r.file_name, r.line_no, r.line[:-1] if r.line.endswith("\r") else r.line))
    return root, data


def test_quarantine_and_duplicates(spark, brute):
    root, data = brute
    want_bad = sorted((f, n, t) for f, n, t in data if _parse(t) is None)
    got_bad = sorted(tuple(r) for r in wide_jobs.wide_line_quarantine(spark, root).collect())
    assert got_bad == want_bad
    counts = Counter(t for _, _, t in data)
    first = {}
    for f, n, t in data:
        first.setdefault(t, (f, n))
    want_dup = sorted((t, c, *first[t]) for t, c in counts.items() if c > 1)
    got_dup = sorted(tuple(r) for r in wide_jobs.wide_duplicate_lines(spark, root).collect())
    assert got_dup == want_dup


def test_unpivot_and_ingest(spark, brute):
    root, data = brute
    want_unpivot = []
    want_long = Counter()
    seen = set()
    for f, n, t in data:
        fields = _parse(t)
        if fields is None:
            continue
        for i in range(1, 37):
            want_unpivot.append((f, n, 1971 + i, fields[37], fields[38], fields[39], fields[i]))
            if t not in seen:
                want_long[(fields[37], fields[38], fields[39], 1971 + i, _number(fields[i]))] += 1
        seen.add(t)
    got_unpivot = sorted(tuple(r) for r in wide_jobs.unpivot_wide(spark, root).collect())
    assert got_unpivot == sorted(want_unpivot)
    got_long = Counter(tuple(r) for r in wide_jobs.ingest_wide_release(spark, root).collect())
    assert got_long == want_long


def _trend(points, predict_end, min_length=3):
    """Brute-force segmented trend of one series: list of (period, kind, segment, observed, estimate)."""
    points = sorted(points)
    xs = np.array([p for p, _ in points], dtype=float)
    ys = [v for _, v in points]
    seg = _reference_segments(ys, 5, min_length)
    lines = {}
    for s in set(seg):
        idx = [i for i, g in enumerate(seg) if g == s]
        if len(idx) > 1:
            lines[s] = np.polyfit(xs[idx], np.array(ys)[idx], 1)
        else:
            lines[s] = None

    def est(s, x):
        return None if lines[s] is None else lines[s][0] * x + lines[s][1]

    out = [(p, "history", seg[i], v, est(seg[i], p)) for i, (p, v) in enumerate(points)]
    last = points[-1][0]
    out += [(p, "forecast", seg[-1], None, est(seg[-1], p)) for p in range(last + 1, predict_end + 1)]
    return out


def test_wide_to_forecast(spark, brute):
    root, data = brute
    best = {}
    for f, n, t in data:
        fields = _parse(t)
        if fields is None:
            continue
        for i in range(1, 37):
            v = _number(fields[i])
            key = (fields[37], fields[39], 1971 + i)
            if v is not None and (key not in best or (f, n) < best[key][0]):
                best[key] = ((f, n), v)
    series = defaultdict(list)
    for (area, name, period), (_, v) in best.items():
        series[(area, name)].append((period, v))
    want = {}
    for k, pts in series.items():
        for row in _trend(pts, 2015):
            want[(*k, row[0])] = row[1:]
    got = {(r.area_name, r.series_name, r.period): (r.kind, r.segment, r.observed, r.estimate)
           for r in wide_jobs.wide_to_forecast(spark, root).collect()}
    assert set(got) == set(want)
    for k, (kind, seg, obs, est) in want.items():
        g = got[k]
        assert (g[0], g[1], g[2]) == (kind, seg, obs), k
        assert (g[3] is None) == (est is None), k
        if est is not None:
            assert g[3] == pytest.approx(est, rel=1e-6, abs=1e-6), k
