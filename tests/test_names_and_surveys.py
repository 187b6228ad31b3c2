"""Misspelt names, fitted income distributions and moving forecasts, against versions that try everything."""

import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from panelcast.operators import lognormal, name_matching
from panelcast.plans.trend_forecast import trend_forecast

# made-up register and misspellings: case, outer spaces, swapped and missing letters, accents, very short names
REGISTER = ["Aland", "Aland, Rep. of", "Bland", "Çeronove", "Ñalü🙂torve", "Oz", "Q", "North Korva", "North Korvo", "korvo", " Padded "]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_equal_comparing_with_the_whole_register(spark):
    draw, asked = random.Random(9), [*REGISTER, None, "", " ", "aland ", "ALAND", "Ceronove", "padded", "Nalü🙂torve", "nowhere at all", "orth Korv"]
    for name in REGISTER * 8:
        letters = list(name)
        for _ in range(draw.randint(1, 3)):
            at = draw.randint(0, len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "é"])
        asked.append("".join(letters))
    requests = spark.createDataFrame(list(enumerate([*asked, "ALAND"])), "request_id long, area_name string")
    areas = spark.createDataFrame([(i, name) for i, name in enumerate([*REGISTER, "Aland"])], "area_id long, area_name string")
    rows = name_matching.resolve_requests(requests, areas).collect()
    assert len(rows) == len(asked) + 1
    for row in rows:
        name, want = row.requested_name, (None, None, 0)
        if name in REGISTER:
            want = (name, 0, 1)
        elif name is not None:
            near = {known: distance(name.strip(" ").lower(), known.strip(" ").lower()) for known in REGISTER}
            best = [known for known, d in near.items() if d == min(near.values())]
            if min(near.values()) <= 2:
                want = (best[0] if len(best) == 1 else None, min(near.values()), len(best))
        assert (row.matched_name, row.distance, row.n_nearest) == want, name


def lognormal_shares(sigma, factor=100.0):
    curve = [0.0, *[NormalDist().cdf(NormalDist().inv_cdf(k / 5) - sigma) for k in range(1, 5)], 1.0]
    return [factor * (b - a) for a, b in zip(curve, curve[1:])]


def test_known_distributions_are_found_again(spark):
    known = {1990: 0.0, 1991: 0.05, 1992: 0.4, 1993: 0.9, 1994: 2.5}
    rows = [("A", year, *lognormal_shares(sigma, factor), income) for year, sigma in known.items()
            for factor, income in ((100.0, 900.0),)]
    rows += [("B", 1990, *lognormal_shares(0.6, 3.0), None), ("B", 1991, 0.0, 10.0, 20.0, 30.0, 40.0, 500.0),
             ("B", 1992, *lognormal_shares(0.0), 730.0), ("B", 1993, *lognormal_shares(0.7), -5.0), ("B", 1994, *lognormal_shares(0.0), 100.0)]
    columns = "area_name string, period int, q1 double, q2 double, q3 double, q4 double, q5 double, income double"
    found = {(r.area_name, r.period): tuple(r)[2:] for r in lognormal.lorenz_headcounts(spark.createDataFrame(rows, columns)).collect()}
    people = np.random.default_rng(1).standard_normal(400_000)
    for year, sigma in known.items():
        got = found["A", year]
        assert got[0] == pytest.approx(sigma, abs=1e-6)
        assert got[1] == pytest.approx(math.erf(sigma / 2), abs=1e-6)
        incomes = 900 * np.exp(sigma * people - sigma ** 2 / 2)
        assert got[2] == pytest.approx(100 * (incomes < 730).mean(), abs=0.3)
        assert got[3] == pytest.approx(100 * np.maximum(1 - incomes / 730, 0).mean(), abs=0.3)
    assert found["B", 1990][0] == pytest.approx(0.6) and found["B", 1990][2:] == (None, None)
    assert found["B", 1991] == (None,) * 4
    assert found["B", 1992][2:] == pytest.approx((50, 0)) and found["B", 1994][2:] == pytest.approx((100, 100 - 100 / 7.3))
    assert found["B", 1993][0] == pytest.approx(0.7) and found["B", 1993][2:] == (None, None)


def test_fit_equals_trying_many_values():
    draw = np.random.default_rng(3)
    shares = draw.uniform(0.5, 40, (200, 5))  # also shares that don't rise
    tried = np.arange(0, 6, 0.001)
    curve = np.cumsum(shares, axis=1)[:, :4] / shares.sum(axis=1, keepdims=True)
    table = lognormal.normal_cdf(lognormal.POINTS[None, :] - tried[:, None])
    best = tried[((table[None] - curve[:, None]) ** 2).sum(axis=2).argmin(axis=1)]
    assert np.abs(lognormal.fit_sigma(shares) - best).max() < 0.0011
