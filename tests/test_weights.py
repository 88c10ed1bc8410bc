"""Unusual weights and usual day weights, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from statistics import median

import pytest

from pomona.plans import weights as wt
from pomona.sources.records import harvest_records
from pomona.sources.tables import load_harvest
from tests.conftest import tables

HARVEST = "gatherer string, date date, fruit string, amount double"
DAY = dt.date(2024, 3, 9)


def unusual(rows, factor):
    amounts = defaultdict(list)
    for *_, fruit, amount in rows:
        if fruit is not None and amount is not None:
            amounts[fruit].append(Fraction(amount))
    usual = {f: median(a) for f, a in amounts.items()}
    deviation = {f: median(abs(x - usual[f]) for x in a) for f, a in amounts.items()}
    return sorted(
        (
            (g, d, f, a, float(usual[f]), float(deviation[f]))
            for g, d, f, a in rows
            if f is not None and a is not None and abs(Fraction(a) - usual[f]) > Fraction(str(factor)) * deviation[f]
        ),
        key=repr,
    )


@pytest.mark.parametrize("factor", [0, 1, 2.5, 20])
def test_medians_are_exact(spark, factor):
    rng = random.Random(8)
    rows = [("Ada", DAY, fruit, rng.choice([rng.gauss(9, 3), 5.0, 1e6 * rng.random()]) * sign) for fruit, n, sign in (("apple", 80, 1), ("pear", 41, -1), ("plum", 2, 1)) for _ in range(n)]
    rows += [("Bo", DAY, "fig", 1.000001), ("Bo", None, "fig", 1.000002), (None, DAY, "fig", 3.0), ("Cy", DAY, None, 1e9), ("Cy", DAY, "fig", None), ("Cy", DAY, "kiwi", 7.0)]
    rows += [("Di", DAY, "lime", a) for a in (1.0, 1.0, 2.0, 2.0, 500.0, 500.0)]
    harvest = harvest_records(spark.createDataFrame(rows, HARVEST))
    want = unusual([tuple(r) for r in harvest.collect()], factor)
    assert want
    assert sorted(map(tuple, wt.unusual_weights(harvest, factor).collect()), key=repr) == want


def test_a_weight_at_the_limit_is_usual(spark):
    rows = [("Ada", DAY, "apple", a) for a in (9.0, 10.0, 11.0, 30.0, 30.000001, -10.0)]
    got = wt.unusual_weights(harvest_records(spark.createDataFrame(rows[:4], HARVEST)), 19.5)
    assert [r["usual_deviation"] for r in got.collect()] == []  # median 10.5, deviation 1
    assert wt.unusual_weights(harvest_records(spark.createDataFrame([], HARVEST))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_day_weights_are_within_a_hundredth(spark, scale):
    folder, days = tables(scale), defaultdict(int)
    for gatherer, date, fruit, amount in load_harvest(spark, folder).dropna().collect():
        days[gatherer, date, fruit] += amount
    spans = defaultdict(list)
    for (_, date, fruit), weight in days.items():
        for later in range(12):
            month = date.year * 12 + date.month - 1 + later
            spans[f"{month // 12:04}-{month % 12 + 1:02}", fruit].append(float(weight))
    own = {(f"{date:%Y-%m}", fruit) for _, date, fruit in days}
    got = {(r["month"], r["fruit"]): r for r in wt.usual_day_weights(spark, folder).collect()}
    assert got.keys() == own
    for key, row in got.items():
        weights = spans[key]
        assert row["day_weights"] == len(weights)
        for name, q in (("low", 0.1), ("usual", 0.5), ("high", 0.9)):
            assert sum(w < row[name] for w in weights) <= (q + 0.01) * len(weights)
            assert sum(w > row[name] for w in weights) <= (1 - q + 0.01) * len(weights)
