"""Values of unpriced harvests and yearly revenue changes, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from pomona.functions.exact import to_hundredths
from pomona.plans.market import fruit_revenue_change, revenue_change, value_of_unpriced
from pomona.sources.records import harvest_records, price_records
from pomona.sources.tables import load_harvest, load_prices
from tests.conftest import tables

HARVEST, PRICES = "gatherer string, date date, fruit string, amount double", "fruit string, date date, price double"


def _inputs(spark, harvest, prices):
    return harvest_records(spark.createDataFrame(harvest, HARVEST)), price_records(spark.createDataFrame(prices, PRICES))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_unpriced_harvests_take_the_last_earlier_price(spark):
    def day(number):
        return dt.date(2024, 1, number)

    harvest = [
        ("Ada", day(1), "apple", 1.0),  # before any price
        ("Ada", day(7), "apple", 2.0),  # two prices on the 5th, and none that counts on the 6th
        ("Bo", day(7), "apple", 2.0),
        ("Bo", day(5), "apple", 50.0),  # priced
        ("Bo", day(6), "apple", 60.0),  # listed without a value, so not unpriced
        ("Cy", day(7), "Apple", 3.0),
        ("Cy", None, "apple", 4.0),
        ("Cy", day(7), None, None),
    ]
    prices = [("apple", day(5), 3.0), ("apple", day(5), 2.5), ("apple", day(6), None), ("apple", day(9), 9.0), ("apple", None, 7.0)]
    assert _sorted(value_of_unpriced(*_inputs(spark, harvest, prices))) == sorted(
        [
            ("2024-01", "apple", 5.0, 4.0, 10.0),
            ("2024-01", "Apple", 3.0, None, None),
            (None, "apple", 4.0, None, None),
            ("2024-01", None, None, None, None),
        ],
        key=repr,
    )


def test_revenue_change_splits_weight_and_price(spark):
    before, now, lone = dt.date(2023, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 6, 1)
    harvest = [
        ("Ada", before, "apple", 10.0),
        ("Ada", now, "apple", 15.0),
        ("Ada", before, "pear", 4.0),  # not picked this year
        ("Ada", now, "plum", 2.0),  # not picked last year
        ("Ada", now, "plum", None),
        ("Ada", lone, "apple", 9.0),  # nothing the June before
    ]
    prices = [("apple", before, 2.0), ("apple", now, 3.0), ("pear", before, 1.0), ("plum", now, 5.0), ("apple", lone, 1.0)]
    assert _sorted(revenue_change(*_inputs(spark, harvest, prices))) == [
        ("2024-05", "apple", 45.0, 20.0, 10.0, 15.0),
        ("2024-05", "pear", 0.0, 4.0, -4.0, 0.0),
        ("2024-05", "plum", 10.0, 0.0, 10.0, 0.0),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_change_matches_fractions(spark, scale):
    folder = tables(scale)
    prices, totals = defaultdict(list), defaultdict(lambda: [Fraction(0), Fraction(0)])
    for fruit, date, price in load_prices(spark, folder).dropna().toLocalIterator():
        prices[date, fruit].append(Fraction(price))
    for _, date, fruit, amount in load_harvest(spark, folder).dropna(subset=["date", "fruit", "amount"]).toLocalIterator():
        for price in prices.get((date, fruit), []):
            total = totals[(date.year, date.month), fruit]
            total[0] += Fraction(amount)
            total[1] += Fraction(amount) * price
    months, want = {m for m, _ in totals}, []
    for year, month in months:
        if (year - 1, month) not in months:
            continue
        for fruit in {f for m, f in totals if m in ((year, month), (year - 1, month))}:
            w, r = totals.get(((year, month), fruit), (Fraction(0), Fraction(0)))
            w0, r0 = totals.get(((year - 1, month), fruit), (Fraction(0), Fraction(0)))
            changes = ((w - w0) * r0 / w0, r - w * r0 / w0) if w0 else (r - r0, Fraction(0))
            want.append((f"{year:04}-{month:02}", fruit, *map(to_hundredths, (r, r0, *changes))))
    assert want
    assert _sorted(fruit_revenue_change(spark, folder)) == sorted(want, key=repr)


def test_halves_round_away_from_zero():
    cases = {"0.005": 0.01, "-0.005": -0.01, "0.0049999": 0.0, "-0.001": 0.0, "12.345": 12.35}
    assert {text: to_hundredths(Fraction(Decimal(text))) for text in cases} == cases
