"""Price levels, gains by waiting and forecasts, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from pomona.plans import outlook, selling
from pomona.sources.records import harvest_records, price_records
from pomona.sources.tables import load_harvest, load_prices
from tests.conftest import tables

HARVEST, PRICES = "gatherer string, date date, fruit string, amount double", "fruit string, date date, price double"


def day(number, month=5, year=2024):
    return dt.date(year, month, number)


def least_cost(values, cost):
    """The cost of the best split, looking at all of them."""
    best = [0.0]
    for t in range(1, len(values) + 1):
        spread = lambda s: float(((values[s:t] - values[s:t].mean()) ** 2).sum())
        best.append(min(best[s] + spread(s) + cost for s in range(t)))
    return best[-1]


@pytest.mark.parametrize("cost", [0.01, 0.3, 5.0])
def test_spells_cost_least(cost):
    rng = np.random.default_rng(4)
    for n in (1, 2, 40, 90):
        values = np.repeat(rng.normal(size=n), 3)[:n] + rng.normal(size=n) * 0.2
        begins = selling.spells(values, cost)
        parts = np.split(values, begins[1:])
        assert begins[0] == 0 and all(len(p) for p in parts)
        assert sum(((p - p.mean()) ** 2).sum() + cost for p in parts) == pytest.approx(least_cost(values, cost), abs=1e-9)


def test_price_levels(spark):
    prices = [("apple", day(d), 2.0 if d < 9 else 20.0) for d in range(1, 20)] * 2
    prices += [("apple", day(3), 9.0), ("apple", day(25), 0.0), ("apple", day(26), None), ("apple", None, 5.0), (None, day(1), 1.0), ("pear", day(7), 3.0)]
    got = selling.price_levels(price_records(spark.createDataFrame(prices, PRICES)))
    rows = [(*r[:4], round(r[4], 9)) for r in sorted(got.collect())]
    assert rows == [("apple", day(1), day(8), 8, 2.0), ("apple", day(9), day(19), 11, 20.0), ("pear", day(7), day(7), 1, 3.0)]


def test_every_market_day_lies_in_one_level(spark):
    folder, prices = tables("odd"), {}
    for fruit, date, price in load_prices(spark, folder).dropna().collect():
        if price > 0:
            prices[fruit, date] = min(price, prices.get((fruit, date), price))
    levels = defaultdict(list)
    for fruit, start, end, days, usual in selling.price_shifts(spark, folder).collect():
        inside = [float(p) for (f, d), p in prices.items() if f == fruit and start <= d <= end]
        assert len(inside) == days and usual == pytest.approx(math.exp(np.mean(np.log(inside))))
        levels[fruit].append(days)
    assert sum(map(sum, levels.values())) == len(prices)


def test_gain_by_waiting(spark):
    harvest = [("Ada", day(1), "apple", 10.0), ("Bo", day(1), "apple", 2.0), ("Bo", day(3), "apple", 1.0), ("Bo", day(2), "apple", 9.0), ("Cy", day(1), "apple", None), ("Cy", None, "apple", 1.0)]
    prices = [("apple", day(1), 1.0), ("apple", day(1), 5.0), ("apple", day(3), 3.0), ("apple", day(7), 3.0), ("apple", day(8), 4.0), ("apple", day(4), None)]
    inputs = harvest_records(spark.createDataFrame(harvest, HARVEST)), price_records(spark.createDataFrame(prices, PRICES))
    assert [tuple(r) for r in selling.gain_by_waiting(*inputs).collect()] == [("2024-05", "apple", 15.0, 40.0, 3.0)]


def test_forecasts_use_only_earlier_years(spark):
    months = [(y, m) for y in range(2019, 2024) for m in range(1, 13)]
    harvest = [("Ada", day(1, m, y), "apple", 10.0 * m * (2 if y == 2023 else 1)) for y, m in months]
    prices = price_records(spark.createDataFrame([("apple", day(1, m, y), 1.0) for y, m in months], PRICES))
    rows = outlook.forecast_revenue(harvest_records(spark.createDataFrame(harvest, HARVEST)), prices).collect()
    got = {r["month"]: (round(r["forecast_revenue"], 6), r["actual_revenue"]) for r in rows}
    assert len(rows) == len(got) == 48
    # Until 2023 every year was alike; its doubled revenue shows in the next forecast only.
    assert got["2021-03"] == (30.0, 30.0) and got["2023-03"] == (30.0, 60.0)
    assert got["2024-03"][0] > 45 and got["2024-03"][1] is None
    assert outlook.forecast_revenue(harvest_records(spark.createDataFrame([], HARVEST)), prices).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_years_revenue(spark, scale):
    folder, revenue = tables(scale), defaultdict(float)
    prices = defaultdict(list)
    for fruit, date, price in load_prices(spark, folder).dropna().collect():
        prices[fruit, date].append(float(price))
    for _, date, fruit, amount in load_harvest(spark, folder).dropna(subset=["date", "fruit", "amount"]).collect():
        for price in prices.get((fruit, date), []):
            revenue[fruit, f"{date:%Y-%m}"] += float(amount) * price
    rows = outlook.revenue_outlook(spark, folder).collect()
    tested = [r for r in rows if r["actual_revenue"] is not None]
    assert len(tested) == 3 * (len(rows) - len(tested)) == 36 * len({f for f, _ in revenue})
    year_before = lambda month: f"{int(month[:4]) - 1:04}{month[4:]}"
    for r in tested:
        assert r["actual_revenue"] == pytest.approx(revenue.get((r["fruit"], r["month"]), 0.0), abs=0.006)
    error = sum(abs(r["forecast_revenue"] - r["actual_revenue"]) for r in tested)
    assert error < sum(abs(revenue.get((r["fruit"], year_before(r["month"])), 0.0) - r["actual_revenue"]) for r in tested)
