"""The eight reports: hand-worked fixtures and a brute-force model on generated rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pomona.plans.quality import conflicting_prices
from pomona.plans.reports import REPORT_NAMES, HarvestReports, harvest_summary
from pomona.sources.csv import harvest_source, prices_source
from pomona.sources.records import harvest_records, price_records
from tests import brute_force
from tests.fixtures import write_delivery

ORDERED = {"best_gatherer_per_month", "best_revenue_gatherer_per_month"}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _check(built: HarvestReports, expected: dict):
    for name in REPORT_NAMES:
        got = _rows(built.report(name))
        if name in ORDERED:
            assert got == expected[name], name
        else:
            assert sorted(got, key=repr) == sorted(expected[name], key=repr), name


@pytest.mark.parametrize("fixture", ["basic", "edge"])
def test_reports_match_hand_worked_rows(spark, scratch, fixture):
    harvest_path, prices_path, expected = write_delivery(scratch, fixture)
    harvest, prices = harvest_source(spark, harvest_path), prices_source(spark, prices_path)
    _check(HarvestReports.from_inputs(harvest, prices), expected)


@pytest.mark.parametrize("fixture", ["basic", "edge"])
def test_summary_gives_the_same_reports(spark, scratch, fixture):
    harvest_path, prices_path, expected = write_delivery(scratch, fixture)
    harvest, prices = harvest_source(spark, harvest_path), prices_source(spark, prices_path)
    _check(HarvestReports.from_summary(harvest_summary(harvest, prices)), expected)


def test_reports_do_not_depend_on_partitioning(spark, scratch):
    harvest_path, prices_path, expected = write_delivery(scratch, "edge")
    harvest, prices = harvest_source(spark, harvest_path), prices_source(spark, prices_path)
    for parts in (1, 3, 7):
        _check(HarvestReports.from_inputs(harvest.repartition(parts), prices.repartition(parts)), expected)


def test_prices_never_change_weight_reports(spark, scratch):
    harvest_path, prices_path, expected = write_delivery(scratch, "basic")
    harvest = harvest_source(spark, harvest_path)
    no_prices = prices_source(spark, prices_path).limit(0)
    built = HarvestReports.from_inputs(harvest, no_prices)
    assert _rows(built.best_gatherer_per_month()) == expected["best_gatherer_per_month"]
    assert sorted(_rows(built.gatherer_speciality())) == sorted(expected["gatherer_speciality"])
    for name in REPORT_NAMES[2:]:
        assert built.report(name).count() == 0, name


# Generated inputs: few names and days so that keys collide, with NULLs,
# repeats, negative and zero amounts, whole numbers (ties) and doubled prices.
_names = st.sampled_from(["Ada", "Bo", "bo", " Cy", "Dée", None])
_fruits = st.sampled_from(["apple", "Apple", "pear", "plum ", None])
_days = st.sampled_from([dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 2, 1), dt.date(2024, 1, 1), None])
_amounts = st.one_of(
    st.none(),
    st.integers(-3, 20).map(Decimal),
    st.decimals(min_value=-5, max_value=50, places=3, allow_nan=False, allow_infinity=False),
)
_prices = st.one_of(st.none(), st.decimals(min_value=0, max_value=9, places=2, allow_nan=False, allow_infinity=False))
_harvest = st.lists(st.tuples(_names, _days, _fruits, _amounts), max_size=25)
_price_rows = st.lists(st.tuples(_fruits, _days, _prices), max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(harvest=_harvest, prices=_price_rows)
def test_reports_match_brute_force(spark, harvest, prices):
    h = harvest_records(spark.createDataFrame(harvest, "gatherer string, date date, fruit string, amount decimal(18,6)"))
    p = price_records(spark.createDataFrame(prices, "fruit string, date date, price decimal(18,6)"))
    want = brute_force.reports(harvest, prices)
    for built in (HarvestReports.from_inputs(h, p), HarvestReports.from_summary(harvest_summary(h, p))):
        for name in REPORT_NAMES:
            got = _rows(built.report(name))
            if name not in ORDERED:
                got = sorted(got, key=repr)
                assert got == sorted(want[name], key=repr), name
            else:
                assert got == want[name], name


def test_dates_of_different_types_meet_as_spark_compares_them(spark):
    harvest = harvest_records(
        spark.createDataFrame(
            [("Ada", dt.datetime(2024, 1, 5, 0, 0), "apple", 2.0), ("Bo", dt.datetime(2024, 1, 5, 9, 30), "apple", 3.0)],
            "gatherer string, date timestamp_ntz, fruit string, amount double",
        )
    )
    typed = price_records(spark.createDataFrame([("apple", dt.date(2024, 1, 5), 1.5)], "fruit string, date date, price double"))
    text = price_records(spark.createDataFrame([("apple", "2024-01-05", "1.5")], "fruit string, date string, price string"))
    built = HarvestReports.from_inputs(harvest, typed)
    assert _rows(built.gatherer_revenue_by_month()) == [("2024-01", "Ada", 3.0)]
    assert _rows(built.best_gatherer_per_month()) == [("2024-01", "Bo", 3.0)]
    assert HarvestReports.from_inputs(harvest, text).gatherer_revenue_by_month().count() == 0


def test_raw_typed_inputs_are_made_exact(spark):
    # Made-up rows whose double sum is not exact: 0.1 + 0.2 + 0.305 rounds to 0.61 only in decimal.
    harvest = spark.createDataFrame(
        [("Ada", dt.date(2024, 1, 1), "apple", 0.1), ("Ada", dt.date(2024, 1, 2), "apple", 0.2),
         ("Ada", dt.date(2024, 1, 3), "apple", 0.305)],
        "gatherer string, date date, fruit string, amount double",
    )
    prices = spark.createDataFrame([("apple", dt.date(2024, 1, 1), 1.0)], "fruit string, date date, price double")
    built = HarvestReports.from_inputs(harvest, prices)
    assert _rows(built.best_gatherer_per_month()) == [("2024-01", "Ada", 0.61)]


def test_many_large_prices_of_one_day_add_up(spark):
    # Made-up prices of one day that add up to more than 1e13.
    day = dt.date(2024, 1, 1)
    harvest = harvest_records(spark.createDataFrame([("Ada", day, "apple", Decimal(2))], "gatherer string, date date, fruit string, amount decimal(18,6)"))
    price = Decimal("999999999999.5")
    prices = price_records(spark.createDataFrame([("apple", day, price)] * 12, "fruit string, date date, price decimal(18,6)"))
    built = HarvestReports.from_summary(harvest_summary(harvest, prices))
    assert _rows(built.best_gatherer_per_month()) == [("2024-01", "Ada", 2.0)]
    assert _rows(built.best_earning_fruit_overall()) == [("apple", float(24 * price))]
    assert [r.counted_revenue for r in conflicting_prices(harvest, prices).collect()] == [float(24 * price)]
