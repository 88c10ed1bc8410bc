"""Loading raw deliveries and matching gatherer names. All cells are made up, some damaged on purpose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pomona.plans.gatherers import fruit_performance, identities
from pomona.plans.reports import gatherer_volume_by_month
from pomona.sources.records import harvest_records

DAY = dt.date(2024, 3, 9)
HARVEST, PRICES = "gatherer string, date string, fruit string, amount string", "fruit string, date string, price string"


def test_spellings_of_a_name_are_one_person(spark):
    names = ["Zoé Lee"] * 2 + ["Lee,  Zoé", 'zoé "lee"', " ZOÉ LEE ", "Zoe Lee", "Lee, Zoé, Dr", "b", "B", "", None]
    got = identities(spark.createDataFrame([(n,) for n in names], "gatherer string"))
    people = {r.gatherer: (r.person, r.records) for r in got.collect()}
    same = {n: ("Zoé Lee", names.count(n)) for n in names[:5]}
    assert people == same | {"Zoe Lee": ("Zoe Lee", 1), "Lee, Zoé, Dr": ("Lee, Zoé, Dr", 1), "b": ("B", 1), "B": ("B", 1), "": ("", 1)}


def test_performance_compares_weight_per_day(spark):
    rows = [
        ("Ada", DAY, "apple", 6.0),
        ("Ada", DAY, "apple", 3.0),
        ("Bo", DAY, "apple", 2.0),
        ("Bo", dt.date(2024, 3, 10), "apple", 1.0),
        ("Bo", None, "apple", 99.0),
        ("Bo", DAY, "pear", -1.0),
    ]
    harvest = harvest_records(spark.createDataFrame(rows, "gatherer string, date date, fruit string, amount double"))
    got = fruit_performance(harvest).orderBy("fruit", F.desc("performance"))
    assert [tuple(r) for r in got.collect()] == [
        ("Ada", "apple", 1, 9.0, 4.0, 2.25),
        ("Bo", "apple", 2, 1.5, 4.0, 0.375),
        ("Bo", "pear", 1, -1.0, -1.0, None),
    ]
