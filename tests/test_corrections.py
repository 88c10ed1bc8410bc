"""Corrected monthly totals, on made-up rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from pomona.plans import corrections as cr
from pomona.sources.records import harvest_records, price_records

HARVEST, PRICES = "gatherer string, date date, fruit string, amount double", "fruit string, date date, price double"
APRIL, MAY = dt.date(2024, 4, 30), dt.date(2024, 5, 1)
ROWS = [
    ("Ada", APRIL, "apple", 1.5),
    ("Ada", MAY, "apple", 2.0),
    ("Ada", MAY, "apple", 2.0),  # a second record
    ("Bo", MAY, "apple", None),
    ("Bo", MAY, "plum", 4.0),
    (None, MAY, "pear", 1.0),
    ("Cy", None, "apple", 3.0),
]
PRICED = [("apple", APRIL, 2.0), ("apple", MAY, 1.0), ("apple", MAY, 0.5), ("pear", MAY, None)]


@pytest.fixture()
def farm(spark, scratch):
    """A store of the totals, the prices, and a way to turn rows into corrections."""
    prices = price_records(spark.createDataFrame(PRICED, PRICES))
    rows = lambda *r: harvest_records(spark.createDataFrame(list(r), HARVEST))
    cr.store_totals(rows(*ROWS), prices, f"{scratch}/totals")
    return f"{scratch}/totals", prices, rows


def totals(spark, root):
    return {(m, g): (w, r) for m, g, w, r in cr.stored_totals(spark, root).collect()}


BEFORE = {
    ("2024-04", "Ada"): (1.5, 3.0),
    ("2024-05", "Ada"): (4.0, 6.0),
    ("2024-05", "Bo"): (4.0, None),
    ("2024-05", None): (1.0, None),
    (None, "Cy"): (3.0, None),
}


def test_totals_before_corrections(spark, farm):
    assert totals(spark, farm[0]) == BEFORE


def test_corrections_change_only_their_months(spark, farm):
    root, prices, rows = farm
    april = {str(p) for p in Path(root).glob("*/month=2024-04/*.parquet")}
    changed = cr.apply_corrections(rows(ROWS[1], ROWS[4], ROWS[5]), rows(("Ada", MAY, "apple", 1.25), ("Di", MAY, "apple", 1.0)), prices, root, "one")
    assert changed == ["month=2024-05"]
    want = {k: v for k, v in BEFORE.items() if k != ("2024-05", None)}
    want |= {("2024-05", "Ada"): (3.25, 4.88), ("2024-05", "Bo"): (None, None), ("2024-05", "Di"): (1.0, 1.5)}
    assert totals(spark, root) == want
    assert {str(p) for p in Path(root).glob("*/month=2024-04/*.parquet")} == april
    # The same delivery again changes nothing, another one does.
    assert cr.apply_corrections(rows(ROWS[0]), rows(), prices, root, "one") == []
    assert totals(spark, root) == want
    assert cr.apply_corrections(rows(ROWS[0], ROWS[6]), rows(), prices, root, "two") == ["month=2024-04", "month=__HIVE_DEFAULT_PARTITION__"]
    assert totals(spark, root) == {k: v for k, v in want.items() if k[0] == "2024-05"}


def test_a_failed_delivery_changes_nothing_and_can_be_repeated(spark, farm):
    root, prices, rows = farm
    with pytest.raises(Exception, match="more rows withdrawn than counted for Ada in 2024-04"):
        cr.apply_corrections(rows(ROWS[0], ROWS[0]), rows(), prices, root, "one")
    assert totals(spark, root) == BEFORE
    cr.apply_corrections(rows(ROWS[0]), rows(), prices, root, "one")
    assert totals(spark, root) == {k: v for k, v in BEFORE.items() if k[0] != "2024-04"}


def test_misuse(spark, farm, scratch):
    root, prices, rows = farm
    with pytest.raises(ValueError, match="already holds"):
        cr.store_totals(rows(), prices, root)
    with pytest.raises(ValueError, match="no totals"):
        cr.apply_corrections(rows(), rows(), prices, f"{scratch}/other", "one")
    with pytest.raises(ValueError, match="named by"):
        cr.apply_corrections(rows(), rows(ROWS[0]), prices, root, "a/b")
