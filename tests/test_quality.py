"""Input checks: doubled prices, unpriced weight and spelling variants, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pomona.plans.quality import conflicting_prices, unpriced_weight
from pomona.sources.records import harvest_records, price_records

D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)


def _inputs(spark):
    harvest = harvest_records(
        spark.createDataFrame(
            [
                ("Ada", D1, "apple", 2.0),
                ("Bo", D1, "apple", 1.5),
                ("Ada", D2, "pear", 4.0),
                ("Cy", D2, "Apple", 3.0),
                ("Cy", None, "apple", 1.0),
                ("Dee", D2, None, 0.5),
            ],
            "gatherer string, date date, fruit string, amount double",
        )
    )
    prices = price_records(
        spark.createDataFrame(
            [
                ("apple", D1, 1.0),
                ("apple", D1, 3.0),
                ("plum", D2, 2.0),
                ("plum", D2, 2.0),
                ("pear", D2, 1.0),
                ("apple", None, 9.0),
                ("apple", None, 8.0),
            ],
            "fruit string, date date, price double",
        )
    )
    return harvest, prices


def test_conflicting_prices_show_the_revenue_counted_twice(spark):
    got = sorted(map(tuple, conflicting_prices(*_inputs(spark)).collect()), key=repr)
    assert got == [
        ("apple", D1, 2, 2, 1.0, 3.0, 3.5, 14.0),
        ("plum", D2, 2, 1, 2.0, 2.0, None, None),
    ]


def test_unpriced_weight_groups_by_month_and_fruit(spark):
    got = sorted(map(tuple, unpriced_weight(*_inputs(spark)).collect()), key=repr)
    assert got == sorted(
        [("2024-01", "Apple", 1, 3.0), (None, "apple", 1, 1.0), ("2024-01", None, 1, 0.5)], key=repr
    )


def test_spelling_variants_match_a_plain_python_count(spark):
    import unicodedata
    from collections import defaultdict

    from pomona.plans.quality import NAME_SPACES, spelling_variants

    # Made-up names: case, padding, a no-break space and a decomposed accent.
    names = ["apple", "Apple", " apple", "a\u00e7a\u00ed", unicodedata.normalize("NFD", "a\u00e7a\u00ed"), "grape\u00a0", "grape", "pear", None]
    harvest_rows = [("Ada", D1, name, 1.0 + i) for i, name in enumerate(names)] + [("Bo", D1, "Apple", None)]
    price_rows = [("apple", D1, 1.0), ("Pear", D1, 2.0), ("kiwi", D1, 3.0)]
    harvest = harvest_records(spark.createDataFrame(harvest_rows, "gatherer string, date date, fruit string, amount double"))
    prices = price_records(spark.createDataFrame(price_rows, "fruit string, date date, price double"))

    def key(name):
        return unicodedata.normalize("NFC", name).strip(NAME_SPACES).lower()

    counts = defaultdict(lambda: [0, None, 0])
    for _, _, name, amount in harvest_rows:
        if name is not None:
            counts[name][0] += 1
            if amount is not None:
                counts[name][1] = (counts[name][1] or 0) + amount
    for name, _, _ in price_rows:
        counts[name][2] += 1
    by_key = defaultdict(list)
    for name in counts:
        by_key[key(name)].append(name)
    want = sorted(
        (k, name, counts[name][0], counts[name][1], counts[name][2])
        for k, group in by_key.items()
        if len(group) > 1
        for name in group
    )
    got = sorted(map(tuple, spelling_variants(harvest, prices).collect()))
    assert got == want
    assert {row[0] for row in got} == {"apple", "a\u00e7a\u00ed", "grape", "pear"}
