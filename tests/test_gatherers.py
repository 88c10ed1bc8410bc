"""Similar names and picking streaks, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pomona.plans import gatherers as gt
from tests.conftest import tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def similar(persons):
    """All pairs of {name: (person, records)} that are at most two changes apart."""
    out = []
    for a, (one, n) in persons.items():
        for b, (other, m) in persons.items():
            d = distance(a, b) if abs(len(a) - len(b)) < 3 else 3
            if a != b and d < 3 and (n < m or (n == m and one > other)):
                out.append((one, other, d, n, m))
    return sorted(out)


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(70)} | {"a long name of someone 🍐", "a long name off someone", "x"}
    persons = {name: (name, rng.randrange(1, 4)) for name in names}
    rows = [(name,) for name, (_, n) in persons.items() for _ in range(n)] + [(None,)]
    got = gt.similar_names(spark.createDataFrame(rows, "gatherer string"))
    assert sorted(map(tuple, got.collect())) == similar(persons)


def test_spellings_of_one_person_count_together(spark):
    rows = [("Ada Low",), ("low, ada",), ("Ada Law",), ("Ada Law",), ("Law, Ada",), ("Adda Lowe",), ("Bo",), ("",)]
    got = gt.similar_names(spark.createDataFrame(rows, "gatherer string"))
    assert sorted(map(tuple, got.collect())) == [("Ada Low", "Ada Law", 1, 2, 3), ("Adda Lowe", "Ada Low", 2, 1, 2), ("Bo", "", 2, 1, 1)]


def test_shortened_names_are_never_broadcast(spark):
    got = gt.similar_names(spark.createDataFrame([("Ada Low",), ("Ada Law",)], "gatherer string"))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_similar_names_of_a_delivery(spark):
    folder = tables("odd")
    persons = {}
    for _, person, records in gt.gatherer_identities(spark, folder).collect():
        persons[person] = persons.get(person, 0) + records
    keys = spark.createDataFrame([(p,) for p in persons], "person string").select("person", gt.person_key("person")).collect()
    assert sorted(map(tuple, gt.misspelt_gatherers(spark, folder).collect())) == similar({key: (p, persons[p]) for p, key in keys})


def test_longest_streaks(spark):
    day = lambda m, d: dt.date(2024, m, d)
    rows = [("Ada", day(2, d)) for d in (28, 29, 29, 3, 4)] + [("Ada", day(3, 1)), ("Ada", None), (None, day(1, 1))]
    rows += [("Bo", day(1, d)) for d in (9, 5, 8, 6)] + [("ada", day(12, 31))]
    got = gt.longest_streaks(spark.createDataFrame(rows, "gatherer string, date date"))
    assert sorted(map(tuple, got.collect())) == [("Ada", day(2, 28), day(3, 1), 3), ("Bo", day(1, 5), day(1, 6), 2), ("ada", day(12, 31), day(12, 31), 1)]
