"""Hard negatives, against all pairs of vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pomona.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor, scale=256):
    """Scores of every pair, with Python's whole numbers."""
    usable = []
    for i, x, label in rows:
        if i is not None and x is not None and label is not None and all(v is not None and math.isfinite(v) for v in x):
            usable.append((i, [math.floor(scale * v) for v in x], label))
    score = lambda a, b: sum(p * q for p, q in zip(a, b, strict=False))
    out = []
    for place, (i, x, label) in enumerate(usable):
        if not is_anchor(i):
            continue
        scored = [(-score(x, y), j, other) for at, (j, y, other) in enumerate(usable) if at != place]
        for p, j, _ in sorted(s for s in scored if s[2] == label)[:5]:
            fitting = sorted(s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p)[:3]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fitting, 1)]
    return sorted(out)


def mined(frame, condition="vec_id % 5 = 0"):
    return sorted(map(tuple, hn.mine_hard_negatives(frame, condition).collect()))


@pytest.mark.parametrize("shape", [(1, 1, 1), (7, 5, 3), (70, 33, 41), (64, 64, 64), (129, 200, 67)])
def test_strassen_is_exact(monkeypatch, shape):
    monkeypatch.setattr(hn, "LEAF", 4)
    m, k, n = shape
    rng = np.random.default_rng(1)
    for most in (300, 2**28, 2**62):  # the last wraps, as any sum of 64-bit numbers
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
        assert (hn.strassen(a, b) == a @ b).all()


def test_heaps_merge_in_any_order():
    rng = np.random.default_rng(2)
    parts = [(np.sort(rng.integers(0, 5, (3, 4)))[:, ::-1], rng.integers(0, 99, (3, 4))) for _ in range(3)]
    a, b, c = parts
    left, right = hn.merge_heaps(hn.merge_heaps(a, b), c), hn.merge_heaps(a, hn.merge_heaps(c, b))
    assert all((x == y).all() for x, y in zip(left, right, strict=True))


def test_negatives_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 9))
    rows = [(i, (centres[i % 4] + rng.normal(size=9)).tolist(), int(rng.integers(3))) for i in range(160)]
    rows += [(200 + i, rows[0][1], i % 2) for i in range(30)]  # many equal scores
    rows += [(300, None, 1), (301, [None] * 9, 1), (302, [float("nan")] * 9, 1), (303, [1.0] * 9, None), (305, [], 1), (310, [0.5], 2), (315, [float("inf")], 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = brute_force([tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()], lambda i: i % 5 == 0)
    assert want
    assert mined(frame) == want
    # Small tiles and strips: heaps merge within tasks and between them.
    wide = frame.selectExpr("*", "1 AS id", "2 AS tile", "3 AS score").repartition(3)
    for name, value in (("TILE", 16), ("STRIP", 40)):
        monkeypatch.setattr(hn, name, value)
    assert mined(wide) == want


def test_repeated_rows_and_large_numbers(spark):
    rows = [(5, [1.0, 1.0], 1), (5, [1.0, 1.0], 1), (5, [1.0, 0.5], 2), (10, [3e4, -2e4], 1), (11, [2e4, 1e4], 2), (12, [1e30, 1.0], 1), (14, [2e4, -1e4], 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert mined(frame) == brute_force(rows[:5] + rows[6:], lambda i: i % 5 == 0)


def test_nothing_to_mine(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], SCHEMA)) == []
    assert mined(spark.createDataFrame([(5, [1.0], 1), (2, [1.0], 2)], SCHEMA)) == []
