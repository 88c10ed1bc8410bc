"""Conversation tries, against a dictionary of all prefixes. The turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pomona.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends(p).encode()).hexdigest())
        for p, m in members.items()
    )


def nodes(frame, ids=None):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in pt.prefix_trie(frame, ids).collect())


def made_up(rng, n):
    """Conversations that branch, repeat, stop early and share long beginnings."""
    long_start = [("user", f"turn {i} " * 3) for i in range(12)]
    out = {}
    for conv in rng.sample(range(400_000), n):
        start = long_start[: rng.choice([0, 0, 3, 11, 12])]
        out[conv] = start + [(rng.choice("ab"), rng.choice(["", "x", "x y", "x\ty  z"])) for _ in range(rng.randrange(5))]
    return out


@pytest.mark.parametrize("container", [5, 60, 100_000])
def test_nodes_match_all_prefixes(spark, monkeypatch, container):
    monkeypatch.setattr(pt, "CONTAINER", container)
    conversations = made_up(random.Random(6), 150)
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(7).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS conv", "2 AS ids", "3 AS top").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes(frame, ids) == brute_force(conversations)


def test_nulls_repeats_and_order(spark):
    rows = [(1, 2, "a", "x"), (1, None, None, "first"), (2, 0, "", "first"), (2, 0, "", "first"), (3, 5, "a", None), (None, 1, "a", "x"), (4, 1, "ab", "c"), (5, 1, "a", "bc")]
    want = {1: [("", "first"), ("a", "x")], 2: [("", "first")] * 2, 3: [("a", "")], 4: [("ab", "c")], 5: [("a", "bc")]}
    assert nodes(spark.createDataFrame(rows, SCHEMA)) == brute_force(want)


def test_few_or_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nodes(empty) == []
    assert nodes(empty, spark.createDataFrame([(7,), (9,), (7,)], "conv_id long")) == brute_force({7: [], 9: []})
