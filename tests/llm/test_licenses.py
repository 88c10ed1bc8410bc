"""Licence phrases and notices, against a search of every place."""

from __future__ import annotations

import random
import re

import pytest

from pomona.llm import licenses as lc
from tests.conftest import tables

SCHEMA = "doc_id long, text string"


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def phrase_places(text):
    words = words_of(text)
    return sorted(
        ((label, i) for phrase, label in lc.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()),
        key=lambda p: (p[1], p[0]),
    )


def found(frame, **options):
    return {r["doc_id"]: r for r in lc.find_licenses(frame, **options).collect()}


@pytest.mark.parametrize("piece", [7, lc.PIECE])
def test_every_phrase_is_found(spark, monkeypatch, piece):
    rng = random.Random(5)
    pool = "cc by CC-BY general GENERAL public license license. all rights reserved Rights é ß K the".split()
    texts = [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n", "cc by" * 3, "all\nrights\treserved", "ALL RIGHTS RESERVED", "cc byé", "x" * 5000 + " cc by", "cc by " * 3000, "cK cc \x00by"]
    monkeypatch.setattr(lc, "PIECE", piece)
    for text in texts:
        assert [w for words in lc._pieces(text) for w in words] == [w.encode() for w in words_of(text)]
    got = found(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    for i, text in enumerate(texts):
        assert got[i]["n_words"] == len(words_of(text))
        assert [tuple(p) for p in got[i]["phrases"]] == phrase_places(text)


def test_notices_need_their_key_phrases_in_place(spark):
    full = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        1: f"Words before. {full} (the Software)",
        2: full.replace("associated", "related"),
        3: full.replace("hereby", "now"),
        4: full.replace("to any person", "to any one person"),
        5: "Licensed under CC BY-NC 4.0.",
        6: "the Apache License",
        7: "apache licenses",
    }
    got = found(spark.createDataFrame(list(texts.items()), SCHEMA))
    notices = {i: [(n["label"], n["start"]) for n in got[i]["notices"]] for i in texts}
    assert notices == {1: [("mit", 2)], 2: [("mit", 0)], 3: [], 4: [], 5: [("cc-by", 0), ("cc-by-nc", 0)], 6: [("apache", -2)], 7: []}
    share = lambda i: got[i]["notices"][-1]["share"]
    assert [share(1), share(5)] == pytest.approx([1, 1])
    assert 0.7 < share(2) < 1 and 0 < share(6) < 1
    assert [tuple(p) for p in got[5]["phrases"]] == [("cc-by", 2)]


def test_own_wordings_and_clashing_columns(spark):
    frame = spark.createDataFrame([("a", "Farm licence A applies here"), ("a", "farm licence b"), (None, None)], "name string, body string").selectExpr("*", "1 AS key", "2 AS phrases")
    rows = lc.find_licenses(frame, "name", "body", {"farm licence": "farm"}, [lc.Notice("farm-a", "farm licence a applies", ("licence a",))]).collect()
    got = sorted(((r["name"], r["n_words"], len(r["phrases"]), [n["label"] for n in r["notices"]]) for r in rows), key=str)
    assert got == [("a", 3, 1, []), ("a", 5, 1, ["farm-a"]), (None, 0, 0, [])]


def test_empty_table(spark):
    assert lc.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_of_a_table(spark):
    folder = tables("sf0.001")
    got = {r["doc_id"]: r for r in lc.document_licenses(spark, folder).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        places, row = phrase_places(text), got[i]
        starts = [start for _, start in places]
        labels = {label for label, _ in places}
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words_of(text)), len(places), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    assert any(r["n_base"] for r in got.values())
