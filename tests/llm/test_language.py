"""Language labels, forward-backward sums against all label sequences, and held-out accuracy."""

from __future__ import annotations

import os
from itertools import pairwise, product

import numpy as np
import pytest

from pomona.llm import language as lang
from tests.conftest import tables


def test_forward_backward_against_all_sequences():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 7, 8])
    evidence, switches = rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    known, switched = lang.forward_backward(evidence, offsets, switches)
    expected, moves = np.zeros((8, 3)), np.zeros((3, 3))
    for a, b in pairwise(offsets):
        paths = list(product(range(3), repeat=b - a))
        weight = np.exp([sum(evidence[a + i, y] for i, y in enumerate(p)) + sum(switches[x, y] for x, y in pairwise(p)) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            for i, y in enumerate(p):
                expected[a + i, y] += w
            for x, y in pairwise(p):
                moves[x, y] += w
    assert np.allclose(known, expected) and np.allclose(switched, moves)


GERMAN = "der hund und die katze schlafen nicht auf dem alten stuhl weil es dort kalt ist "
SPANISH = "el perro y la gata no duermen en la silla vieja porque hace mucho frío allí "


def test_code_switched_text(spark):
    model = lang.train([GERMAN * 3, SPANISH * 3] * 10, ["de", "es"] * 10)
    mixed = GERMAN * 2 + SPANISH
    docs = [(1, GERMAN), (2, SPANISH), (3, mixed), (4, None), (5, ""), (6, "12 — 34 …"), (None, "perro"), (1, GERMAN), (7, SPANISH * 500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'xx' AS lang", "'zz' AS _language", "1 AS _RUNS")
    rows = {r["doc_id"]: r for r in lang.label_languages(frame, model).collect()}
    assert [rows[k]["_language"] for k in (1, 2, 3, 4, 5, 6, None, 7)] == ["de", "es", "de", "und", "und", "und", "es", "es"]
    assert [tuple(r) for r in rows[3]["_runs"]] == [("de", 2 * len(GERMAN.split())), ("es", len(SPANISH.split()))]
    assert rows[4]["_runs"] == [] and rows[6]["_confidence"] == 0 and 0.5 < rows[3]["_confidence"] < 0.9


def test_learns_from_distinct_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(lang, "TEXTS_PER_LANGUAGE", 5)
    monkeypatch.setattr(lang, "CHARS_PER_LANGUAGE", 10_000)
    monkeypatch.setattr(lang, "train", lambda texts, labels: sorted(zip(labels, texts, strict=True)))
    long = [" ".join(f"w{i * k}" for i in range(2000)) for k in range(1, 7)]
    rows = [(f"text {i % 4}", "few") for i in range(400)] + [("copy", "many")] * 300 + [(f"other {i}", "many") for i in range(9)]
    rows += [(text, "long") for text in long] + [(text[:4000], "half") for text in long] + [(None, "few"), ("no language", None)]
    learned = lang.fit(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    texts = lambda language: [t for y, t in learned if y == language]
    assert texts("few") == [f"text {i}" for i in range(4)]
    assert len(set(texts("many"))) == len(texts("many")) == 5
    assert len(texts("long")) == 1 and texts("long")[0] in long
    assert len(texts("half")) == 3 and set(texts("half")) <= {text[:4000] for text in long}
    assert {y for y, _ in learned} == {"few", "many", "long", "half"}


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = lang.fit(empty)
    assert lang.label_languages(empty, model).count() == 0
    assert lang.label_languages(spark.createDataFrame([("a",)], "text string"), model).first()["_language"] == "und"


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the tables")
def test_held_out_accuracy(spark):
    folder = tables("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    seen = lang.document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, count = seen.selectExpr("avg(CAST(lang = lang_pred AS int))", "count(*)").first()
    assert count > 200 and right > 0.95
