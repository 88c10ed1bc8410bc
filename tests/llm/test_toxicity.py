"""Toxicity scores. The insulting texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from pomona.llm import toxicity as tox
from tests.conftest import tables


def test_contexts():
    grammar = tox.Grammar((("idiot ", "i"), ("lowei", "m")))
    found = lambda text: {c: n for c, n in enumerate(grammar.contexts(text)) if n}
    assert found("An IDIOT. idiots, patriots") == {0: 1}
    assert found("you idiot") == {2: 1}
    assert found("d'idiot, l’idiot, idiot's") == {0: 3}
    assert found("you are not an idiot") == {2 | 4: 1}
    assert found("it is not the long and winding idiot") == {0: 1}
    assert found("He said you idiot. Idiot!") == {2 | 8: 1, 0: 1}
    assert found("I kill time; they kill you") == {1: 1, 3: 1}
    assert found("der loweimann, xlowei") == {16: 1}
    assert found("") == {}


def test_learns_stems_and_weights(spark):
    rng = random.Random(2)
    say = lambda n: " ".join("".join(rng.choice(["ba", "du", "ki", "ro", "te"]) for _ in range(3)) for _ in range(n))
    docs = [(i, say(40) + (f" zork{rng.choice('abcdefgh')} " if i % 5 == 0 else " ") + say(5)) for i in range(400)]
    docs += [(1000, None), (1001, ""), (None, "idiot"), (0, docs[0][1])]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [(300, None), (5, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("toxic", F.lit("clash"))
    model = tox.fit(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    learned = [s for s, _ in model.stems if s.strip() not in tox.INSULTS]
    assert learned == ["zork"]
    scores = {r["doc_id"]: r["toxicity"] for r in tox.score(frame, model).collect()}
    assert all((scores[i] >= tox.THRESHOLD) == (i % 5 == 0) for i in range(400))
    assert 0 <= scores[1000] == scores[1001] < tox.THRESHOLD <= scores[None]
    kept = tox.without_toxic(frame, model)
    assert kept.columns == frame.columns and kept.count() == 322


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = tox.fit(empty, labels)
    assert tox.score(empty, model).count() == 0
    assert tox.score(spark.createDataFrame([(1, "what an idiot")], "doc_id long, text string"), model).first()["toxicity"] < 1


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the tables")
def test_held_out_accuracy(spark):
    folder = tables("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = tox.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in seen.groupBy("toxic", "predicted").count().collect()}
    assert counts[0, 0] / (counts[0, 0] + counts.get((0, 1), 0)) > 0.98
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.8
