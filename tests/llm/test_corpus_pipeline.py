"""The corpus pipeline on a few documents. Insults and credentials are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(1)
    say = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item, twin = say(15), say(80)
    texts = {1: say(30), 2: "you idiot, you worthless scum, you moron", 3: twin, 4: twin.upper(), 5: f"{say(20)} {item} {say(9)}", 6: f"{say(20)} password=abcdef123 {say(3)}"}
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(7, None, None, None, None), (8, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    out = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(out) == [1, 3, 6, 7]
    assert out[1] == texts[1] and out[3] == twin and out[7] == ""
    assert out[6] == texts[6].replace("password=abcdef123", "[secret]")
