"""Benchmark text in documents, against a search of all word windows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa

from pomona.llm import decontamination as dc
from pyspark.sql import functions as F
from tests.conftest import tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    have, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            for i in range(len(have) - n + 1):
                if have[i : i + n] == w[j : j + n]:
                    hit.update(range(i, i + n))
                    ids.add(item_id)
    return len(have), len(hit), sorted(str(i) for i in ids if i is not None)


def test_against_all_windows(spark, monkeypatch):
    monkeypatch.setattr(dc, "PLACES", 7)
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "ça", "x1", "Zz"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([1, 2, 3, 5, 9, 10, 11, 14, 30, 40])] + [(3, "b b b"), (None, "Zz ça"), (50, None), (51, "..."), (52, "")]
    items[0] = (0, "unseen")
    docs = [(i, say(rng.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"q {t} r") for i, (_, t) in enumerate(items) if t] + [(200, None), (200, ""), (None, "b b b b"), (201, "a")]
    long = items[9][1]
    docs.append((300, long[: len(long) // 2]))
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/dc-{rng.random()}")
    frame = spark.read.parquet(path)
    found = dc.find_matches(frame, bench).withColumn("hit", dc._words_hit("_matches")).collect()
    got = sorted(((r["doc_id"], r["_n_words"], r["hit"], sorted({m["item_id"] for m in r["_matches"] if m["item_id"]})) for r in found), key=str)
    assert got == sorted(((d, *brute_force(t, items)) for d, t in docs), key=str)
    kept = dc.decontaminate(frame.withColumn("_matches", F.lit(1)), bench)
    assert kept.columns == ["doc_id", "text", "_matches"] and kept.where("_matches = 1").count() == kept.count()
    assert kept.count() == sum(not r["_matches"] for r in found)


def test_longest_match(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "x " + " ".join(item.split()[4:25]) + " y")], "doc_id long, text string")
    row = dc.find_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert [tuple(m) for m in row["_matches"]] == [("7", 1, 21)]


def test_several_query_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(dc, "QUERY_BYTES", 3)
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "two"), (2, "four"), (3, "three")], "item_id long, text string")
    got = {r["doc_id"]: [m["item_id"] for m in r["_matches"]] for r in dc.find_matches(docs, bench).collect()}
    assert got == {1: ["1", "3"], 2: ["2"]}
    assert dc.decontaminate(docs, bench.limit(0)).count() == 2
    assert dc.decontaminate(docs.limit(0), bench).count() == 0


def test_long_words_that_sum_to_the_same():
    one = "".join("ab"[i.bit_count() & 1] for i in range(1024))
    codes, _ = dc.word_codes(pa.array([one, one.translate({97: "b", 98: "a"}), one]))
    assert codes[0] == codes[2] != codes[1]


def test_one_word_repeated():
    zeros = dc.BenchmarkItems(["z", "y"], ["0 " * 60, "0 0 0"])
    codes, offsets = dc.word_codes(pa.array(["0 " * 400_000, "1", "0 0"]))
    tracemalloc.start()
    found = dc._longest(*dc.SuffixArray(codes, offsets).look_up(zeros), zeros, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x.tolist() for x in found] == [[0, 1], [0, 0], [0, 0], [400_000, 400_000]]
    assert peak < 200_000_000


def test_documents_of_a_table(spark):
    folder = tables("odd")
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    # Windows by their words, to keep the comparison fast.
    windows = {}
    for item_id, text in items:
        have = words(text)
        for i in range(max(1, len(have) - 9) if have else 0):
            windows.setdefault(tuple(have[i : i + 10]), set()).add(str(item_id))
    want = {}
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        have, hit, ids = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(have) - n + 1):
                if tuple(have[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(have[i : i + n])]
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        want[doc_id] = (doc_id, len(have), len(hit), len(ids), digest, bool(hit))
    got = dc.document_contamination(spark, folder)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {r["doc_id"]: tuple(r) for r in got.collect()} == want
