"""Byte-pair encoding, against the tiktoken library, and decoding back to the text."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from pomona.llm import byte_pairs as bp
from tests.conftest import tables


@pytest.fixture(scope="module")
def ranks():
    return bp.load_ranks(bp.ranks_file())


def test_encode_and_decode(spark, ranks, monkeypatch, scratch):
    rng = random.Random(3)
    pieces = ["the", " it's", "\n\n", "  ", "é", "ção", "中文字", "🙂", "12345", "!!", "\t", "\x00", "İ", "<|endoftext|>", "á", " "]
    docs = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(80)))) for i in range(60)]
    docs += [(70, None), (71, ""), (None, "null key"), (5, docs[5][1]), (72, "ab" * 3000), (73, " " * 5000), (74, "".join(chr(rng.randrange(97, 123)) for _ in range(4000)))]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS key").repartition(3).write.parquet(f"{scratch}/docs")
    out = bp.decode(bp.encode(spark.read.parquet(f"{scratch}/docs"), ranks), ranks).collect()
    own = tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted(((r["doc_id"], r["ids"], bytes(r["bytes"]).decode()) for r in out), key=str)
    assert got == sorted(((d, own.encode_ordinary(t or ""), t or "") for d, t in docs), key=str)


def test_long_words_that_sum_to_the_same():
    one = "".join("ab"[i.bit_count() & 1] for i in range(1024))
    other = one.translate({97: "b", 98: "a"})
    words, _, numbers, _ = bp.split_texts([one, other, one])
    assert [words[n] for n in numbers] == [one, other, one]


def test_documents_of_a_table(spark, ranks):
    folder = tables("odd")
    own = tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = {}
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = own.encode_ordinary(text or "")
        want[doc_id] = (doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()))
    got = bp.document_tokens(spark, folder)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r["doc_id"]: tuple(r) for r in got.collect()} == want


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bp.decode(bp.encode(docs, ranks), ranks).count() == 0
    only = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r)[:2] for r in bp.decode(bp.encode(only, ranks), ranks).collect()] == [(1, [])]


def test_split_like_the_pattern():
    rng = random.Random(8)
    alphabet = ["a", "s", "t", "re", "ll", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "1", "²", "é", "́", "!", "_", "᠎", "Ⅷ"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(30))) for _ in range(3000)]
    words, _, numbers, offsets = bp.split_texts(texts)
    own = bp.regex.compile(bp.SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"(?!\S)", r"(?!\P{White_Space})"))
    for i, text in enumerate(texts):
        assert [words[k] for k in numbers[offsets[i] : offsets[i + 1]]] == own.findall(text), text
