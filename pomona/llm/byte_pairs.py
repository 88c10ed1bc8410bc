"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Documents are cut into pre-tokens by the tokenizer's split pattern. Each block
of documents names its distinct pre-tokens once; these are shuffled by word,
so that every distinct word of the corpus is encoded in one place and once.
The ids return to the blocks, where each document is put together again by
the positions of its words. Decoding looks ids up in the token-byte table.

Words travel packed: a row holds all words of one block and one hash bucket.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pomona.llm.frames import BASE, INVERSE, gathered, mixed, powers, read_table, recode_long_words

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose distinct words are gathered, and put back, together. It bounds a task's memory.
BLOCK_BYTES = 3_000_000
#: Text for each bucket of distinct words, and the number of buckets at most: a block sends one row to each.
BUCKET_BYTES, MOST_BUCKETS = 32_000_000, 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """The rank file's tokens and ids: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours of lowest rank until no two neighbours form a token."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    parts = [word[i : i + 1] for i in range(len(word))]
    if len(parts) > 200:
        return _encode_long(parts, ranks)
    get, worst = ranks.get, len(ranks) * 2
    pairs = [get(a + b, worst) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (best := min(pairs)) < worst:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = get(parts[i - 1] + parts[i], worst)
        if i < len(pairs):
            pairs[i] = get(parts[i] + parts[i + 1], worst)
    return [ranks[p] for p in parts]


def _encode_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a heap, for words too long to search again after each merge."""
    from heapq import heapify, heappop, heappush

    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, parts[i] + parts[i + 1]) for i in range(n - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i] if parts[i] else n
        if j >= n or parts[i] + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, b""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (r := ranks.get(parts[a] + parts[b])) is not None:
                heappush(heap, (r, a, parts[a] + parts[b]))
    return [ranks[p] for p in parts if p]


@cache
def _classes() -> np.ndarray:
    """The kind of every code point: 0 white space, 1 letter, 2 number, 3 other."""
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.full(0x110000, 3, np.uint8)
    for kind, pattern in enumerate((r"\p{White_Space}+", r"\p{L}+", r"\p{N}+")):
        for m in regex.finditer(pattern, everything):
            first, last = ord(m[0][0]), ord(m[0][-1])
            kinds[first : last + 1] = kind
    return kinds


def _token_starts(chars: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where SPLIT_PATTERN begins a match, for all texts at once; kind 4 stands between texts."""
    starts = np.ones(len(kinds), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    # A run of letters, numbers or others takes the space before it. Of longer
    # white space the last character is cut off.
    after = np.flatnonzero(starts[1:] & (kinds[1:] != 0) & (kinds[1:] != 4) & (kinds[:-1] == 0)) + 1
    starts[after - 1] = True
    starts[after[chars[after - 1] == 0x20]] = False
    quotes = np.flatnonzero(starts & (chars == 0x27))
    padded = np.concatenate((chars, np.zeros(3, chars.dtype)))
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for x, y in ("re", "ve", "ll"):
        long |= (one == ord(x)) & (two == ord(y))
    starts[quotes[short | long] + 1] = False
    for found, size in ((quotes[short], 2), (quotes[long], 3)):
        found = found + size
        starts[found[found < len(starts)]] = True
    return starts


def split_texts(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pre-tokens.

    Returns the distinct words, most frequent first, a 64-bit hash of each,
    the number of every word in the texts, and the n + 1 offsets of the texts.
    """
    whole = "\n".join([*texts, ""])
    chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    between = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _classes()[chars]
    kinds[between] = 4
    starts = np.flatnonzero(_token_starts(chars, kinds))
    ends = np.append(starts[1:], len(chars))
    word = kinds[starts] != 4
    starts, ends = starts[word], ends[word]
    total = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint64(0x51ED27)) * np.uint64(0xD6E8FEB86659FD93) * powers(BASE, len(chars)), out=total[1:])
    codes = mixed((total[ends] - total[starts]) * powers(INVERSE, len(chars) + 1)[starts])
    codes = recode_long_words(codes, chars, starts, ends)
    codes, first, number, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    first = first[order]
    words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return words, codes[order], rank[number], np.searchsorted(starts, np.concatenate(([0], between)))


def _split_blocks(batches: Iterator[pa.RecordBatch]):
    """For each block: its name, a check value, its rows, and what :func:`split_texts` gives."""
    task = TaskContext.get().partitionId()
    for nth, batch in enumerate(gathered(batches, "text", BLOCK_BYTES)):
        split = split_texts([t or "" for t in batch.column("text").to_pylist()])
        yield (task << 32) | nth, zlib.crc32(split[1]), batch, split


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of their low to high bytes."""
    return zlib.compress(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.copy(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


_WORDS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("check", pa.int64()), ("numbers", pa.binary()), ("words", pa.binary())])


def _block_words(buckets: int):
    """Each block's distinct words, one row for those of a bucket of the hash."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, check, _, (words, codes, _, _) in _split_blocks(batches):
            if not words:
                continue
            bucket = (codes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            rows = []
            for b, members in zip(present.tolist(), np.split(order, first[1:]), strict=True):
                listed = json.dumps([words[i] for i in members.tolist()], ensure_ascii=False)
                rows.append((b, block, check, _pack(np.diff(members, prepend=0)), zlib.compress(listed.encode(), 1)))
            columns = zip(zip(*rows, strict=True), _WORDS.types, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], schema=_WORDS)

    return gather


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the numbers of its words."""
    for block, check, batch, (_, _, numbers, offsets) in _split_blocks(batches):
        packed = [_pack(numbers[a:b]) for a, b in pairwise(offsets.tolist())]
        n = batch.num_rows
        columns = [pa.array(np.full(n, block)), pa.array(np.full(n, check)), batch.column("key"), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "check", "key", "words"])


def _word_encoder(sent):
    """Encode each distinct word of a bucket once, for all blocks that have it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, last, known = sent.value, None, {}
        for batch in batches:
            sizes, ids = [], []
            for bucket, words in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist(), strict=True):
                if bucket != last:
                    last, known = bucket, {}
                found = []
                for word in json.loads(zlib.decompress(words)):
                    if word not in known:
                        known[word] = encode_word(word.encode(), ranks)
                    found.append(known[word])
                sizes.append(_pack(np.fromiter(map(len, found), np.uint32, len(found))))
                ids.append(_pack(np.fromiter(chain.from_iterable(found), np.uint32)))
            columns = [*(batch.column(c) for c in ("block", "check", "numbers")), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "check", "numbers", "sizes", "ids"])

    return encode


def _pick(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen pieces of ``data`` one after another, and where each begins and ends."""
    size = sizes[chosen]
    ends = np.concatenate(([0], np.cumsum(size)))
    return data[np.repeat(begin[chosen] - ends[:-1], size) + np.arange(ends[-1])], ends


def _reassemble(words: pa.Table, texts: pa.Table) -> pa.Table:
    """Give each text of a block the ids of its words, in their order."""
    checks = {*pc.unique(words["check"]).to_pylist(), *pc.unique(texts["check"]).to_pylist()}
    if len(checks) > 1:
        raise RuntimeError("the documents changed between two reads; write them to a table before encoding")
    # The buckets' words in one list: number, size, and where the ids begin.
    column = lambda name: [np.zeros(0, np.uint32), *map(_unpack, words[name].to_pylist())]
    listed = np.concatenate([np.cumsum(x) for x in column("numbers")]).astype(np.int64)
    sizes = np.concatenate(column("sizes")).astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    at = np.empty(len(listed), np.int64)
    at[listed] = np.arange(len(listed))
    numbers = [_unpack(x) for x in texts["words"].to_pylist()]
    flat, ends = _pick(np.concatenate(column("ids")), begin, sizes, at[np.concatenate(numbers)])
    cuts = ends[np.concatenate(([0], np.cumsum([len(n) for n in numbers])))]
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat, pa.int32()))
    return pa.table({"key": texts["key"].combine_chunks(), "ids": lists})


def encode(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)``: the token ids of each text, one row per row of ``documents``.

    Null and empty texts have no ids. Special tokens are ordinary text.
    ``documents`` is read three times and must give the same rows in the same order
    each time, as a scan of files does; a changed input is an error. Only
    ``key`` and ``text`` are used, so other columns may have any names.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    session = documents.sparkSession
    buckets = min(MOST_BUCKETS, 1 + (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    encoded = (
        source.mapInArrow(_block_words(buckets), "bucket int, block long, check long, numbers binary, words binary")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            _word_encoder(session.sparkContext.broadcast(ranks)),
            "block long, check long, numbers binary, sizes binary, ids binary",
        )
    )
    texts = source.mapInArrow(_block_texts, f"block long, check long, key {key_type}, words binary")
    done = encoded.groupBy("block").cogroup(texts.groupBy("block")).applyInArrow(_reassemble, f"key {key_type}, ids array<int>")
    return done.withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "bytes") -> DataFrame:
    """``encoded`` with the bytes its ``ids`` stand for in a new column ``out``.

    An id that the table lacks is an error. Null ids give no bytes.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks have to be 0, 1, 2 and so on")
    # The token-byte table has the vocabulary's size, whatever the corpus holds.
    table = encoded.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens]))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, sizes = table.value
        begin = np.cumsum(sizes) - sizes
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                lists = batch.column(ids)
                flat, ends = _pick(data, begin, sizes, np.asarray(lists.flatten()))
                cuts = ends[np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))))]
                column = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out])

    return encoded.mapInArrow(look_up, StructType([*encoded.schema.fields, StructField(out, BinaryType())]))


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and SHA-256 digests of its ids and of the text they decode to."""
    ranks = load_ranks(ranks_file(tokenizer_dir))
    return token_digests(decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks))


def token_digests(decoded: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of encoded and decoded documents."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
