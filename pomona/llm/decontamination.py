"""Removing benchmark text from training documents with suffix arrays.

Each task sorts the word suffixes of its documents, a shard, into a suffix
array. Every suffix of every benchmark item is looked up in it by binary
search, once for all suffixes with the same next words, which gives all places where these
occur. Places that continue one another join into the longest matches. No
document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.frames import BASE, INVERSE, free_name, gathered, mixed, powers, read_table, recode_long_words, text_bytes

#: Words of a benchmark item that have to occur together to count; a shorter item counts as a whole.
WINDOW = 10
#: Text per suffix array. It bounds a task's memory.
SHARD_BYTES = 6_000_000
#: Benchmark text sent to the tasks at once. More of it takes more passes over the shards.
QUERY_BYTES = 32_000_000
#: Places compared at once.
PLACES = 500_000

_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

# The value of each byte of a word after lower-casing A-Z: digits, letters and
# all bytes of non-ASCII characters. Other bytes separate words and are 0.
_WORD_BYTE = np.zeros(256, np.uint8)
for _span in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _WORD_BYTE[list(_span)] = list(_span)
_WORD_BYTE[0x41:0x5B] = range(0x61, 0x7B)

_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of all texts, and the n + 1 word offsets of the rows."""
    data, offsets = text_bytes(column)
    value = _WORD_BYTE[data]
    n = len(value)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = value > 0
    edge = np.zeros(n + 1, bool)  # where one text ends and the next begins
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[value] * powers(BASE, n), out=total[1:])
    codes = mixed((total[ends] - total[starts]) * powers(INVERSE, n + 1)[starts])
    return recode_long_words(codes, value, starts, ends), np.searchsorted(starts, offsets)


def _sort_keys(codes: np.ndarray) -> np.ndarray:
    """For each suffix, 16 bits of each of its first four words."""
    top = np.concatenate((codes >> np.uint64(48), np.zeros(3, np.uint64)))
    n = len(codes)
    key = top[:n]
    for k in range(1, 4):
        key = (key << np.uint64(16)) | top[k : k + n]
    return key


class SuffixArray:
    """The word suffixes of a shard in the order of their first words' codes."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.codes = codes
        keys = _sort_keys(codes)
        self.places = np.argsort(keys)
        self.keys = keys[self.places]
        self.row_end = np.repeat(offsets[1:], np.diff(offsets))

    def look_up(self, items: BenchmarkItems) -> tuple[np.ndarray, np.ndarray]:
        """All (place, window) pairs where a window of the items occurs inside one text."""
        low = np.searchsorted(self.keys, items.low, "left")
        counts = np.searchsorted(self.keys, items.high, "right") - low
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        some = np.flatnonzero(counts)
        ends = np.cumsum(counts[some])
        start = 0
        while start < len(some):
            before = ends[start] - counts[some[start]]
            stop = max(start + 1, int(np.searchsorted(ends, before + PLACES, "right")))
            part = some[start:stop]
            suffix = np.repeat(part, counts[part])
            nth = np.arange(len(suffix)) - np.repeat(ends[start:stop] - counts[part] - before, counts[part])
            found.append(self._whole(items, self.places[low[suffix] + nth], suffix))
            start = stop
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _whole(self, items: BenchmarkItems, place: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fits = place + items.window[suffix] <= self.row_end[place]
        place, suffix = place[fits], suffix[fits]
        for k in range(WINDOW):
            inside = np.flatnonzero(k < items.window[suffix])
            same = np.ones(len(place), bool)
            same[inside] = self.codes[place[inside] + k] == items.codes[items.at[suffix[inside]] + k]
            place, suffix = place[same], suffix[same]
        return place, suffix


class BenchmarkItems:
    """The suffixes of benchmark items that begin a window, ready for look-up.

    Suffixes whose windows are alike are kept once, with all the items that have them.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        self.ids = ids
        self.codes, offsets = word_codes(pa.array(texts, pa.string()))
        size = np.diff(offsets)
        starts = np.where(size == 0, 0, np.maximum(size - WINDOW, 0) + 1)
        item = np.repeat(np.arange(len(ids)), starts)
        at = offsets[item] + np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts)
        window = np.minimum(size, WINDOW)[item]
        code = window.astype(np.uint64)
        for k in range(WINDOW):
            inside = np.flatnonzero(k < window)
            code[inside] = mixed(code[inside] * np.uint64(3) ^ self.codes[at[inside] + k])
        _, first, number = np.unique(code, return_index=True, return_inverse=True)
        self.at, self.window = at[first], window[first]
        order = np.lexsort((item, number))
        number, item = number[order], item[order]
        new = np.ones(len(item), bool)
        new[1:] = (number[1:] != number[:-1]) | (item[1:] != item[:-1])
        self.items, self.begin = item[new], np.searchsorted(number[new], np.arange(len(first) + 1))
        key = _sort_keys(self.codes)[self.at]
        # An item of fewer than four words leaves the end of the key open.
        rest = np.uint64(16) * np.maximum(4 - self.window, 0).astype(np.uint64)
        mask = (np.uint64(1) << rest) - np.uint64(1)
        self.low, self.high = key & ~mask, key | mask


def _longest(place: np.ndarray, window: np.ndarray, items: BenchmarkItems, offsets: np.ndarray) -> list[np.ndarray]:
    """Join places that continue one another to (item, row, start, length) of the longest matches."""
    count = items.begin[window + 1] - items.begin[window]
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    item = items.items[np.repeat(items.begin[window], count) + nth]
    place, size = np.repeat(place, count), np.repeat(items.window[window], count)
    order = np.lexsort((place, item))
    item, place, size = item[order], place[order], size[order]
    row = np.searchsorted(offsets, place, "right") - 1
    begins = np.ones(len(place), bool)
    begins[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(place)) - 1 if len(place) else first
    return [item[first], row[first], place[first] - offsets[row[first]], place[last] + size[last] - place[first]]


def _matcher(sent, text: str, matches: str, n_words: str):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        for batch in gathered(batches, text, SHARD_BYTES):
            codes, offsets = word_codes(batch.column(text))
            found = _longest(*SuffixArray(codes, offsets).look_up(items), items, offsets)
            held = batch.column(matches).to_pylist()
            for i, r, s, n in zip(*(x.tolist() for x in found), strict=True):
                held[r] = [*(held[r] or ()), {"item_id": items.ids[i], "start": s, "length": n}]
            batch = batch.set_column(batch.schema.get_field_index(matches), matches, pa.array([x or [] for x in held], _MATCHES))
            yield batch.set_column(batch.schema.get_field_index(n_words), n_words, pa.array(np.diff(offsets), pa.int64()))

    return match


def _item_blocks(benchmark: DataFrame) -> Iterator[BenchmarkItems]:
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= QUERY_BYTES:
            yield BenchmarkItems(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkItems(ids, texts)


def find_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", matches: str = "_matches", n_words: str = "_n_words") -> DataFrame:
    """``documents`` with columns ``n_words`` and ``matches``: where benchmark items occur in each text.

    A match is (item_id, start, length) in words of the document: as long as
    every ``WINDOW`` words in a row stand in the item, too, or the whole item
    if it is shorter. Words are runs of ASCII letters (in either case), digits
    and non-ASCII characters. Null and empty texts have no words and no
    matches, and so have such items. Items that share an id count as one; an
    item without an id matches with a null ``item_id``. The two new columns replace any of their names.
    """
    none = F.array().cast("array<struct<item_id:string,start:int,length:int>>")
    found = documents.withColumns({n_words: F.lit(None).cast("long"), matches: none})
    schema, blocks = found.schema, 0
    for items in chain(_item_blocks(benchmark), [BenchmarkItems([], [])]):
        # A block is at most QUERY_BYTES of text, whatever the benchmark's size, and leaves the driver once it is sent.
        if items.ids or not blocks:
            found = found.mapInArrow(_matcher(documents.sparkSession.sparkContext.broadcast(items), text, matches, n_words), schema)
        blocks += 1
    return found


def decontaminate(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without those that hold a window of a benchmark item; columns stay as they are."""
    matches, n_words = (free_name(documents, name) for name in ("_matches", "_n_words"))
    return find_matches(documents, benchmark, text, matches, n_words).where(F.size(matches) == 0).select(documents.columns)


def _words_hit(matches: str):
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    return F.aggregate(
        spans,
        begin,
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["b"]).alias("end"),
            (seen["hit"] + F.greatest(F.lit(0), s["b"] - F.greatest(seen["end"], s["a"]))).alias("hit"),
        ),
        lambda seen: seen["hit"].cast("long"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_matches(documents, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("_matches", lambda m: m["item_id"]), F.isnotnull)))
    return found.select(
        "doc_id",
        F.col("_n_words").alias("n_words"),
        _words_hit("_matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("_matches") > 0).alias("contaminated"),
    )
