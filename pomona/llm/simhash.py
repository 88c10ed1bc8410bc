"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits. Two fingerprints that differ in few bits agree in
at least one of several bit segments, so they meet in a group of fingerprints
with equal bits there. In a group, fingerprints stand in the order of their
Gray rank, where neighbours share most bits. The bits that a run of neighbours
shares are factored into a node above them, over several levels. A search adds
up differences on its way down and leaves out every node, with all below it,
that exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pomona.llm.components import connected_components
from pomona.llm.frames import gathered, read_table, stored

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 3
#: Text whose shingles are counted together, children of an index node, and comparisons held at once.
BLOCK_BYTES, FANOUT, FRONTIER = 2_000_000, 8, 2_000_000
#: Fingerprints that may share a group's bits; larger groups are divided by further bits.
GROUP_ROWS = 100_000

_ALL = (1 << 64) - 1


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``size`` words, or of all words if there are fewer."""
    words = text.encode().lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    return [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in zip(*(words[k:] for k in range(size)), strict=False)]


def text_fingerprints(texts: list[str], size: int) -> np.ndarray:
    """Each text's fingerprint: a bit is set if over half of its shingle hashes set it."""
    hashes = [shingle_hashes(t, size) for t in texts]
    out = np.zeros(len(texts), np.int64)
    counts = np.array([len(h) for h in hashes])
    rows = np.flatnonzero(counts)
    if len(rows):
        flat = np.fromiter((x for h in hashes for x in h), np.uint64, counts.sum())
        bits = np.unpackbits(flat.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[rows]
        ones = np.stack([bits[a:b].sum(axis=0, dtype=np.int64) for a, b in pairwise([*starts.tolist(), len(flat)])])
        out[rows] = np.packbits(2 * ones > counts[rows, None], axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)
    return out


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every row; a text that is null or has no words gets zero."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, text, BLOCK_BYTES):
            found = text_fingerprints([t or "" for t in batch.column(text).to_pylist()], size)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found)], names=[key, "fingerprint"])

    schema = StructType([documents.schema[key], StructField("fingerprint", LongType())])
    return documents.select(key, text).mapInArrow(take, schema)


def _finer(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal shares of its open bits added, in every way."""
    open_bits = [k for k in range(64) if not mask >> k & 1]
    cuts = [len(open_bits) * p // parts for p in range(parts + 1)]
    return [mask | sum(1 << k for k in open_bits[a:b]) for a, b in pairwise(cuts)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes`` in the Gray sequence, where each differs from the next in one bit."""
    for k in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(k))
    return codes


def link_groups(codes: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the index of a code that stands for all those linked to it within its group.

    ``codes`` are sorted by group and Gray rank, and differ within a group.
    """
    # Upper levels, from single codes to one node a group: the shared bits
    # ('common'), their value, and where the node's children begin.
    levels = [(np.full(len(codes), _ALL, np.uint64), codes, None)]
    owner = group
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        common, value, _ = levels[-1]
        new = np.concatenate(([True], owner[1:] != owner[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        child = np.flatnonzero((np.arange(len(owner)) - first) % FANOUT == 0)
        every = np.bitwise_and.reduceat(value & common, child)
        some = np.bitwise_or.reduceat((value & common) | ~common, child)
        kept = np.bitwise_and.reduceat(common, child) & ~(every ^ some)
        levels.append((kept, every & kept, np.append(child, len(owner))))
        owner = owner[child]
    spans = [np.arange(len(codes) + 1)]  # the codes below each node
    for _, _, child in levels[1:]:
        spans.append(spans[-1][child])

    label = np.arange(len(codes))

    def unite(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label[:] = label[label]

    for (common, _, _), span in zip(levels[1:], spans[1:], strict=True):
        tight = np.bitwise_count(~common) <= max_bits  # all below differ in so few bits at most
        inner = np.repeat(tight, np.diff(span))
        inner[span[:-1]] = False
        unite(np.flatnonzero(inner) - 1, np.flatnonzero(inner))

    top = len(levels) - 1
    root = np.searchsorted(owner, group)
    stack = [(top, np.arange(len(codes)), root, np.zeros(len(codes), np.int64))]
    while stack and top:
        level, query, node, apart = stack.pop()
        if len(query) > FRONTIER // FANOUT:
            half = len(query) // 2
            stack += [(level, query[:half], node[:half], apart[:half]), (level, query[half:], node[half:], apart[half:])]
            continue
        child, above = levels[level][2], levels[level][0]
        sizes = child[node + 1] - child[node]
        each = np.repeat(np.arange(len(query)), sizes)
        below = child[node][each] + np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        common, value, _ = levels[level - 1]
        bits = (codes[query[each]] ^ value[below]) & common[below] & ~above[node[each]]
        apart = apart[each] + np.bitwise_count(bits)
        # Pairs are looked for from their first code only.
        keep = (apart <= max_bits) & (spans[level - 1][below + 1] - 1 > query[each])
        query, below, apart = query[each[keep]], below[keep], apart[keep]
        whole = apart + np.bitwise_count(~common[below]) <= max_bits  # then so is everything below the node
        unite(query[whole], spans[level - 1][below[whole] + 1] - 1)
        if level > 1:
            stack.append((level - 1, query[~whole], below[~whole], apart[~whole]))
    return label


def _linker(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def linked(table: pa.Table) -> pa.RecordBatch:
            code = np.asarray(table["code"]).view(np.uint64)
            mask, bits = np.asarray(table["mask"]), np.asarray(table["bits"])
            order = np.lexsort((gray_rank(code), bits, mask))
            code, mask, bits = code[order], mask[order], bits[order]
            group = np.concatenate(([0], np.cumsum((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1]))))
            label = link_groups(code, group, max_bits)
            moved = label != np.arange(len(code))
            ends = [pa.array(x[moved].view(np.int64)) for x in (code, code[label])]
            return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

        for batch in batches:  # sorted, so a group ends where its bits change
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= 10 * GROUP_ROWS:
                table = pa.Table.from_batches(held)
                mask, bits = np.asarray(table["mask"]), np.asarray(table["bits"])
                cut = np.flatnonzero((mask != mask[-1]) | (bits != bits[-1]))
                if len(cut):
                    yield linked(table.slice(0, cut[-1] + 1))
                    held = table.slice(cut[-1] + 1).to_batches()
        if held:
            yield linked(pa.Table.from_batches(held))

    return link


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` edges that connect all ``fingerprint`` values at most ``max_bits`` apart.

    Not every close pair becomes an edge, but every one is connected. Groups
    of over ``GROUP_ROWS`` fingerprints are divided by further bits, in which
    a close pair again agrees somewhere, until they are small or no bits are left.
    """
    parts = max_bits + 1
    masks = [m for half in _finer(0, parts) for m in _finer(half, parts)]
    codes = codes.select(F.col("fingerprint").alias("code")).distinct()
    keyed = lambda chosen: [F.struct(F.lit(_signed(m)).alias("mask"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("bits")) for m in chosen]
    rows = stored(codes.select("code", F.inline(F.array(*keyed(masks)))), "groups")
    edges = []
    while True:
        large = rows.groupBy("mask", "bits").count().where(F.col("count") > GROUP_ROWS).drop("count")
        finer = {m: _finer(m, parts) for m in masks}
        splits = large.limit(1).count() and min(64 - m.bit_count() for m in masks) > parts
        small = rows.join(large, ["mask", "bits"], "left_anti") if splits else rows
        small = small.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
        edges.append(small.mapInArrow(_linker(max_bits), "a long, b long"))
        if not splits:
            break
        held = rows.join(large, ["mask", "bits"], "left_semi").select("mask", "code")
        again = [held.where(F.col("mask") == _signed(m)).select("code", F.inline(F.array(*keyed(finer[m])))) for m in masks]
        rows, masks = again[0], [m for ms in finer.values() for m in ms]
        for more in again[1:]:
            rows = rows.union(more)
        rows = stored(rows.distinct(), "groups")
    out = edges[0]
    for more in edges[1:]:
        out = out.union(more)
    return out


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row; ``component_id`` is the smallest key reachable over links.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked.
    Texts without words share the fingerprint zero. A null key never names a
    component that has another one. Copies are linked through their common
    fingerprint, so they take part once.
    """
    found = stored(fingerprints(documents, key, text, size), "fingerprints")
    roots = connected_components(link_fingerprints(found, max_bits)).withColumnRenamed("node", "fingerprint")
    least = found.groupBy("fingerprint").agg(F.min(key).alias("component_id")).join(roots, "fingerprint", "left")
    least = stored(least.withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    named = least.groupBy("root").agg(F.min("component_id").alias("component_id"))
    of_code = least.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return found.join(of_code, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest key.

    Rows that repeat a key count as copies of one document. Rows without a key stay.
    """
    groups = near_duplicates(documents, key, text)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    named = documents.where(F.col(key).isNotNull()).join(kept, key, "left_semi").dropDuplicates([key])
    return named.unionByName(documents.where(F.col(key).isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
