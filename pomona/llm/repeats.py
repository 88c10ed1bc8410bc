"""Removing text that repeats anywhere in a corpus, by sorting suffixes across tasks.

A passage of ``length`` bytes always holds the same anchor: the place in it
whose next ANCHOR bytes have the least hash. So only the suffixes at anchors
are sorted, each with the bytes before it, and equal passages meet at equal
anchors. Every block of documents sends its sorted run of suffixes front-coded:
without the bytes that a suffix shares with the one before. Runs are merged in
a loser tree that keeps how many bytes its members share, and compares only
what follows them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.frames import BASE, INVERSE, gathered, mixed, powers, read_table, text_bytes

#: Bytes that have to repeat, and bytes of an anchor.
LENGTH, ANCHOR = 100, 16
#: Text whose suffixes are sorted together. It bounds a task's memory.
BLOCK_BYTES = 4_000_000
#: Text whose suffixes one task merges, and suffixes it compares at once.
PART_BYTES, HELD = 16_000_000, 40_000
_CODEC = pa.Codec("zstd", 4)
_LAST = np.iinfo(np.int64).max


def _window_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code of the ``size`` bytes from each place on."""
    n = len(data)
    if n < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(0x51ED27)) * powers(BASE, n), out=total[1:])
    return mixed((total[size:] - total[:-size]) * powers(INVERSE, n + 1)[: n - size + 1])


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: first and last start, anchor, and a code of the anchor's bytes."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    codes = _window_codes(data, ANCHOR)
    best = (codes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(codes), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < span:
        best = np.minimum(best[: len(best) - (span - width)], best[span - width :])
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(best)] - np.arange(len(best))
    start = np.flatnonzero(room >= length)
    anchor = (best[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)))[: len(start)])
    last = start[np.append(new[1:], len(start)) - 1] if len(new) else start[:0]
    return start[new], last, anchor[new], codes[anchor[new]]


def _squeeze(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; bytes of one weight stand together."""
    planes = [np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes() for x in arrays]
    raw = b"".join(planes)
    head = np.array([len(raw), *(v for x in arrays for v in (len(x), ord(x.dtype.char)))], np.int64)
    return bytes([len(arrays)]) + head.tobytes() + _CODEC.compress(raw, asbytes=True)


def _restore(value: bytes) -> list[np.ndarray]:
    count = value[0]
    head = np.frombuffer(value, np.int64, 1 + 2 * count, 1)
    raw, at, out = _CODEC.decompress(value[9 + 16 * count :], int(head[0]), asbytes=True), 0, []
    for n, kind in head[1:].reshape(-1, 2).tolist():
        kind = np.dtype(chr(kind))
        planes = np.frombuffer(raw, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, -1)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * kind.itemsize
    return out


def _blocks_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Blocks of rows in the order of their keys, each with its name and a check value of its rows."""
    task = TaskContext.get().partitionId()
    for nth, batch in enumerate(gathered(batches, "text", BLOCK_BYTES)):
        keys = np.asarray(batch.column("key").fill_null(_LAST))
        order = np.argsort(keys, kind="stable")
        batch = batch.take(pa.array(order))
        data, offsets = text_bytes(batch.column("text"))
        yield (task << 32) | nth, zlib.crc32(data, zlib.crc32(offsets, zlib.crc32(keys[order]))), batch


def _runs(parts: int, length: int):
    """Each block's suffixes as one sorted, front-coded run for each part of the anchors' codes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, check, batch in _blocks_in_order(batches):
            data, offsets = text_bytes(batch.column("text"))
            first, last, anchor, code = _anchored(data, offsets, length)
            if not len(first):
                continue
            keys = np.asarray(batch.column("key").fill_null(_LAST))
            row = np.searchsorted(offsets, first, "right") - 1
            part = (code % np.uint64(parts)).astype(np.int64)
            padded = np.concatenate((data, np.zeros(2 * length, np.uint8)))
            rows = []
            for p in np.unique(part).tolist():
                mine = np.flatnonzero(part == p)
                ahead, behind = last[mine] + length - anchor[mine], anchor[mine] - first[mine]
                # From the anchor on, then the bytes before it.
                column = np.arange(2 * length)
                at = np.where(column < ahead[:, None], anchor[mine, None] + column, first[mine, None] + column - ahead[:, None])
                size = ahead + behind
                letters = np.where(column < size[:, None], padded[np.minimum(at, len(padded) - 1)], 0).astype(np.uint8)
                order = np.lexsort((behind, letters.view(f"S{2 * length}").ravel()))
                letters, size, ahead, mine = letters[order], size[order], ahead[order], mine[order]
                differ = letters[1:] != letters[:-1]
                shared = np.where(differ.any(axis=1), differ.argmax(axis=1), 2 * length)
                shared = np.concatenate(([0], np.minimum(shared, np.minimum(size[1:], size[:-1]))))
                # The same bytes again in this block: all of their passages repeat.
                again = np.concatenate(([False], (shared[1:] == size[1:]) & (size[1:] == size[:-1]) & (ahead[1:] == ahead[:-1])))
                keep = ~again
                rest = letters[keep][(column >= shared[keep, None]) & (column < size[keep, None])]
                place = first[mine] - offsets[row[mine]]
                run = _squeeze(rest, *(x[keep].astype(np.uint8) for x in (shared, size, ahead)), row[mine][keep].astype(np.int32), place[keep].astype(np.int32), keys[row[mine][keep]])
                copies = _squeeze(row[mine][again].astype(np.int32), place[again].astype(np.int32), (last[mine][again] - first[mine][again]).astype(np.int32))
                rows.append((p, block, check, run, copies))
            columns = zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in columns], names=["part", "block", "check", "run", "copies"])

    return cut


def _shared(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` and ``b`` share, given that they share ``at``."""
    least = min(len(a), len(b))
    while at < least and a[at : at + 16] == b[at : at + 16]:
        at += 16
    while at < least and a[at] == b[at]:
        at += 1
    return min(at, least)


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge sorted runs: (run, place in it, string, bytes shared with the one before), in order.

    A run gives its strings and the bytes each shares with the string before it.
    Each node of the loser tree holds a run that lost there and the bytes its
    head shares with the last output. Of two heads the one that shares more is
    smaller; only if they share equally many, the bytes after these are compared.
    """
    leaves, ended = 1 << max(0, len(runs) - 1).bit_length(), (b"", -1)
    first = [next(run, ended) for run in runs] + [ended] * (leaves - len(runs))
    heads, known = [s for s, _ in first], [min(n, 0) for _, n in first]  # -1: at its end
    places, losers = [0] * len(runs), [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = known[a], known[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        s, t = heads[a], heads[b]
        if s <= t:
            known[b] = _shared(s, t, x)
            return a, b
        known[a] = _shared(s, t, x)
        return b, a

    winners = [*([0] * leaves), *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if leaves > 1 else 0
    while runs and known[winner] >= 0:
        yield winner, places[winner], heads[winner], known[winner]
        places[winner] += 1
        heads[winner], known[winner] = next(runs[winner], ended)
        node = (winner + leaves) >> 1
        while node:
            other = losers[node]
            x, y = known[winner], known[other]
            if x < y:
                losers[node], winner = winner, other
            elif x == y and x >= 0:
                winner, losers[node] = play(winner, other)
            node >>= 1


def _strings(rest: bytes, shared: np.ndarray, size: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, each made when it is needed."""
    before, at = b"", 0
    for s, n in zip(shared.tolist(), size.tolist(), strict=True):
        before = before[:s] + rest[at : at + n - s]
        at += n - s
        yield before, s


def repeated_windows(data: np.ndarray, at: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows that start ``at`` hold the same bytes as an earlier one of them.

    Windows of one code are compared byte by byte, so no text goes by chance.
    """
    order = np.argsort(codes, kind="stable")
    later = np.zeros(len(at), bool)
    later[order[1:]] = codes[order[1:]] == codes[order[:-1]]
    nth, windows = np.flatnonzero(later[order]), np.lib.stride_tricks.sliding_window_view(data, length) if len(at) else None
    unlike = [np.zeros(0, np.int64)]
    for some in np.split(nth, range(50_000, len(nth), 50_000)):
        if len(some):
            unlike.append(order[some[(windows[at[order[some]]] != windows[at[order[some - 1]]]).any(axis=1)]])
    for code in np.unique(codes[np.concatenate(unlike)]):
        seen = set()
        for i in np.flatnonzero(codes == code).tolist():
            window = windows[at[i]].tobytes()
            later[i] = window in seen
            seen.add(window)
    return later


def _repeated(length: int):
    """Merge the runs of one part and find the passages that start earlier elsewhere."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            for p, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "block", "check", "run", "copies")), strict=True):
                if p != part and held:
                    yield from resolve(held)
                    held = []
                part = p
                held.append(row)
        if held:
            yield from resolve(held)

    def spans(check: dict[int, int], *columns: np.ndarray) -> pa.RecordBatch:
        block, row, start, end = (pa.array(c.astype(np.int64)) for c in columns)
        checks = pa.array([check[b] for b in block.to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([block, checks, row, start, end], names=["block", "check", "row", "start", "end"])

    def resolve(rows: list) -> Iterator[pa.RecordBatch]:
        runs, about, checks = [], [], {block: check for block, check, *_ in rows}
        while rows:
            block, _, run, copies = rows.pop()
            rest, shared, size, ahead, row, place, key = _restore(run)
            runs.append(_strings(rest.tobytes(), shared, size))
            about.append((np.full(len(key), block), key, row, place, ahead, size))
            row, place, more = _restore(copies)
            yield spans(checks, np.full(len(row), block), row, place, place.astype(np.int64) + more + length)
        # Suffixes that share an anchor come one after another; one without company repeats nothing.
        group, begin = [], 0
        for suffix in merge_runs(runs):
            if suffix[3] < ANCHOR:
                if len(group) == begin + 1:
                    group.pop()
                elif len(group) > HELD:
                    yield spans(checks, *repeats(group, about))
                    group = []
                begin = len(group)
            group.append(suffix)
        yield spans(checks, *repeats(group, about))

    def repeats(group: list, runs_about: list) -> list[np.ndarray]:
        """Block, row, start and end of all repeated passages around the anchors of ``group``."""
        run, place, shared = (np.fromiter((g[k] for g in group), np.int64, len(group)) for k in (0, 1, 3))
        about = np.empty((len(group), 6), np.int64)
        for r in np.unique(run).tolist():
            mine = np.flatnonzero(run == r)
            about[mine] = np.stack([column[place[mine]] for column in runs_about[r]], axis=1)
        ahead, size = about[:, 4], about[:, 5]
        # A passage needs the rest of its bytes before the anchor.
        most = np.minimum(np.maximum(shared, np.append(shared[1:], 0)), ahead)
        index = np.flatnonzero((most >= ANCHOR) & (size - ahead >= length - most))
        index = index[np.lexsort(about[index][:, [3, 2, 0, 1]].T)]  # by key, block, row and place: earlier text first
        about = about[index]
        texts = [group[i][2] for i in index.tolist()]
        data = np.frombuffer(b"".join([s[a:] + s[:a] for s, a in zip(texts, about[:, 4].tolist(), strict=True)]), np.uint8)
        starts, count = np.cumsum(about[:, 5]) - about[:, 5], about[:, 5] - length + 1
        member = np.repeat(np.arange(len(about)), count)
        inner = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
        at = starts[member] + inner
        hit = np.flatnonzero(repeated_windows(data, at, _window_codes(data, length)[at], length))
        new = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (member[hit[1:]] != member[hit[:-1]])))[: len(hit)]
        a, b = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        of = about[member[a]]
        return [of[:, 0], of[:, 2], of[:, 3] + inner[a], of[:, 3] + inner[b] + length]

    return find


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, check, batch in _blocks_in_order(batches):
        n = batch.num_rows
        columns = [pa.array(np.full(n, block)), pa.array(np.full(n, check)), pa.array(np.arange(n)), *batch.columns]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "check", "row", "key", "text"])


def _without(spans: pa.Table, texts: pa.Table) -> pa.Table:
    """Cut the spans out of a block's texts."""
    if len({*pc.unique(spans["check"]).to_pylist(), *pc.unique(texts["check"]).to_pylist()}) > 1:
        raise RuntimeError("the documents changed between two reads; write them to a table before removing repeats")
    texts = texts.sort_by("row")
    data, offsets = text_bytes(texts["text"].combine_chunks())
    change = np.zeros(len(data) + 1, np.int64)
    base = offsets[np.asarray(spans["row"])]
    np.add.at(change, base + np.asarray(spans["start"]), 1)
    np.add.at(change, base + np.asarray(spans["end"]), -1)
    gone = np.cumsum(change)[:-1] > 0
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    begins = gone & np.concatenate(([True], ~gone[:-1] | (row[1:] != row[:-1])))[: len(gone)]
    count = lambda flags: np.bincount(row[flags], minlength=len(texts))
    kept = data[~gone]
    cuts = np.concatenate(([0], np.cumsum(np.diff(offsets) - count(gone)))).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(cuts), pa.py_buffer(kept.tobytes())])
    return pa.table({"key": texts["key"], "n_bytes": np.diff(offsets), "n_removed": count(gone), "n_spans": count(begins), "kept": kept})


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` of every row: its UTF-8 bytes without repeated passages.

    A byte goes if it lies in a run of ``length`` bytes that also starts
    earlier: in a row of smaller ``key``, or before it in the same row. Rows
    of one key, and those without key, which come last, are ordered as they
    are read. Null texts are empty. ``documents`` is read three times and must
    give the same rows in the same order each time, as a scan of files does; a
    changed input is an error. ``key`` is a long, and ``length`` is over ANCHOR
    and up to 127.
    """
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = 1 + (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    spans = (
        source.mapInArrow(_runs(parts, length), "part int, block long, check long, run binary, copies binary")
        .repartition(parts, "part")
        .sortWithinPartitions("part")
        .mapInArrow(_repeated(length), "block long, check long, row long, start long, end long")
    )
    rows = source.mapInArrow(_block_rows, "block long, check long, row long, key long, text string")
    schema = "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    return spans.groupBy("block").cogroup(rows.groupBy("block")).applyInArrow(_without, schema).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
