"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Vectors are scaled to whole numbers, so every score is exact and does not
depend on how the rows are split. Rows are packed into tiles; a table of tiles
is written once and read for both searches:

1. Every tile of anchors meets every tile of candidates, and each anchor keeps
   a heap of its best rows of the same label, its positives.
2. They meet again, and each (anchor, positive) keeps a heap of the best rows of
   other labels whose score lies in the window below the positive's.

Tiles meet in cells of a grid, bands of anchors by strips of candidates. The
scores of two tiles are one matrix product, by Strassen's recursion with
zero padding. Heaps of a fixed size merge in any order, first within a cell
and then between cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomona.llm.frames import stored

#: Rows of a tile, and the side below which a product is no longer halved.
TILE, LEAF = 1024, 32
#: Candidates of a strip and anchors of a band, and the number of strips and bands at most.
STRIP, MOST = 4096, 1000
#: Components are multiplied by this and rounded down.
SCALE = 256
_NONE = np.iinfo(np.int64).min + 1

_TILE_SCHEMA = "tile long, n long, n_anchors long, ids binary, labels binary, anchors binary, kind string, codes binary"
_ANCHOR_SCHEMA = "tile long, n long, ids binary, labels binary, home binary, at binary, kind string, codes binary"


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small blocks; by doubles where these are exact."""
    most = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0))
    if most * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, modulo 2^64.

    Seven products of half the size replace eight. A side of odd length is
    padded with zeros. Sums may wrap on the way: a result that fits 64 bits is right.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _leaf(a, b)
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * h), np.int64)
    out[:i, :h] = p1 + p4 - p5 + p7
    out[:i, h:] = p3 + p5
    out[i:, :h] = p2 + p4
    out[i:, h:] = p1 - p2 + p3 + p6
    return out[:m, :n]


def _scaled(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of whole numbers for each vector, and which vectors can take part.

    Shorter vectors are padded with zeros. A null or non-finite component rules
    a vector out, and so does a length whose square does not fit 62 bits.
    """
    sizes = np.asarray(column.value_lengths().fill_null(0), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    with np.errstate(over="ignore", invalid="ignore"):
        out = np.floor(out * scale)
        fits = (out * out).sum(axis=1) < 2.0**62
    return np.where(fits[:, None], out, 0).astype(np.int64), fits


def _packed(codes: np.ndarray) -> tuple[str, bytes]:
    """Numbers in the narrowest of three types, as (type, bytes)."""
    most = int(np.abs(codes).max(initial=0))
    kind = "i2" if most < 2**15 else "i4" if most < 2**31 else "i8"
    return kind, codes.astype(kind).tobytes()


def _codes(row: dict) -> np.ndarray:
    return np.frombuffer(row["codes"], row["kind"]).reshape(row["n"], -1).astype(np.int64)


def _tiles(scale: int):
    """Pack vectors into tiles, each in the order of its ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                codes, fits = _scaled(part["vector"], scale)
                ids, labels, anchors = (np.asarray(part[c]) for c in ("id", "label", "anchor"))
                order = np.flatnonzero(fits)
                order = order[np.argsort(ids[order], kind="stable")]
                if not len(order):
                    continue
                kind, codes = _packed(codes[order])
                row = [(task << 32) | seen, len(order), int(anchors[order].sum())]
                row += [ids[order].tobytes(), labels[order].tobytes(), anchors[order].astype(bool).tobytes(), kind, codes]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=[c.split()[0] for c in _TILE_SCHEMA.split(", ")])
                seen += 1

    return pack


def _anchor_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the anchors of many tiles into tiles of their own, with the place each one has among the candidates."""
    task, seen, held, rows = TaskContext.get().partitionId(), 0, [], 0

    def full() -> pa.RecordBatch:
        width = max(c.shape[1] for *_, c in held)
        kind, codes = _packed(np.concatenate([np.pad(c, ((0, 0), (0, width - c.shape[1]))) for *_, c in held]))
        row = [(task << 32) | seen, rows, *(np.concatenate(x).tobytes() for x in list(zip(*held, strict=True))[:4]), kind, codes]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=[c.split()[0] for c in _ANCHOR_SCHEMA.split(", ")])

    for batch in batches:
        for row in batch.to_pylist():
            at = np.flatnonzero(np.frombuffer(row["anchors"], bool))
            if rows + len(at) > TILE:
                yield full()
                seen, held, rows = seen + 1, [], 0
            held.append((np.frombuffer(row["ids"], np.int64)[at], np.frombuffer(row["labels"], np.int64)[at], np.full(len(at), row["tile"]), at, _codes(row)[at]))
            rows += len(at)
    if held:
        yield full()


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids; of equal ones the first columns. Overwrites ``scores``."""
    rows = np.arange(len(scores))
    top, names = np.full((len(scores), k), _NONE), np.zeros((len(scores), k), np.int64)
    for nth in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        top[:, nth], names[:, nth] = scores[rows, column], ids[column]
        scores[rows, column] = _NONE
    return top, names


def merge_heaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two heaps for each row, as many as each holds; higher scores first, then smaller ids."""
    scores, ids = (np.concatenate(x, axis=1) for x in zip(a, b, strict=True))
    order = np.lexsort((ids, -scores), axis=1)[:, : a[0].shape[1]]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _searched(choose: Callable[[dict, dict, np.ndarray], list[np.ndarray]], k: int):
    """Multiply the tiles that meet in a cell and keep ``k`` candidates in each anchor's heaps.

    ``choose`` gives, for each heap an anchor has, the scores with those out
    of question set to none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, cell = {}, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["band"], row["strip"]) != cell:
                    yield from found(heaps)
                    heaps, cell = {}, (row["band"], row["strip"])
                anchors, tile = row["anchors"], row["candidates"]
                a, b = _codes(anchors), _codes(tile)
                width = max(a.shape[1], b.shape[1])
                scores = strassen(np.pad(a, ((0, 0), (0, width - a.shape[1]))), np.pad(b, ((0, 0), (0, width - b.shape[1]))).T)
                ids = np.frombuffer(tile["ids"], np.int64)
                new = [_best(s, ids, k) for s in choose(anchors, tile, scores)]
                old = heaps.get(anchors["tile"])
                heaps[anchors["tile"]] = [merge_heaps(x, y) for x, y in zip(old, new, strict=True)] if old else new
        yield from found(heaps)

    def found(heaps: dict) -> Iterator[pa.RecordBatch]:
        for tile, slots in heaps.items():
            for slot, (scores, ids) in enumerate(slots):
                row, nth = np.nonzero(scores > _NONE)
                columns = [np.full(len(row), tile), row, np.full(len(row), slot), ids[row, nth], scores[row, nth]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["tile", "row", "slot", "id", "score"])

    return search


def _same_label(anchors: dict, tile: dict, scores: np.ndarray) -> list[np.ndarray]:
    """Scores of the rows with the anchor's label, itself left out."""
    same = np.frombuffer(anchors["labels"], np.int64)[:, None] == np.frombuffer(tile["labels"], np.int64)
    scores = np.where(same, scores, _NONE)
    home = np.flatnonzero(np.frombuffer(anchors["home"], np.int64) == tile["tile"])
    scores[home, np.frombuffer(anchors["at"], np.int64)[home]] = _NONE
    return [scores]


def _windows(lowest: tuple[int, int], highest: tuple[int, int]):
    """Turn the positives of a tile of anchors into the lowest and highest score a negative may have."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, bounds = [], []
            for n, positives in zip(batch["n"].to_pylist(), batch["positives"].to_pylist(), strict=True):
                slots.append(max(p["slot"] for p in positives) + 1)
                # Without a positive the window is empty.
                low, high = np.ones((slots[-1], n), np.int64), np.zeros((slots[-1], n), np.int64)
                for p in positives:
                    at, s = (p["slot"], p["row"]), p["score"]
                    low[at], high[at] = -(-s * lowest[0] // lowest[1]), s * highest[0] // highest[1]
                bounds.append(np.stack([low, high]).tobytes())
            columns = [*batch.columns[:-1], pa.array(slots, pa.int64()), pa.array(bounds, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "slots", "bounds"])

    return bound


def _in_windows(anchors: dict, tile: dict, scores: np.ndarray) -> list[np.ndarray]:
    """For each positive, the scores of other labels that lie in its window."""
    other = np.frombuffer(anchors["labels"], np.int64)[:, None] != np.frombuffer(tile["labels"], np.int64)
    low, high = np.frombuffer(anchors["bounds"], np.int64).reshape(2, anchors["slots"], -1, 1)
    return [np.where(other & (scores >= a) & (scores <= b), scores, _NONE) for a, b in zip(low, high, strict=True)]


def _cells(tiles: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int) -> DataFrame:
    """Every tile of anchors beside every tile of candidates, cell by cell."""
    strips, bands = (min(MOST, -(-n // STRIP)) for n in (n_rows, n_anchors))
    spread = lambda n: F.pmod(F.xxhash64("tile"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = tiles.select(spread(strips).alias("strip"), every(bands).alias("band"), F.struct("*").alias("candidates"))
    right = anchors.select(spread(bands).alias("band"), every(strips).alias("strip"), F.struct("*").alias("anchors"))
    # As many partitions as cells: the work is in the products, not in the few bytes that are moved.
    left, right = (x.repartition(strips * bands, "band", "strip") for x in (left, right))
    return left.join(right, ["band", "strip"])


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str | Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    lowest: tuple[int, int] = (1, 2),
    highest: tuple[int, int] = (19, 20),
    scale: int = SCALE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is the condition that rows to mine for meet. Components are
    multiplied by ``scale`` and rounded down; a score is the inner product with
    the anchor. An anchor's ``positives`` are its best other rows of the same
    label. Each has up to ``negatives`` rows of other labels that score from
    ``lowest`` to ``highest`` (fractions) of it, the highest first and then by
    smaller key. An anchor or positive without any gives no row.

    Rows with a null key, label, vector or component, with a non-finite one, or
    with components of some millions, whose scores would not fit 64 bits, take
    no part. Shorter vectors are padded with zeros. Repeated rows are rows of
    their own. Keys and labels are whole numbers; other columns are ignored.
    """
    chosen = F.expr(anchors) if isinstance(anchors, str) else anchors
    source = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(chosen, F.lit(False)).alias("anchor"),
    ).dropna(subset=["id", "label", "vector"])
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    tiles = stored(source.mapInArrow(_tiles(scale), _TILE_SCHEMA), "tiles")
    n_rows, n_anchors = tiles.agg(F.sum("n"), F.sum("n_anchors")).first()
    if not n_anchors:
        return vectors.sparkSession.createDataFrame([], ", ".join(f"{n} {'int' if n == 'rank' else 'long'}" for n in names))
    anchors = stored(tiles.where("n_anchors > 0").mapInArrow(_anchor_tiles, _ANCHOR_SCHEMA), "anchors")
    heap_schema = "tile long, row long, slot long, id long, score long"

    def best(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("tile", "row", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    found = _cells(tiles, anchors, n_rows, n_anchors).mapInArrow(_searched(_same_label, positives), heap_schema)
    chosen = stored(best(found, positives).select("tile", "row", (F.col("rank") - 1).alias("slot"), "id", "score"), "positives")
    positives_of = chosen.groupBy("tile").agg(F.collect_list(F.struct("row", "slot", "score")).alias("positives"))
    bounded = anchors.join(positives_of, "tile").select(*anchors.columns, "positives")
    bounded = bounded.mapInArrow(_windows(lowest, highest), f"{_ANCHOR_SCHEMA}, slots long, bounds binary")
    found = _cells(tiles, bounded, n_rows, n_anchors).mapInArrow(_searched(_in_windows, negatives), heap_schema)
    named = anchors.mapInArrow(_anchor_ids, "tile long, row long, anchor_id long")
    of_positives = chosen.select("tile", "row", "slot", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    mined = best(found, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return mined.join(of_positives, ["tile", "row", "slot"]).join(named, ["tile", "row"]).select(names)


def _anchor_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, ids in zip(batch["tile"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            ids = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(ids), tile), np.arange(len(ids)), ids)], names=["tile", "row", "anchor_id"])
