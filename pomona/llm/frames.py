"""Helpers the text operators share: Arrow blocks of bounded size and shared-folder files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pomona.session import new_work_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table called ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``max_bytes`` of text.

    A row is never cut: a longer text is a block of its own. Small batches are
    not merged.
    """
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def gathered(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Like :func:`blocks`, but small neighbouring batches are joined up to ``max_bytes``.

    Each row counts 8 bytes besides its text, so that empty texts do not pile up.
    """
    held, size = [], 0
    for part in blocks(batches, column, max_bytes):
        more = int(pc.sum(pc.binary_length(part.column(column))).as_py() or 0) + 8 * part.num_rows
        if held and size + more > max_bytes:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
        if part.num_rows:
            held.append(part)
            size += more
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` as one UTF-8 byte array, and the n + 1 offsets of the rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


#: Base of the polynomial codes of byte and character runs, modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64.

    With ``total`` the running sum of ``value * powers(BASE, n)``, the code of
    a run from a to b is ``(total[b] - total[a]) * powers(INVERSE, n + 1)[a]``,
    wherever the run stands.
    """
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the low bits of 64-bit codes over all bits; distinct codes stay distinct."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


#: Longer words get a code of their own. Sums of powers modulo 2^64 are equal for certain pairs of long words.
LONG_WORD = 64


def recode_long_words(codes: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``codes`` of the words from ``starts`` to ``ends``, with those of long words replaced by a cryptographic hash."""
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        codes[i] = int.from_bytes(hashlib.blake2b(letters[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return codes


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written to the session's shared work folder and read back, which cuts its lineage."""
    path = new_work_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
