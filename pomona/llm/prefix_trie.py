"""A trie of conversations: what they share from their first turn on.

Conversations that begin alike cost the same tokens again and again. The trie
has one node for each distinct sequence of first turns, and says how many
conversations start with it and how many words a shared cache would save.

It is a burst trie. Conversations lie in containers, each under one node and
named after the turns that lead there. A container with too many turns is
burst: its members move into containers below, by the next turn in which they
differ. Spark sorts each container, and a sweep turns neighbours into nodes:
a conversation adds the nodes beyond what it shares with the one before. The
nodes above all containers, the trie's head, come from a last sweep over one
row for each container that was burst.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.llm.frames import stored

#: Turns of a container at most, unless they are one conversation's.
CONTAINER = 100_000
#: Bytes of a turn's id, and conversations whose ids are joined into one text.
ID, CHUNK = 16, 65536

_SEQUENCE = "ids binary, words array<int>, n long, conv long, ends string"
_NODE = "conv long, depth int, parent long, n_convs long, n_children long, n_leaves long, saved long, ends string, path binary, path_words array<int>"


def _sequences(turns: DataFrame, conversations: DataFrame | None, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation: the ids of its turns, joined, and the words of each."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    # A hash that texts do not share by chance; the length keeps role and text apart.
    turn_id = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * ID))
    rows = turns.select(
        F.col(key).cast("long").alias("conv"),
        F.struct(F.col(turn).alias("turn"), turn_id.alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("conv")), allowMissingColumns=True)
    rows = rows.where("conv IS NOT NULL").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv", F.unhex(F.array_join("turns.id", "")).alias("ids"), F.col("turns.words").alias("words"))


def _with_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the chunks of each distinct sequence, which come one after another, and hash its conversations' ids."""
    held, digest = None, None

    def whole() -> pa.RecordBatch:
        types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array([x], t) for x, t in zip((*held[1:], digest.hexdigest()), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "words", "n", "conv", "ends"])

    out = []
    for batch in batches:
        for row in batch.to_pylist():
            if held is None or row["sequence"] != held[0]:
                if held is not None:
                    out.append(whole())
                held, digest = [row["sequence"], row["ids"], row["words"], 0, row["conv"]], hashlib.sha256()
            digest.update((("," if held[3] else "") + row["members"]).encode())
            held[3] += row["n"]
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
            out = []
    if held is not None:
        yield whole()


def _distinct(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence once, with its conversations' number, smallest id and digest.

    Ids are joined in chunks first, so copies of one conversation meet in a
    single task as a few long texts, not as rows.
    """
    chunks = sequences.groupBy(F.sha2("ids", 256).alias("sequence"), F.floor(F.col("conv") / CHUNK).alias("chunk")).agg(
        F.first("ids").alias("ids"),
        F.first("words").alias("words"),
        F.count(F.lit(1)).alias("n"),
        F.min("conv").alias("conv"),
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("members"),
    )
    return chunks.repartition("sequence").sortWithinPartitions("sequence", "chunk").mapInArrow(_with_ends, _SEQUENCE)


@F.pandas_udf(T.IntegerType())
def _shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many first turns two sequences share."""
    out = []
    for x, y in zip(a, b, strict=True):
        n = min(len(x), len(y)) // ID
        differ = (np.frombuffer(x, np.uint8, n * ID) != np.frombuffer(y, np.uint8, n * ID)).reshape(-1, ID).any(axis=1)
        out.append(int(differ.argmax()) if differ.any() else n)
    return pd.Series(out, dtype="int32")


def _length() -> Column:
    return (F.length("ids") / ID).cast("int")


def _prefix(turns: Column) -> Column:
    return F.substring(F.col("ids"), F.lit(1), turns * ID)


def _contained(sequences: DataFrame) -> DataFrame:
    """Add ``top``, the depth at which each sequence's container hangs, and ``container``, its name.

    A sequence shorter than ``top`` ends above the containers. Each round
    bursts all containers that are too large, each at the first turn in
    which its members differ.
    """
    named = lambda rows: rows.withColumn("container", F.sha2(_prefix(F.col("top")), 256))
    placed = named(stored(sequences.withColumn("top", F.lit(1)), "sequences"))
    while True:
        sizes = placed.where(_length() >= F.col("top")).groupBy("container").agg(
            F.sum(_length() - F.col("top") + 1).alias("turns"), F.count(F.lit(1)).alias("members"), F.min("ids").alias("low"), F.max("ids").alias("high")
        )
        large = sizes.where((F.col("turns") > CONTAINER) & (F.col("members") > 1))
        burst = stored(large.select("container", (_shared_turns("low", "high") + 1).alias("below")), "burst")
        if burst.isEmpty():
            return placed
        moved = placed.join(burst, "container", "left").withColumn("top", F.coalesce("below", "top"))
        placed = named(stored(moved.drop("container", "below"), "sequences"))


def trie_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of sorted sequences, from depth ``top`` down.

    ``rows`` has whole containers, each sorted by ``ids``. Besides its turns
    a sequence may bring the ``children``, ``leaves`` and ``saved`` words of
    containers below its end.
    """
    number = lambda name: np.asarray(rows[name].combine_chunks(), np.int64)
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.uint64).reshape(-1, ID // 8)
    words = np.asarray(rows["words"].combine_chunks().flatten(), np.int64)
    top, length = number("top"), np.asarray([len(x) // ID for x in rows["ids"].to_pylist()], np.int64)
    container = np.asarray(rows["container"].combine_chunks().dictionary_encode().indices)
    # Every place of a turn from the top on: its sequence, depth and turn.
    count = length - top + 1
    begin, turn_begin = np.cumsum(count) - count, np.cumsum(length) - length
    sequence = np.repeat(np.arange(len(count)), count)
    depth = np.arange(len(sequence)) - begin[sequence] + top[sequence]
    turn = turn_begin[sequence] + depth - 1
    # Turns shared with the sequence before, if it lies in the same container.
    before = np.maximum(sequence - 1, 0)
    comparable = (sequence > 0) & (container[before] == container[sequence]) & (depth <= length[before])
    other = np.where(comparable, turn_begin[before] + depth - 1, 0)
    differs = ~comparable | (ids[turn] != ids[other]).any(axis=1)
    shared = np.minimum.reduceat(np.where(differs, depth, np.iinfo(np.int64).max), begin)
    new = depth >= shared[sequence]
    # At one depth, neighbouring sequences without a new turn between them are at the same node.
    order = np.argsort(depth, kind="stable")
    first = np.flatnonzero(new[order])
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(new[order]) - 1
    place, last = order[first], sequence[order[np.append(first[1:], len(order)) - 1]]
    n_convs = np.add.reduceat(number("n")[sequence[order]], first)
    conv = np.minimum.reduceat(number("conv")[sequence[order]], first)
    is_top = depth[place] == top[sequence[place]]
    parent = np.where(is_top, -1, node[place - 1])
    end = node[begin + count - 1]
    n_children = np.bincount(parent[~is_top], minlength=len(first))
    leaves, saved = np.zeros((2, len(first)), np.int64)
    n_children[end] += number("children")
    leaves[end] += number("leaves")
    saved[end] += number("saved")
    leaves += n_children == 0
    saved += (n_convs - 1) * words[turn[place]]
    # Below a node lie all nodes that its sequences added after it.
    walk = np.lexsort((depth[place], sequence[place]))
    at = np.empty(len(walk), np.int64)
    at[walk] = np.arange(len(walk))
    until = np.searchsorted(sequence[place][walk], last, "right")
    below = lambda values: (total := np.concatenate(([0], np.cumsum(values[walk]))))[until] - total[at]
    ended = np.full(len(first), -1)
    ended[end] = np.arange(len(end))
    ended = pa.array(ended, mask=ended < 0)
    return pa.table(
        {
            "conv": conv,
            "depth": depth[place].astype(np.int32),
            "parent": pa.array(conv[parent], mask=is_top),
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": below(leaves),
            "saved": below(saved),
            "ends": rows["ends"].take(ended),
            "sequence": sequence[place],
            "ended": ended,
        }
    )


def _whole_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches up to about CONTAINER turns, without parting a container."""
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch["words"].flatten())
        if turns > CONTAINER:
            rows = pa.Table.from_batches(held)
            names = rows["container"].to_pylist()
            cut = names.index(names[-1])
            if cut:
                yield rows.slice(0, cut)
            held = rows.slice(cut).combine_chunks().to_batches()
            turns = sum(len(b["words"].flatten()) for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers; a container's top node carries the turns that lead to it."""
    for rows in _whole_containers(batches):
        nodes = trie_nodes(rows)
        top, depth, sequence = np.asarray(rows["top"]), np.asarray(nodes["depth"]), np.asarray(nodes["sequence"])
        ids, words = rows["ids"].to_pylist(), rows["words"].to_pylist()
        lead = [int(s) if d == top[s] else None for s, d in zip(sequence, depth, strict=True)]
        path = pa.array([None if s is None else ids[s][: ID * (top[s] - 1)] for s in lead], pa.binary())
        path_words = pa.array([None if s is None else words[s][: top[s] - 1] for s in lead], pa.list_(pa.int32()))
        nodes = nodes.drop_columns(["sequence", "ended"]).append_column("path", path).append_column("path_words", path_words)
        yield from nodes.combine_chunks().to_batches()


def _sweep_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes above all containers; those with containers below carry the turns that lead to them."""
    held = list(batches)
    if not held or not sum(b.num_rows for b in held):
        return
    rows = pa.Table.from_batches(held)
    # The root is the node of a turn without text that all sequences start with.
    paths = rows["ids"].to_pylist()
    rows = rows.set_column(rows.column_names.index("ids"), "ids", pa.array([bytes(ID) + p for p in paths], pa.binary()))
    rows = rows.set_column(rows.column_names.index("words"), "words", pa.array([[0, *w] for w in rows["words"].to_pylist()], pa.list_(pa.int32())))
    nodes = trie_nodes(rows)
    path = pa.array([None if s is None else paths[s] for s in nodes["ended"].to_pylist()], pa.binary())
    nodes = nodes.set_column(1, "depth", pa.array(np.asarray(nodes["depth"]) - 1)).drop_columns(["sequence", "ended"])
    nodes = nodes.append_column("path", path).append_column("path_words", pa.nulls(len(nodes), pa.list_(pa.int32())))
    yield from nodes.combine_chunks().to_batches()


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns, the root without turns included.

    Columns: ``conv_id``, the smallest conversation that starts so, and
    ``depth``, the number of turns, which together name the node;
    ``parent_conv_id`` (null for the root); ``n_convs`` that start so;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` of the node and all below
    it; and ``ends_sha256`` of the ids of conversations that end there, joined
    by commas. The words of a turn that n conversations share are saved n - 1
    times.

    Turns are equal if role and text are; null ones are empty. They are
    ordered by ``turn``, null first; turns of one number have a fixed order of their
    own. Repeated rows are turns of their own. Conversations without turns
    count if ``conversations`` lists them. Rows without a key are left out,
    other columns are ignored, and no conversations make no nodes. A
    conversation takes 20 bytes a turn, and has to fit one row.
    """
    rows = _contained(_distinct(_sequences(turns, conversations, key, turn, role, text)))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    columns = ["container", "ids", "words", "n", "conv", "ends", "top"]
    in_containers = rows.where(_length() >= F.col("top")).select(*columns, *nothing)
    nodes = stored(in_containers.repartition("container").sortWithinPartitions("container", "ids").mapInArrow(_sweep, _NODE), "nodes")
    tops = nodes.where("path IS NOT NULL")
    ended = rows.where(_length() < F.col("top")).select("ids", "words", "n", "conv", "ends", *nothing)
    below = tops.select(
        F.col("path").alias("ids"), F.col("path_words").alias("words"), F.col("n_convs").alias("n"), "conv", F.lit(None).cast("string").alias("ends"),
        F.lit(1).cast("long").alias("children"), F.col("n_leaves").alias("leaves"), "saved",
    )
    sums = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    head = below.unionByName(ended).groupBy("ids").agg(F.first("words").alias("words"), F.min("conv").alias("conv"), F.max("ends").alias("ends"), *sums)
    head = head.select(F.lit("").alias("container"), F.lit(1).alias("top"), "*").repartition(1).sortWithinPartitions("ids")
    head = stored(head.mapInArrow(_sweep_head, _NODE), "head")
    parents = head.where("path IS NOT NULL").select("path", F.col("conv").alias("above"))
    attached = tops.join(parents, "path").withColumn("parent", F.col("above")).select(nodes.columns)
    return nodes.where("path IS NULL").unionByName(attached).unionByName(head).select(
        F.col("conv").alias(key),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias(f"parent_{key}"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
