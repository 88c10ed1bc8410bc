"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``larger``, each node passes on its larger neighbours, otherwise its
    smaller ones and itself. Alternating both keeps the components and turns
    each of them into a star around its smallest node.
    """
    ends = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        ends = ends.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = ends.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    if larger:
        # A node that is the smallest of its neighbourhood is met from the other end.
        out = ends.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = ends.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        out = out.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node on an edge ``(a, b)``; the root is the component's smallest node.

    Edges may repeat, point either way or join a node to itself. Nodes are
    longs and never null. The number of rounds grows with the logarithm of the
    longest path; every round is written out, so a lost executor costs one
    round at most.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 20)))).first()
        if seen == before or seen[0] == 0:
            break
        before = seen
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
