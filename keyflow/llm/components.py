"""Connected components of a link table, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (long columns ``a`` and ``b``) with their component.

    Returns ``node`` and ``component``, the smallest node reachable. Nodes without a link to
    another node are left out. Each round hangs all neighbours of a node below the smallest
    of them, first the larger neighbours and then the smaller ones, until nothing moves; the
    rounds needed grow with the logarithm of the number of nodes. Every round is written to
    the shared folder, so a lost executor costs one round at most.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return pairs.distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(ordered(links), "links")
    before, after = None, mark(now)
    while before != after and after[0]:
        around = now.union(now.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = ordered(around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        larger = stored(larger, "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(ordered(smaller.union(lowest.select("a", "low"))), "links")
        before, after = after, mark(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def spanning_links(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect the same nodes as ``pairs``, one fewer than each group has nodes."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return [(node, root(node)) for node in parent if root(node) != node]
