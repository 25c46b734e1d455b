"""Connected components of very large graphs, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.lineage import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``: long).

    ``component`` is one node of the group, the same for all of them.  In each
    round every node joins the neighbour (or itself) that comes first in a
    pseudo-random order drawn anew; edges inside a group vanish and the rest
    connect groups.  A round leaves a fraction of the nodes, so a few rounds do
    for graphs of any size or shape, and no round looks at more than a node's
    direct neighbours.  The minimum over neighbours is summed up before rows
    move, so a node with a third of all edges is no bottleneck.  Self-loops
    and repeated edges are harmless; null ends are dropped; no edges give an
    empty result.
    """
    edges = cut(edges.where("a is not null and b is not null").select("a", "b").distinct())
    rounds: list[DataFrame] = []
    while rounds == [] or not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("o"), F.col(c).alias("to"))
        both = edges.select("a", order("b").alias("m")).union(edges.select("b", order("a").alias("m")))
        own = F.struct(F.xxhash64(F.lit(len(rounds)), "a").alias("o"), F.col("a").alias("to"))
        joins = cut(both.groupBy("a").agg(F.min("m").alias("m")).select(F.col("a").alias("node"), F.least("m", own)["to"].alias("to")))
        rounds.append(joins)
        left = joins.select(F.col("node").alias("a"), F.col("to").alias("_a"))
        right = joins.select(F.col("node").alias("b"), F.col("to").alias("_b"))
        edges = cut(
            edges.join(left, "a").join(right, "b").where("_a != _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
        )
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("_last"))
        found = cut(rounds.pop().join(later, "to", "left").select("node", F.coalesce("_last", "to").alias("to")))
    return found.select("node", F.col("to").alias("component"))


def local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 and edges (a[i], b[i]): the smallest node of each one's group."""
    group = np.arange(n)
    while len(a):
        low = np.minimum(group[a], group[b])
        before = group.copy()
        np.minimum.at(group, before[a], low)
        np.minimum.at(group, before[b], low)
        while True:
            shorter = group[group]
            if np.array_equal(shorter, group):
                break
            group = shorter
        open_ = group[a] != group[b]
        a, b = a[open_], b[open_]
    return group
