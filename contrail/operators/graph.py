"""The route network as a graph: reachability, connected groups and traffic rank.

Legs are first reduced to weighted directed edges (one partial aggregation),
so the iterative algorithms below work on a table bounded by the number of
airport pairs, never on the legs.  Each algorithm iterates with DataFrame
joins and aggregations; lineage is cut with ``checkpoint()`` (written to the
session's checkpoint folder), so a lost executor recomputes one step, not the
whole chain, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.lookups import MAX_BROADCAST_ROWS
from contrail.session import checkpoint_root

O, D = "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"


def weighted_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, w): legs per directed airport pair."""
    return (
        flights.where(F.col(O).isNotNull() & F.col(D).isNotNull())
        .groupBy(F.col(O).alias("src"), F.col(D).alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def airports(flights: DataFrame) -> DataFrame:
    """Every airport id that occurs as origin or destination."""
    ends = F.explode(F.array(F.col(O), F.col(D))).alias("airport_id")
    return flights.select(ends).where(F.col("airport_id").isNotNull()).distinct()


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hub(flights: DataFrame) -> DataFrame:
    """One-row frame: the airport with the most departures (smallest id on ties)."""
    deps = flights.where(F.col(O).isNotNull()).groupBy(F.col(O).alias("airport_id")).count()
    return deps.orderBy(F.col("count").desc(), F.col("airport_id").asc()).limit(1).select("airport_id")


def reachability(flights: DataFrame, source: DataFrame | None = None, max_hops: int | None = None) -> DataFrame:
    """Fewest legs from the source airport (default: the hub) to every reachable airport.

    Breadth-first search: each step joins the newest frontier with the edge
    list and keeps airports not reached before (anti join).  The loop ends
    when a step reaches nothing new, after at most (airports - 1) steps.
    """
    edges = _cut(weighted_edges(flights).select("src", "dst"))
    start = hub(flights) if source is None else source
    reached = _cut(start.select("airport_id", F.lit(0).alias("hops")))
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (
            frontier.join(edges, frontier["airport_id"] == edges["src"])
            .select(F.col("dst").alias("airport_id"))
            .distinct()
            .join(reached, "airport_id", "left_anti")
            .select("airport_id", F.lit(hops).alias("hops"))
        )
        step = _cut(step)
        if step.isEmpty():
            break
        reached = _cut(reached.unionByName(step))
        frontier = step
    return reached.select("airport_id", F.col("hops").cast("int"))


def connected_components(flights: DataFrame) -> DataFrame:
    """Each airport's component, named by the smallest airport id linked to it ignoring direction.

    Min-label propagation: every airport repeatedly takes the smallest label
    among itself and its neighbours; the loop ends when no label changes.
    """
    directed = weighted_edges(flights).select("src", "dst")
    undirected = _cut(directed.unionByName(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _cut(airports(flights).select("airport_id", F.col("airport_id").alias("component")))
    while True:
        offered = (
            labels.join(undirected, labels["airport_id"] == undirected["src"])
            .groupBy(F.col("dst").alias("airport_id"))
            .agg(F.min("component").alias("_offer"))
        )
        updated = labels.join(offered, "airport_id", "left").select(
            "airport_id",
            F.least(F.col("component"), F.coalesce(F.col("_offer"), F.col("component"))).alias("component"),
            (F.col("_offer") < F.col("component")).alias("_changed"),
        )
        updated = _cut(updated)
        changed = not updated.where(F.col("_changed")).isEmpty()
        labels = updated.select("airport_id", "component")
        if not changed:
            break
    return labels.select(F.col("airport_id").cast("int"), F.col("component").cast("int"))


def traffic_rank(
    flights: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    cut_every: int = 5,
) -> DataFrame:
    """PageRank over the leg-weighted route graph, with dangling airports spread uniformly.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N), where
    ``dangling`` is the rank held by airports without departures.  Power
    iteration until the L1 change of a step drops below ``tol`` (the error
    left is then below tol * d / (1 - d)).  The edge table is bounded by
    airport pairs.  Each step is materialised (cached) and measured with one
    small job that returns two numbers, the change and the dangling mass;
    every ``cut_every`` steps the ranks are checkpointed to cut the lineage.
    """
    edges = weighted_edges(flights)
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = _cut(
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    )
    nodes = _cut(
        airports(flights)
        .join(out.select(F.col("src").alias("airport_id"), F.lit(True).alias("_has_out")), "airport_id", "left")
        .select("airport_id", F.col("_has_out").isNotNull().alias("has_out"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("airport_id").cast("int"), F.lit(0.0).alias("rank"))
    ranks = _cut(nodes.select("airport_id", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    # Rank and flow tables hold one row per airport: with that count checked,
    # they are broadcast and a step shuffles only its per-airport sums.
    small = F.broadcast if n <= MAX_BROADCAST_ROWS else (lambda df: df)
    for step in range(1, max_iter + 1):
        # Each step reads the previous ranks exactly once, so the plan grows
        # linearly between checkpoints.
        prev = small(ranks)
        flow = (
            transitions.join(prev, prev["airport_id"] == transitions["src"])
            .groupBy(F.col("dst").alias("airport_id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(small(flow), "airport_id", "left").select(
            "airport_id",
            "has_out",
            (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        )
        new = _cut(new) if step % cut_every == 0 else new.cache()
        summary = (
            new.join(small(ranks.select("airport_id", F.col("rank").alias("_old"))), "airport_id")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
            )
            .first()
        )
        ranks.unpersist()
        ranks = new
        dangling = summary["dangling"] or 0.0
        if summary["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {summary['delta']:.1e} after {max_iter} steps; allow more or lower the damping")
    return ranks.select(F.col("airport_id").cast("int"), F.col("rank").cast("double"))
