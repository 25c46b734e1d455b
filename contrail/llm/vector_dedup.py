"""Near-duplicate vectors: spherical k-means cells, cosines inside them.

Equal vectors collapse to one row with a count.  Every vector belongs to the
cell of its nearest centre, and is shown to each further cell that could hold a
vector similar to it: by geometry, those whose border is no farther away than
two such vectors can be apart.  So a vector meets all its partners in its own
cell, and no link is lost at a border.  Large cells are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.blocks import pair_up_blocks
from contrail.llm.components import connected_components, local_groups
from contrail.llm.lineage import cut
from contrail.llm.samples import first_by_hash

#: Vectors that the centres are fitted on, at most.
MAX_TRAINING_ROWS = 20_000
CELL_ROWS = 16_384
#: An average cell is four blocks, so a vector moves to about four tasks.
BLOCK_ROWS = 4096
#: Rows of a matrix of products worked on at a time.
SLICE_ROWS = 512


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """``k`` centres of length 1 for rows of length 1; a centre that loses all rows stays."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        cell = np.concatenate([(x[i : i + SLICE_ROWS] @ centres.T).argmax(axis=1) for i in range(0, len(x), SLICE_ROWS)])
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    return centres


def distances(centres: np.ndarray) -> np.ndarray:
    """Distance of every two centres of length 1, from their products."""
    return np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))


def reachable_cells(x: np.ndarray, centres: np.ndarray, apart: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells that may hold a vector with at least ``cosine`` to a row: row, cell, and whether it is the row's own.

    The distance of x to the plane between its own centre a and another centre
    c is (x.a - x.c) / |a - c|, where ``apart`` has the |a - c|; vectors with
    that cosine are at most sqrt(2 - 2 cosine) apart.
    """
    rows, cells, homes = [], [], []
    for i in range(0, len(x), SLICE_ROWS):
        near = x[i : i + SLICE_ROWS] @ centres.T
        own = near.argmax(axis=1)
        margin = near[np.arange(len(near)), own][:, None] - near
        # The slack covers the rounding of distances between close centres.
        row, cell = np.nonzero(margin <= np.sqrt(2 - 2 * cosine) * apart[own] + 1e-7)
        rows.append(row + i)
        cells.append(cell)
        homes.append(own[row] == cell)
    return np.concatenate(rows), np.concatenate(cells), np.concatenate(homes)


def linked_inside(x: np.ndarray, copies: np.ndarray, home: np.ndarray, sides: list[np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each ``home`` row to rows of the other side (to all others if there is one side), and the groups they form."""
    links, group = np.zeros(len(x), np.int64), np.arange(len(x))
    for mine, others in zip(sides, sides[::-1]):
        mine = mine[home[mine]]
        for i in range(0, len(mine), SLICE_ROWS):
            part = mine[i : i + SLICE_ROWS]
            near = x[part] @ x[others].T >= cosine
            near &= part[:, None] != others
            links[part] = near @ copies[others]
            a, b = np.nonzero(near)
            a, b = group[part[a]], group[others[b]]
            group = local_groups(a[a != b], b[a != b], len(x))[group]
    return links, group


def _directions(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaling by the largest part first keeps tiny and huge vectors exact.
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_groups(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98,
    cell_rows: int = CELL_ROWS, max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if their labels are equal and not null and their
    vectors' cosine, in double precision, is at least ``cosine``.  ``n_links``
    counts a row's linked rows, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the row that represents its group.  Vectors that
    are null, empty, zero or hold a null or non-finite number, and those
    without a label, are linked with nothing.  Vectors of different length are
    never compared.  Repeated rows are linked with each other; an empty table
    gives an empty result.
    """
    v = F.col(vector)
    usable = (
        F.col(label).isNotNull() & v.isNotNull() & F.exists(v, lambda e: e != 0)
        & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    )
    usable = F.coalesce(usable, F.lit(False))
    group = F.when(usable, F.xxhash64(F.col(label), F.size(v)))
    marked = cut(rows.select(F.col(vec_id).alias("vec_id"), group.alias("kind"), F.when(usable, F.xxhash64(label, v)).alias("key"), F.when(usable, v).alias("v")))
    classes = cut(
        marked.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    )
    vectors = marked.where("key is not null").select("key", "kind", "v").dropDuplicates(["key"])
    centres = _fit_centres(vectors, classes.count(), cosine, cell_rows, max_training_rows)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = None if centres is None else distances(centres)
        for batch in batches:
            for _, same in batch.groupby(batch["v"].map(len)):
                x = _directions(same["v"])
                if centres is None or centres.shape[1] != x.shape[1]:
                    row, cell, home = np.arange(len(x)), np.zeros(len(x), int), np.ones(len(x), bool)
                else:
                    row, cell, home = reachable_cells(x, centres, apart, cosine)
                yield pd.DataFrame({
                    "key": same["key"].to_numpy()[row], "kind": same["kind"].to_numpy()[row], "cell": cell,
                    "home": home, "copies": same["copies"].to_numpy()[row], "v": same["v"].to_numpy()[row],
                })

    shown = vectors.join(classes.select("key", "copies"), "key").mapInPandas(assign, "key long, kind long, cell int, home boolean, copies long, v array<float>")
    sized = shown.withColumn("part", F.xxhash64("kind", "cell"))
    found = cut(_compare(sized, cosine))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("key != linked").select(F.col("key").alias("a"), F.col("linked").alias("b")))
    named = (
        classes.join(links, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "key").alias("group"))
    )
    firsts = named.groupBy("group").agg(F.min("first").alias("component_id"))
    result = named.join(firsts, "group").select("key", "n_links", "component_id")
    linked = marked.where("key is not null").join(result, "key").select("vec_id", "n_links", "component_id")
    alone = marked.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _fit_centres(vectors: DataFrame, n: int, cosine: float, cell_rows: int, max_rows: int) -> np.ndarray | None:
    """Centres for about one cell per ``cell_rows`` vectors, fitted on at most ``max_rows`` of them."""
    sample = first_by_hash(vectors.select("key", "v"), max_rows, "key").toPandas()
    if sample.empty:
        return None
    sizes = sample["v"].map(len)
    x = _directions(sample["v"][sizes == sizes.mode()[0]])
    return spherical_kmeans(x, min(len(x), max(4, n // cell_rows), max(1, max_rows // 10)))


def _compare(shown: DataFrame, cosine: float) -> DataFrame:
    """(``key``, ``linked``, ``links``): links of each vector in its own cell, and edges that join its groups.

    ``links`` are partial counts; a row with ``key`` = ``linked`` is no edge.
    """
    tasks = pair_up_blocks(shown, "part", F.col("key"), BLOCK_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, key, copies = _directions(rows["v"]), rows["key"].to_numpy(), rows["copies"].to_numpy()
        side = rows["side"].to_numpy()
        sides = [np.arange(len(key))] if rows["alone"].iloc[0] else [np.flatnonzero(side == 0), np.flatnonzero(side == 1)]
        links, group = linked_inside(x, copies, rows["home"].to_numpy(), sides, cosine)
        out = pd.DataFrame({"key": key, "linked": key[group], "links": links})
        return out[(out["links"] > 0) | (out["key"] != out["linked"])]

    return tasks.groupBy("task").applyInPandas(compare, "key long, linked long, links long")
