"""Near-duplicate documents by SimHash fingerprints and BK-trees.

1. Each text becomes a 64-bit fingerprint; equal ones collapse to one row.
2. A fingerprint goes to several shards, one for each way to pick the blocks
   of bits that two fingerprints within the radius must share.  Any linked
   pair meets in a shard, whatever bits it differs in.
3. A shard's fingerprints form BK-trees.  Large shards are cut into parts of
   bounded size, and each part's tree is sent to the queries of every part,
   so a group with a third of all fingerprints is spread over many tasks.
4. Each task reports groups, not pairs; connected components join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.bk_tree import BITS, BKForest
from contrail.llm.components import connected_components, local_groups
from contrail.llm.lineage import cut
from contrail.llm.words import WORD_RE

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
SHARD_ROWS = 500
TREE_ROWS = 4096
TASK_ROWS = 50_000


def fingerprint(text: str | None, shingle: int = 4, at_once: int = 1 << 14) -> int:
    """SimHash of a text's word shingles, A-Z in lower case; 0 for a text without words.

    A bit is 1 if it is set in over half of the shingles' XXH64 values (seed
    42), repeats included.  A text of fewer words is one shingle.
    """
    words = WORD_RE.findall((text or "").translate(LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, at_once):
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + shingle]), 42) for k in range(i, min(i + at_once, n))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def shard_masks(n: int, radius: int, shard_rows: int = SHARD_ROWS) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under one of them.

    Of ``radius + k`` blocks, k are free of differences.  More blocks make more
    masks with more bits each; the fewest are taken that keep the shards of
    ``n`` evenly spread fingerprints below ``shard_rows``.
    """
    k = 1
    while n / 2.0 ** (BITS * k // (radius + k)) > shard_rows and k < 4:
        k += 1
    ends = [BITS * i // (radius + k) for i in range(radius + k + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [sum(c) for c in combinations(blocks, k)]


def linked_groups(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct ``fingerprint`` rows within ``radius`` of each other.

    Not every linked pair becomes an edge, but every one is joined by a path of
    edges between linked fingerprints.
    """
    n = fingerprints.count()
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(n, radius)]
    shards = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "bits"),
    ).select("fingerprint", F.xxhash64("mask", "bits").alias("shard"))
    parts = F.ceil(F.col("count") / TREE_ROWS).cast("int")
    sizes = cut(shards.groupBy("shard").count().where("count > 1").withColumn("parts", parts))
    rows = sizes.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0
    bins = max(64, -(-2 * rows // TASK_ROWS))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Part p is the tree for the queries of parts p.. and asks the trees of parts ..p.
    places = F.concat(
        F.transform(F.sequence("part", F.col("parts") - 1), lambda q: F.struct(F.lit(True).alias("tree"), F.col("part").alias("of"), q.alias("by"))),
        F.transform(F.sequence(F.lit(0), "part"), lambda t: F.struct(F.lit(False).alias("tree"), t.alias("of"), F.col("part").alias("by"))),
    )
    work = (
        shards.join(sizes, "shard")
        .withColumn("part", part)
        .select("fingerprint", "shard", F.explode(places).alias("place"))
        .select("fingerprint", "place.tree", F.xxhash64("shard", "place.of", "place.by").alias("task"))
        .withColumn("bin", F.pmod("task", F.lit(bins)))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        tree, asks = rows[rows["tree"]], rows[~rows["tree"]]
        nodes, queries = (x["fingerprint"].to_numpy().view(np.uint64) for x in (tree, asks))
        forest = BKForest(tree["task"].to_numpy(), nodes)
        values = np.unique(np.concatenate([nodes, queries]))
        node_at, query_at = np.searchsorted(values, nodes), np.searchsorted(values, queries)
        group = np.arange(len(values))
        for q, t in forest.within(asks["task"].to_numpy(), queries, radius):
            a, b = group[query_at[q]], group[node_at[t]]
            group = local_groups(a[a != b], b[a != b], len(values))[group]
        moved = group != np.arange(len(values))
        return pd.DataFrame({"a": values[group[moved]].view(np.int64), "b": values[moved].view(np.int64)})

    return work.groupBy("bin").applyInPandas(link, "a long, b long")


def simhash_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without the text, with ``fingerprint`` (16 hex digits), ``component_id`` and ``group``.

    Two documents are linked if their fingerprints differ in at most ``radius``
    bits, and ``component_id`` is the smallest id that links reach.  ``group``
    is a number of the group's own, which tells groups apart even where ids
    repeat.  Texts without words (null, empty) have fingerprint 0 and are
    linked like others.  Repeated rows stay; a null id is ignored as a name
    unless the group has no other; an empty table gives an empty result.
    """
    out = ["fingerprint", "component_id", "group"]
    keep = [F.col(f"`{c}`") for c in docs.columns if c not in [text, *out]]
    # The result's own names are the only ones that the caller's columns can't have.
    marked = cut(docs.select(*keep, fingerprint_column(F.col(f"`{text}`"), shingle).alias("fingerprint"), F.col(f"`{doc_id}`").alias("component_id")))
    distinct = cut(marked.groupBy("fingerprint").agg(F.min("component_id").alias("first")))
    groups = connected_components(linked_groups(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = cut(grouped.join(firsts, "group").select("fingerprint", "component_id", "group"))
    return marked.drop("component_id").join(named, "fingerprint").select(
        *keep, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Where rows share that id, the text with the smallest hash stays, once.  Null
    and empty texts are one group; an empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("mark"))
    ids = rows.select("id", F.col("row")[text].alias("text"), "mark")
    groups = simhash_groups(ids, "text", "id", shingle, radius).where(F.col("id").eqNullSafe(F.col("component_id")))
    first = groups.groupBy("group", "id").agg(F.min("mark").alias("kept_mark")).select(F.col("id").alias("kept_id"), "kept_mark")
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("mark") == F.col("kept_mark")))
    return kept.dropDuplicates(["id", "mark"]).select("row.*")
