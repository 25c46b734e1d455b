"""Shared beginnings of conversations, by z-fast tries.

A conversation is a sequence of turns; conversations that begin alike share a
path of a trie.  Training or serving them together costs the shared turns once.

Each task keeps a compacted trie of the conversations it has seen: a node stands
for a whole stretch of turns without a branch.  A hash table finds a node by one
prefix, its handle: of all depths on the node's stretch the one that the highest
power of two divides.  Looking up those depths first, a conversation of n turns
finds the node where it leaves the trie in about log2(n) steps.  Expanded to
one row a turn, the tries of all tasks are added up by prefix, so a beginning
that a third of all conversations share is one row a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.lineage import cut
from contrail.llm.words import word_count

#: Turns that a task's trie may hold before it is handed on and a new one begun.
MAX_HELD_TURNS = 500_000
#: Prefix key of a conversation without turns.
ROOT = bytes(16)


def fattest(low: int, high: int) -> int:
    """Of the numbers above ``low`` up to ``high``, the one that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


@dataclass(slots=True)
class Node:
    """Depths ``top`` + 1 to ``depth`` of ``path`` (the prefix keys of one conversation through here)."""

    path: list[bytes]
    top: int
    depth: int
    parent: Node | None = None
    children: dict[bytes, Node] = field(default_factory=dict)
    n_convs: int = 0
    first: int | None = None

    def handle(self) -> bytes:
        return self.path[fattest(self.top, self.depth)]

    def add(self, n_convs: int, first: int | None) -> None:
        self.n_convs += n_convs
        self.first = first if self.first is None else self.first if first is None else min(self.first, first)


class ZFastTrie:
    """Conversations by their prefix keys: ``path[d]`` identifies the first ``d`` turns."""

    def __init__(self) -> None:
        self.root = Node([ROOT], 0, 0)
        self.by_handle: dict[bytes, Node] = {}
        self.held_turns = 0

    def locate(self, path: list[bytes]) -> tuple[Node, int]:
        """The node where ``path`` leaves the trie, and how many turns of it the trie holds."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = fattest(low, high)
            found = self.by_handle.get(path[at])
            if found is None:
                high = at - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node, low = found, found.depth
            else:
                return found, self._shared(found, path, at)
        if node.depth + 1 < len(path) and (child := node.children.get(path[node.depth + 1])):
            return child, self._shared(child, path, node.depth + 1)
        return node, node.depth

    @staticmethod
    def _shared(node: Node, path: list[bytes], low: int) -> int:
        """Depth up to which ``path`` follows ``node``, known to do so up to ``low``."""
        high = min(node.depth, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        return low

    def insert(self, path: list[bytes], n_convs: int, first: int) -> None:
        node, depth = self.locate(path)
        if depth < node.depth:
            node = self._split(node, depth)
        if depth + 1 < len(path):
            leaf = Node(path, depth, len(path) - 1, node)
            node.children[path[depth + 1]] = self.by_handle[leaf.handle()] = leaf
            self.held_turns += len(path)
            node = leaf
        node.add(n_convs, first)

    def insert_batch(self, ids: list[int], paths: list[list[bytes]]) -> None:
        """Conversations at once; those with the same turns take one look-up."""
        same: dict[bytes, tuple[list[bytes], int, int]] = {}
        for conv_id, path in zip(ids, paths):
            _, n, first = same.get(path[-1], (path, 0, conv_id))
            same[path[-1]] = path, n + 1, min(first, conv_id)
        for path, n, first in same.values():
            self.insert(path, n, first)

    def _split(self, node: Node, depth: int) -> Node:
        """Cut a node's stretch at ``depth``: a new node takes the upper part."""
        del self.by_handle[node.handle()]
        upper = Node(node.path, node.top, depth, node.parent, {node.path[depth + 1]: node})
        node.parent.children[node.path[node.top + 1]] = upper
        node.parent, node.top = upper, depth
        self.by_handle[node.handle()], self.by_handle[upper.handle()] = node, upper
        return upper

    def expand(self) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
        """One row for each depth of each node: key, parent's key, depth, conversations through it and the first of them.

        Sums up the tree on the way, so it can be done once.
        """
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            for depth in range(node.top + 1, node.depth + 1):
                yield node.path[depth], node.path[depth - 1], depth, node.n_convs, node.first
            if node.parent:
                node.parent.add(node.n_convs, node.first)
        if self.root.n_convs:
            yield ROOT, None, 0, self.root.n_convs, self.root.first


@dataclass
class PrefixTrie:
    """``nodes``: one row for each distinct beginning.  ``ends``: the node (``key``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each ``conv_id`` the keys of its prefixes from the empty one on, and the words up to each.

    Only fingerprints of the turns are brought together, 128 bits each.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    turn = F.struct("turn", *[F.xxhash64(F.lit(seed), *said).alias(f"h{seed}") for seed in (1, 2)], word_count(F.col("text")).alias("words"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, words = [], []
            for one, two, counts in zip(batch["one"], batch["two"], batch["words"]):
                path, total = [ROOT], [0]
                for a, b, n in zip(one.tolist(), two.tolist(), counts.tolist()):
                    path.append(hashlib.blake2b(path[-1] + a.to_bytes(8, "little", signed=True) + b.to_bytes(8, "little", signed=True), digest_size=16).digest())
                    total.append(total[-1] + n)
                keys.append(path)
                words.append(total)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "keys": keys, "words": words})

    flat = listed.select("conv_id", F.col("turns.h1").alias("one"), F.col("turns.h2").alias("two"), "turns.words")
    return flat.mapInPandas(chain, "conv_id long, keys array<binary>, words array<long>")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_held_turns: int = MAX_HELD_TURNS) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns of ``nodes``: ``key``, ``depth``, ``conv_id`` (the smallest member),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (below or at
    the node) and ``saved_words``: words that need not be processed again
    because an earlier conversation has them, at this depth or deeper.

    Turns go by ``turn``, null first, ties in a fixed order.  A null role or text
    is an empty one; rows without ``conv_id`` are left out.  ``conversations``
    (``conv_id``) may add conversations without any turn.  No conversations
    give no nodes.
    """
    paths = cut(conversation_paths(turns, conversations))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "parent", "depth", "n_convs", "conv_id"]
        trie = ZFastTrie()
        for batch in batches:
            trie.insert_batch(batch["conv_id"].tolist(), [list(keys) for keys in batch["keys"]])
            if trie.held_turns > max_held_turns:
                yield pd.DataFrame(trie.expand(), columns=columns)
                trie = ZFastTrie()
        yield pd.DataFrame(trie.expand(), columns=columns)

    parts = paths.select("conv_id", "keys").mapInPandas(collect, "key binary, parent binary, depth long, n_convs long, conv_id long")
    nodes = cut(parts.groupBy("key").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    children = cut(nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children")))

    # A conversation is the first member of the nodes below a certain depth; down to there, earlier ones have its words.
    own = nodes.where("depth > 0").groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    leaves = nodes.join(children, "key", "left_anti").select("conv_id", F.lit(1).alias("leaf"), F.col("depth").alias("leaf_depth"))
    known = paths.join(own, "conv_id", "left").join(leaves, "conv_id", "left").withColumn("known", F.size("keys") - 1 - F.coalesce("own", F.lit(0)))
    leaf = F.coalesce((F.col("leaf_depth") == F.size("keys") - 1).cast("int"), F.lit(0))
    saved = F.greatest(F.get("words", F.col("known")) - F.get("words", F.greatest(F.col("depth") - 1, F.lit(0))), F.lit(0))
    below = (
        known.select("known", "words", leaf.alias("leaf"), F.posexplode("keys").alias("depth", "key"))
        .where("leaf = 1 or depth <= known").groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_words"))
    )
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(children, "key", "left").join(cut(below), "key", "left").select(
        "key", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_words"
    )
    return PrefixTrie(found, paths.select(F.element_at("keys", -1).alias("key"), "conv_id"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 of its ``conv_id`` values: decimal, ascending, joined by commas.

    The digest of a list can only be taken in order.  Ranges of the sorted list
    are written out side by side first, so one task has just their texts to hash,
    and holds one of them at a time.
    """

    def write_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby("key", sort=False)["conv_id"]
            yield pd.DataFrame([(key, ids.iloc[0], ",".join(map(str, ids))) for key, ids in groups], columns=["key", "first", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, ids in zip(batch["key"], batch["ids"]):
                if next_key == key:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = next_key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])

    ranges = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(write_out, "key binary, first long, ids string")
    return ranges.repartition("key").sortWithinPartitions("key", "first").mapInPandas(digest, "key binary, ends_sha256 string")
