"""Burkhard-Keller trees over 64-bit fingerprints, many at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64


class BKForest:
    """One BK-tree for each shard: a node's children are keyed by their distance to it.

    ``shard`` and ``value`` (uint64) are parallel arrays; values are distinct
    inside a shard.  Trees grow level by level: of the values waiting below a
    node, the first at each distance becomes the child for that distance, and
    the others wait below it.
    """

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        self.value = value
        self.child = np.full((len(value), BITS + 1), -1, np.int32)
        self.shards, first, place = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first.astype(np.int32)
        parent = self.root[place.ravel()]
        waiting = np.flatnonzero(parent != np.arange(len(value)))
        while len(waiting):
            above = parent[waiting]
            distance = np.bitwise_count(value[waiting] ^ value[above]).astype(np.int64)
            _, first = np.unique(above.astype(np.int64) * (BITS + 1) + distance, return_index=True)
            self.child[above[first], distance[first]] = waiting[first]
            parent[waiting] = self.child[above, distance]
            waiting = waiting[parent[waiting] != waiting]

    def within(self, shard: np.ndarray, value: np.ndarray, radius: int, at_once: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) index pairs at most ``radius`` bits apart, in batches of bounded size.

        By the triangle inequality only the edges within ``radius`` of a node's
        own distance can lead to a match; the others are not followed.
        """
        root = np.searchsorted(self.shards, shard)
        root[root == len(self.shards)] = 0
        query = np.flatnonzero(self.shards[root] == shard)
        stack = [(query[i : i + at_once], self.root[root[query[i : i + at_once]]]) for i in range(0, len(query), at_once)]
        while stack:
            query, node = stack.pop()
            distance = np.bitwise_count(value[query] ^ self.value[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            edges = np.clip(distance[:, None] + np.arange(-radius, radius + 1), 0, BITS)
            below = self.child[node[:, None], edges]
            # Distances cut off at 0 or 64 repeat an edge; follow it once.
            below[:, 1:][edges[:, 1:] == edges[:, :-1]] = -1
            row, column = np.nonzero(below >= 0)
            query, node = query[row], below[row, column]
            stack += [(query[i : i + at_once], node[i : i + at_once]) for i in range(0, len(query), at_once)]
