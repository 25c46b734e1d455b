"""Prefix tries of conversations against plain dictionaries of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from contrail.llm.prefix_trie import ROOT, ZFastTrie, build_prefix_trie, digest_ends, fattest

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string"


def test_fattest():
    assert [fattest(0, 5), fattest(4, 7), fattest(5, 6), fattest(8, 15)] == [4, 6, 6, 12]
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_trie_holds_every_beginning():
    rng = random.Random(3)
    for letters, longest in ((2, 12), (3, 40), (1, 30)):
        trie, members = ZFastTrie(), defaultdict(list)
        for start in range(0, 200, 20):
            ids, paths = list(range(start, start + 20)), []
            for conv_id in ids:
                turns = tuple(rng.randrange(letters) for _ in range(rng.randrange(longest)))
                paths.append([ROOT, *[repr(turns[:d]).encode() for d in range(1, len(turns) + 1)]])
                for key in paths[-1]:
                    members[key].append(conv_id)
            trie.insert_batch(ids, paths)
            for path in paths:
                node, depth = trie.locate(path)
                assert depth == len(path) - 1 and node.depth == depth
        found = {key: (n, first) for key, _, _, n, first in trie.expand()}
        assert found == {key: (len(m), min(m)) for key, m in members.items()}


def beginnings(turns):
    """Plain count of everything that a trie of ``turns`` tells."""
    listed = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        listed[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, said in listed.items():
        path = tuple(t[2:] for t in sorted(said))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    found = []
    for path, m in members.items():
        below = [k for k in members if k[: len(path)] == path]
        children = lambda k: sum(len(c) == len(k) + 1 and c[: len(k)] == k for c in members)
        saved = sum((len(members[k]) - 1) * len(k[-1][1].split()) for k in below if k)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest() if ends[path] else None
        found.append((len(path), min(m), min(members[path[:-1]]) if path else None, len(m), children(path), sum(not children(k) for k in below), saved, digest))
    return sorted(found, key=repr)


@pytest.mark.parametrize("held", [500_000, 5])
def test_nodes_match_plain_count(spark, held):
    # Chat turns made up for the test.
    words = ["hello there", "how are you", "", None, "x " * 3000]
    rng = random.Random(8)
    turns = [(c, t or None, rng.choice(["user", None]), rng.choice(words), "mine", "mine") for c in range(40) for t in range(rng.randrange(1, 6))]
    turns += [(c, t, "user", "the same long talk", "mine", "mine") for c in range(100, 130) for t in range(9)]
    df = spark.createDataFrame([*turns, (None, 1, "user", "nobody", "", "")], SCHEMA).repartition(3)
    trie = build_prefix_trie(df, max_held_turns=held)
    rows = trie.nodes.join(digest_ends(trie.ends), "key", "left").collect()
    found = [(r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_words, r.ends_sha256) for r in rows]
    assert sorted(found, key=repr) == beginnings(turns)


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_prefix_trie(none).nodes.isEmpty() and digest_ends(build_prefix_trie(none).ends).isEmpty()
    ids = spark.createDataFrame([(7,), (5,), (None,)], "conv_id long")
    trie = build_prefix_trie(none, ids)
    root = trie.nodes.first()
    assert (root.depth, root.conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_words) == (0, 5, 2, 0, 1, 0)
    assert digest_ends(trie.ends).first().ends_sha256 == hashlib.sha256(b"5,7").hexdigest()
