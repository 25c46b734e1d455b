"""Removal of repeated byte strings against a plain set of all strings seen before."""

import random

import numpy as np
import pytest

from contrail.llm.repeated_bytes import SuffixLevels, drop_repeated_bytes

SCHEMA = "doc_id long, text string, batch string, part string"


def plain(docs, n):
    """(n_bytes, removed, kept) of every document, by id."""
    found, seen, ids = {}, set(), sorted({d for d, _ in docs})
    for doc_id in ids:
        own = set()
        for _, text in sorted((d, t) for d, t in docs if d == doc_id):
            data = (text or "").encode()
            gone = [False] * len(data)
            for i in range(len(data) - n + 1):
                own.add(data[i : i + n])
                if data[i : i + n] in seen:
                    gone[i : i + n] = [True] * n
            edges = [i for i in range(len(data) + 1) if (i > 0 and gone[i - 1]) != (i < len(data) and gone[i])]
            kept = bytes(b for b, g in zip(data, gone) if not g)
            found.setdefault(doc_id, []).append((len(data), list(zip(edges[::2], edges[1::2])), kept))
        seen |= own
    return found


def documents(rng):
    """Texts that share passages of all lengths, at any place; all made up for the test."""
    word = lambda: "".join(rng.choice("abcdeé\n ") for _ in range(rng.randrange(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randrange(2, 30)) for _ in range(12)] + ["ab" * 60, "z" * 130]
    docs = [(i * 7 % 307, "".join(rng.choice([text(5), rng.choice(passages)]) for _ in range(rng.randrange(1, 8)))) for i in range(120)]
    return docs + [(1000 + i, docs[3][1]) for i in range(9)] + [(2000, None), (2001, ""), (2002, "short"), (2003, text(3000)), (2004, docs[5][1])]


@pytest.mark.parametrize("batch_bytes, part_bytes, min_bytes", [(4 << 20, 32 << 20, 50), (2000, 9000, 50), (3000, 1000, 21)])
def test_matches_plain_search(spark, batch_bytes, part_bytes, min_bytes):
    docs = documents(random.Random(min_bytes))
    df = spark.createDataFrame([(*d, "mine", "mine") for d in docs], SCHEMA).repartition(4)
    rows = drop_repeated_bytes(df, batch_bytes=batch_bytes, part_bytes=part_bytes, min_bytes=min_bytes).collect()
    want = plain(docs, min_bytes)
    assert len(rows) == len(docs)
    assert {r.doc_id: [(r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept))] for r in rows} == want


def test_texts_longer_than_a_block(spark):
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh ") for _ in range(600_000))
    docs = [(1, long), (2, long[:300_000] + "!" + long[300_000:]), (3, "x" + long[262_100:262_180])]
    rows = {r.doc_id: bytes(r.kept) for r in drop_repeated_bytes(spark.createDataFrame(docs, "doc_id long, text string"), batch_bytes=1 << 19).collect()}
    assert rows == {1: long.encode(), 2: b"!", 3: b"x"}


def test_rows_without_id_repeated_ids_and_empty_tables(spark):
    text = "a passage of more than fifty bytes that stands in all of these rows"
    df = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in drop_repeated_bytes(df).collect())
    assert kept == [(0, text), (0, text), (4, text), (4, text), (5, "")]
    assert drop_repeated_bytes(df.where("doc_id > 9")).isEmpty()


def test_levels_grow_geometrically():
    levels, seen, rng = SuffixLevels(), set(), np.random.default_rng(4)
    for _ in range(64):
        batch = np.unique(rng.integers(0, 5000, 100).astype(np.uint64))
        assert levels.add(batch).tolist() == [b in seen for b in batch.tolist()]
        seen |= set(batch.tolist())
        sizes = [len(level) for level in levels.levels]
        assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == len(sizes)
    assert sum(sizes) == len(seen)
