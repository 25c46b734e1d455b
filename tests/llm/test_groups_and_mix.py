"""Operators that compare or count across rows: against brute force over small tables."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.llm import passages, simhash, source_mix, vector_dedup
from contrail.llm.components import connected_components, local_groups


def groups_of(n, linked):
    a, b = np.array([(i, j) for i in range(n) for j in range(i) if linked(i, j)], int).reshape(-1, 2).T
    return local_groups(a, b, n)


def test_components_of_a_path_a_star_and_repeats(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201)] * 3 + [(300, 300), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert [len({found[i] for i in r}) for r in (range(61), range(100, 160), (200, 201))] == [1, 1, 1]
    assert len(set(found.values())) == 4 and len(found) == 61 + 60 + 2 + 1


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_ROWS", 8)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abcdefghij"), 60)) for _ in range(30)]
    texts += [t[:-1] + "z" for t in texts[:15]] + texts[:5] + [None, "", "A b", "a B"]
    docs = spark.createDataFrame([(len(texts) - i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    prints = [simhash.fingerprint(t) for t in texts]
    group = groups_of(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    ids = pd.Series(len(texts) - np.arange(len(texts)))
    want = dict(zip(ids, ids.groupby(group).transform("min")))
    rows = simhash.simhash_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in zip(ids, prints)}
    kept = simhash.drop_near_duplicates(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values()))
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 8))
    x = np.concatenate([base, base[:20] + rng.normal(0, 0.06, (20, 8)), base[:10], base[:10] * 3])
    label = np.arange(len(x)) % 40 % 2
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, x[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    y = x.astype(np.float32).astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = (y @ y.T >= 0.98) & (label[:, None] == label)
    group = groups_of(len(x), lambda i, j: near[i, j])
    found = {r.vec_id: r for r in vector_dedup.vector_groups(table, cell_rows=10).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(len(x))] == [(n - 1, g) for n, g in zip(near.sum(1), group)]
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in [*range(500, 506), 600])
    assert vector_dedup.vector_groups(table.limit(0)).count() == 0


def test_two_thousand_centres_take_little_memory():
    rng = np.random.default_rng(13)
    x = rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = x[:2000]
    tracemalloc.start()
    row, cell, home = vector_dedup.reachable_cells(x, centres, vector_dedup.distances(centres), 0.98)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6 and home.sum() == len(x)
    assert (cell[home & (row < 2000)] == np.arange(2000)).all()


@pytest.mark.parametrize("rows_a_bucket", [7, 16_384])
def test_mix_does_not_depend_on_its_buckets(spark, monkeypatch, rows_a_bucket):
    monkeypatch.setattr(source_mix, "MIN_BUCKETS", 1)
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", rows_a_bucket)
    docs = spark.createDataFrame([(i, "ab"[i % 3 == 0], i % 50) for i in range(900)], "doc_id long, source string, n int")
    taken = source_mix.words_taken(source_mix.mix_sources(docs, F.col("n")), ("doc_id", "source")).toPandas()
    assert len(taken) == 900 and (taken.groupby("source").taken.sum() - taken.groupby("source").target.first()).abs().max() <= 1


def test_columns_of_any_name_are_kept(spark):
    names = ["_source", "_size", "_doc", "_bucket", "_order", "_fp", "_id", "_mark", "id", "mark", "row", "node", "first", "kept_id", "fingerprint"]
    docs = spark.createDataFrame([(i, f"some text number {i % 2}", "s") for i in range(6)], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit(f"my {c}").alias(c) for c in names])
    mine = lambda rows, lost=(): all(r[c] == f"my {c}" for r in rows for c in names if c not in lost)
    mixed = source_mix.mix_sources(docs, F.lit(4)).collect()
    kept = simhash.drop_near_duplicates(docs).collect()
    grouped = simhash.simhash_groups(docs).collect()
    assert len({r.doc_id for r in mixed}) == len(grouped) == 6 and {r.doc_id for r in kept} == {r.component_id for r in grouped}
    assert mine(mixed) and mine(kept) and mine(grouped, ["fingerprint"])
    assert source_mix.mix_sources(docs.limit(0), F.lit(4)).count() == simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_ROWS", 4)
    rng = np.random.default_rng(7)
    paragraph = lambda: [f"w{k}" for k in rng.integers(0, 5000, 130)]
    shared, own = [paragraph() for _ in range(6)], []
    for doc in range(30):
        changed = list(shared[doc % 6])
        changed[int(rng.integers(0, 130))] = f"x{doc}"
        own.append((doc, "\n".join([" ".join(paragraph()), " ".join(changed), "Short line."])))
    twice = " ".join(paragraph())
    docs = spark.createDataFrame([*own, (90, f"{twice}\n{twice}"), (91, None), (92, ""), (None, own[0][1]), own[3]], "doc_id long, text string")
    everything = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.paragraph) for r in everything} == {(d, 1) for d in range(30)}
    found = [r for r in everything if r.n_words == 130]
    members = defaultdict(set)
    for r in found:
        members[r.passage_id].add((r.doc_id, r.paragraph))
    assert sorted(map(sorted, members.values())) == [[(d, 1) for d in range(k, 30, 6)] for k in range(6)]
    assert {r.doc_id for r in found if not r.removed} == set(range(6))
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_inside_longer_lines_and_across_short_ones(spark):
    rng = np.random.default_rng(9)
    words = lambda n: [f"w{k}" for k in rng.integers(0, 10**6, n)]
    shared = words(49)
    inside = " ".join([*words(300), *shared, *words(200)])
    across = "\n".join(["Title", *[" ".join(shared[i : i + 7]) for i in range(0, 49, 7)], " ".join(words(60))])
    docs = spark.createDataFrame([(3, inside), (5, across), (7, " ".join(words(400))), (8, "one two"), (9, "\n \n"), (None, inside), (4, None)], "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {3, 5}
    text = {r.doc_id: (r.text or "").split("\n") for r in docs.where("doc_id is not null").collect()}
    for r in found:
        place = " ".join(text[r.doc_id][r.paragraph :]).split()[r.first_word : r.first_word + r.n_words]
        assert " ".join(place) in " ".join(shared) and r.first_doc_id == 3 and r.removed == (r.doc_id == 5)


def test_near_copies_of_fifty_words_inside_longer_lines_and_across_short_ones(spark):
    rng = np.random.default_rng(11)
    words = lambda n: [f"w{k}" for k in rng.integers(0, 10**6, n)]
    rows = []
    for pair in range(60):
        shared = words(50 + pair % 21)
        changed = [*shared[: len(shared) // 2], "changed", *shared[len(shared) // 2 + 1 :]]
        lines = [" ".join(changed[i : i + 9]) for i in range(0, len(changed), 9)]
        rows += [(2 * pair, " ".join([*words(80), *shared, *words(70)])), (2 * pair + 1, "\n".join([" ".join(words(20)), *lines, " ".join(words(20))]))]
    found = passages.repeated_passages(spark.createDataFrame([*rows, (1000, " ".join(words(300)))], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(d, d - d % 2) for d in range(120)}


def test_every_equal_run_holds_the_same_seed():
    rng = np.random.default_rng(12)
    words = lambda n: [f"w{k}" for k in rng.integers(0, 10**6, n)]
    for _ in range(50):
        run = words(25)
        a, b = (set(passages.seeds(["x", " ".join([*words(30), *run, *words(n)]), "y"])["key"].tolist()) for n in (0, 40))
        assert a & b


def test_excerpts_do_not_depend_on_other_texts():
    rng = np.random.default_rng(10)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 50, n)) for n in (0, 1, 24, 25, 26, 80, 500, 3)]
    together = passages.excerpts(texts)
    for i, text in enumerate(texts):
        alone = passages.excerpts([text])
        for name in ("paragraph", "first_word", "key"):
            assert alone[name].tolist() == together[name][together["text"] == i].tolist()
        assert (len(alone["key"]) > 0) == (len(text.split()) >= 25)


@pytest.mark.parametrize("whole", [False, True])
def test_mix_meets_its_targets(spark, whole):
    rng = np.random.default_rng(8)
    names = [None, "a", "b", "c", "d"]
    rows = [(i, names[i % 5], int(n)) for i, n in enumerate(rng.integers(0, 40, 500))]
    rows = [(i, s, n if s != "b" else n // 10) for i, s, n in rows] + [(None, "a", None), rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix int")
    taken = lambda: source_mix.words_taken(source_mix.mix_sources(docs.withColumnRenamed("mix", "n"), F.col("n"), whole=whole), ("doc_id", "source")).toPandas()
    found = taken()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    size = found.groupby("source", dropna=False)["size"].sum()
    target, full, weight = {}, set(), {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    size = {k if isinstance(k, str) else None: v for k, v in size.items()}
    while True:
        rest = sum(size.values()) - sum(3 * size[k] for k in full)
        share = sum(weight[k] for k in size if k not in full)
        target = {k: 3 * size[k] if k in full else rest * weight[k] / share for k in size}
        over = {k for k in size if k not in full and target[k] > 3 * size[k]}
        if not over:
            break
        full |= over
    for source, group in found.groupby("source", dropna=False):
        name = source if isinstance(source, str) else None
        assert group.target.iloc[0] == pytest.approx(target[name])
        assert abs(group.taken.sum() - target[name]) <= (40 if whole else 1)
    order = ["doc_id", "source", "size", "taken", "first_slot"]
    same = lambda t: t.sort_values(order)[order].reset_index(drop=True)
    pd.testing.assert_frame_equal(same(found), same(taken()))
