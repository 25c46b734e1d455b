"""Whitening of vectors against numpy's covariance of the same whole numbers."""

import numpy as np
import pytest

from contrail.llm.whitening import cross_products, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_cross_products_are_exact():
    rng = np.random.default_rng(5)
    for spread in (1, 200, 1 << 20, 1 << 45):
        x = rng.integers(-spread, spread, (131, 5))
        total, products = cross_products(x)
        wide = x.astype(object)
        assert (total == wide.sum(axis=0)).all()
        assert (products == np.triu(wide.T @ wide)).all()


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 6)) * [3, 1, 2, 0.5, 4, 1.5]).astype(np.float32)
    vectors[290:] = vectors[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (902, [float("nan")] * 6, None), (903, [float("-inf")] * 6, None), (904, [], None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.vec_id: r for r in whiten(df, fit_whitening(df, components=4)).collect()}
    assert sorted(found) == list(range(300)) and found[3].n == "clash"

    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([[c.whitened for c in found[i].whitening.components] for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    one = found[0].whitening
    assert one.n == len(fit) == 290 and one.identity_error < 1e-9
    assert [c.component for c in one.components] == [1, 2, 3, 4]
    assert np.allclose([c.explained for c in one.components], values[::-1][:4] / values.sum())
    assert [found[i].whitening.deviation for i in range(300)] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_nothing_to_whiten(spark, vectors):
    df = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    found = whiten(df, fit_whitening(df)).collect()
    assert [r.whitening.components or [] for r in found] == [[] for v in vectors if v]


def test_directions_without_variance_and_other_lengths(spark):
    vectors = [[1.0, 5.0, 0.0], [2.0, 5.0, 0.0], [4.0, 5.0, 0.0], [1.0, 2.0], [3.0, 2.5]]
    df = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    found = {r.vec_id: r.whitening for r in whiten(df, fit_whitening(df)).collect()}
    assert [len(found[i].components) for i in range(5)] == [1] * 5
    assert [found[i].n for i in range(5)] == [3, 3, 3, 2, 2]
    assert found[0].components[0].explained == pytest.approx(1)
