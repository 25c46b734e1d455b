"""Whitening of embeddings from exact integer cross-products.

Entries become whole numbers.  To sum the products of every two dimensions, a
task shifts each dimension to start at zero and packs each of its bits, row by
row, into 64-bit words (a bit plane).  The bits that two planes have in common,
counted and weighted by the planes' places, add up to the exact product sum:
no rounding, whatever the order of rows or tasks.  Centring is done in whole
numbers too, so that the covariance is rounded once, before its
eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/64 from this number on.
STEPS, ORIGIN = 64, 1_000_000
#: Larger entries are treated like infinite ones: their products would not fit into 38 digits.
LARGEST_ENTRY = float(1 << 40)
#: Rows that a task packs at a time.
PACKED_ROWS = 4096
#: Eigenvalues below this part of the largest one are rounding noise of a direction without variance.
LEAST_VARIANCE = 1e-10


@dataclass
class Whitening:
    """Mean and components of vectors of one length: ``n`` distinct ones with the sums ``total``."""

    n: int
    total: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """The vector's entries as longs; null if it is null, empty, or has a null, non-finite or too large entry."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < LARGEST_ENTRY))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, lambda e: F.floor(e.cast("double") * STEPS) + ORIGIN))


def bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """For each dimension and bit of ``x`` (rows by dimensions, not negative), that bit of all rows in 64-bit words."""
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.int64)
    padded[: len(x)] = x
    columns = np.ascontiguousarray(padded.T)
    planes = [np.packbits((columns >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(bits)]
    return np.stack(planes, axis=1)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums over all rows of each dimension and of the products of every two (upper half only), as Python integers."""
    low = x.min(axis=0)
    shifted = x - low
    bits = max(1, int(shifted.max()).bit_length())
    planes = bit_planes(shifted, bits)
    weights = np.array([1 << bit for bit in range(bits)], np.int64 if bits <= 24 else object)
    products = np.zeros((x.shape[1], x.shape[1]), object)
    for i, own in enumerate(planes):
        for weight, plane in zip(weights, own):
            common = np.bitwise_count(planes[i:] & plane).sum(axis=2, dtype=np.int64)
            products[i, i:] += (common @ weights * weight).astype(object)
    low, sums = low.astype(object), shifted.astype(object if bits > 48 else np.int64).sum(axis=0).astype(object)
    return sums + len(x) * low, products + np.triu(np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low))


def _sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[int, list] = {}
    for batch in batches:
        for size, same in batch.groupby(batch["x"].map(len)):
            for i in range(0, len(same), PACKED_ROWS):
                x = np.stack(same["x"].iloc[i : i + PACKED_ROWS].to_numpy()) - ORIGIN
                new = [len(x), *cross_products(x)]
                found[size] = [a + b for a, b in zip(found[size], new)] if size in found else new
    for size, (n, total, products) in found.items():
        for i in range(size):
            yield pd.DataFrame({
                "size": size, "row": i, "n": n, "total": [Decimal(total[i])], "products": [[Decimal(p) for p in products[i, i:]]],
            })


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 16) -> dict[int, Whitening]:
    """Means and components of the distinct vectors of ``rows``, by vector length.

    Each distinct vector of whole numbers counts once, however often it comes.
    Unusable vectors (see ``whole_numbers``) are left out.  Directions without
    variance give no component, so equal vectors or an empty table give none.
    One number for each pair of dimensions reaches the driver.
    """
    distinct = rows.select(whole_numbers(F.col(vector)).alias("x")).where("x is not null").distinct()
    parts = distinct.mapInPandas(_sum_products, "size int, row int, n long, total decimal(38,0), products array<decimal(38,0)>")
    sums = parts.select("size", "row", "n", "total", F.posexplode("products").alias("offset", "product")).groupBy("size", "row", "offset").agg(
        F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total"), F.sum("product").cast("decimal(38,0)").alias("product")
    )
    found: dict[int, tuple[int, list, np.ndarray]] = {}
    for r in sums.toLocalIterator():
        n, total, products = found.setdefault(r["size"], (r["n"], [0] * r["size"], np.zeros((r["size"], r["size"]), object)))
        total[r["row"]] = int(r["total"])
        products[r["row"], r["row"] + r["offset"]] = products[r["row"] + r["offset"], r["row"]] = int(r["product"])
    return {size: _components(*sums, components) for size, sums in found.items()}


def _components(n: int, total: list[int], products: np.ndarray, components: int) -> Whitening:
    sums = np.array(total, object)
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values[0], 0.0) * LEAST_VARIANCE
    projection = vectors[:, real] / np.sqrt(values[real])
    error = np.abs(projection.T @ covariance @ projection - np.eye(real.sum())).max(initial=0.0)
    return Whitening(n, [t + n * ORIGIN for t in total], projection, (values[real] / max(np.trace(covariance), 1e-300)).tolist(), float(error))


def whiten(rows: DataFrame, model: dict[int, Whitening], vector: str = "embedding") -> DataFrame:
    """``rows`` with usable vectors, and for each the struct ``whitening``.

    It holds ``deviation`` (squared distance of ``n`` times the vector from the
    sums of all, exact; null where it exceeds a long), ``components`` (for each
    its number from 1, the vector's value on it and the part of the variance it
    explains) and what the model says about itself: ``n`` and
    ``identity_error``.  Vectors of a length that the model has not seen have
    no components.  A caller's own column ``whitening`` is replaced.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        deviation, whitened = [None] * len(vectors), [np.empty(0)] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in set(sizes.tolist()) & set(model):
            at = np.flatnonzero(sizes == size)
            fit, x = model[size], np.stack(vectors.to_numpy()[at])
            # The farthest that an entry can be from the sums decides whether 64-bit integers will do.
            farthest = max(fit.n * int(np.abs(x).max()), *map(abs, fit.total))
            apart = x.astype(object) * fit.n - np.array(fit.total, object) if farthest >= 1 << 62 else x * fit.n - np.array(fit.total)
            longest = int(np.abs(apart).max())
            squares = apart * apart if size * longest * longest < 1 << 63 else apart.astype(object) ** 2
            for i, total, values in zip(at, squares.sum(axis=1).tolist(), (apart / fit.n).astype(np.float64) @ fit.projection):
                deviation[i], whitened[i] = total if total < 1 << 63 else None, values
        return pd.DataFrame({"deviation": pd.Series(deviation, dtype="Int64"), "whitened": pd.Series(whitened, dtype=object)})

    about = F.lit(None).cast("map<int, struct<n: bigint, identity_error: double, explained: array<double>>>")
    if model:
        facts = lambda fit: F.struct(F.lit(fit.n).cast("long").alias("n"), F.lit(fit.identity_error).alias("identity_error"), F.lit(fit.explained).cast("array<double>").alias("explained"))
        about = F.create_map(*[c for size, fit in model.items() for c in (F.lit(size), facts(fit))])
    found = rows.withColumn("whitening", whole_numbers(F.col(vector))).where("whitening is not null")
    found = found.withColumn("whitening", F.struct(project("whitening").alias("of"), F.try_element_at(about, F.size("whitening")).alias("model")))
    components = F.transform(
        "whitening.of.whitened",
        lambda value, i: F.struct((i + 1).alias("component"), value.alias("whitened"), F.get("whitening.model.explained", i).alias("explained")),
    )
    return found.withColumn("whitening", F.struct("whitening.of.deviation", "whitening.model.n", "whitening.model.identity_error", components.alias("components")))
