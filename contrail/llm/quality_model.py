"""Learned quality score: a factorisation machine over a text's features.

A document's features are its hashed words, statistics of its structure and
the character count stored with it.  The model adds a weight for each feature
and, for every pair of features, the product of their low-rank vectors.  The
pairs cost no more than the features: for each of the ``rank`` dimensions,
sum_{i<j} v_i v_j x_i x_j = ((sum v_i x_i)^2 - sum v_i^2 x_i^2) / 2.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.samples import first_by_hash

WORD_BUCKETS = 1024
#: Labelled documents a model is fitted on, at most.
MAX_TRAINING_ROWS = 6000
CUT = 0.3

_ODD_MARK = re.compile(r"[^\w\s.,;:'\"()\-]")
_PLAIN_WORD = re.compile(r"[^\W\d_]+[.,;:]?")


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features; the last ones are always present.

    Word buckets hold a word's share of the text (square root, so that common
    words don't drown the rest).  A null text counts as empty and a null
    ``n_chars`` as the length of the text.
    """
    text = text or ""
    words = Counter(text.split())
    n = max(1, words.total())
    buckets = np.zeros(WORD_BUCKETS, np.float64)
    for word, count in words.items():
        buckets[zlib.crc32(word.encode("utf-8", "replace")) % WORD_BUCKETS] += count
    size = max(1, len(text))
    lines = [line for line in text.split("\n") if line.strip()]
    plain = sum(c for w, c in words.items() if _PLAIN_WORD.fullmatch(w))
    upper = sum(c for w, c in words.items() if w.isupper() and len(w) > 1)
    structure = [
        1.0,
        min(1.0, len(_ODD_MARK.findall(text)) / n),
        plain / n,
        upper / n,
        len(words) / n,
        min(1.0, size / n / 20),
        len(set(lines)) / max(1, len(lines)),
        min(1.0, len(lines) / n),
        np.log1p(n) / 12,
        np.log1p(size if n_chars is None or n_chars != n_chars else max(0, n_chars)) / 15,
    ]
    used = np.flatnonzero(buckets)
    return (
        np.concatenate([used, WORD_BUCKETS + np.arange(len(structure))]),
        np.concatenate([np.sqrt(buckets[used] / n), structure]),
    )


N_FEATURES = WORD_BUCKETS + len(features("", 0)[0])


@dataclass
class FactorisationMachine:
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, x: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores before the logistic function; ``x`` and the parameters share their feature axis."""
        pairs = (x @ factors) ** 2 - (x**2) @ (factors**2)
        return x @ weights + pairs.sum(axis=-1) / 2

    def score(self, text: str | None, n_chars: int | None) -> float:
        at, x = features(text, n_chars)
        return float(1 / (1 + np.exp(-np.clip(self.raw(x, self.factors[at], self.weights[at]), -35, 35))))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 30, batch: int = 256, rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> FactorisationMachine:
    """Logistic loss, Adam steps over shuffled batches; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], rank)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.factors)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(y), batch):
            xb, yb = x[order[i : i + batch]], y[order[i : i + batch]]
            sums = xb @ model.factors
            miss = 1 / (1 + np.exp(-np.clip(model.raw(xb, model.factors, model.weights), -35, 35))) - yb
            gradients = (
                xb.T @ miss / len(yb),
                (xb.T @ (miss[:, None] * sums) - ((xb**2).T @ miss)[:, None] * model.factors) / len(yb),
            )
            step += 1
            for p, g, m in zip((model.weights, model.factors), gradients, moments):
                g = g + decay * p
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g**2
                p -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1) over ``docs`` (``doc_id``, ``text``, ``n_chars``).

    At most ``max_rows`` labels are used, chosen by hash of the id; only their
    documents' features, not texts, come to the driver.  Labels without an id
    or a value and documents without an id are ignored.  Without any labelled
    document every score is 0.5.
    """
    chosen = first_by_hash(labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct(), max_rows, "doc_id", "quality")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [features(t, n) for t, n in zip(rows["text"], rows["n_chars"])]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "quality": rows["quality"],
                "at": [a.astype(np.int32) for a, _ in found],
                "x": [v.astype(np.float32) for _, v in found],
            })

    # The chosen labels are at most max_rows rows of two numbers.
    rows = (
        docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
        .mapInPandas(extract, "doc_id long, quality int, at array<int>, x array<float>")
        .orderBy("doc_id", "quality", F.hash("at", "x")).limit(2 * max_rows).toPandas()
    )
    x = np.zeros((len(rows), N_FEATURES), np.float32)
    for i, (at, values) in enumerate(zip(rows["at"], rows["x"])):
        x[i, at] = values
    return fit(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: FactorisationMachine, cut: float = CUT) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) and ``predicted`` (1 if the score reaches ``cut``).

    Needs ``text`` and ``n_chars``; null and empty texts are scored like any
    other, repeated rows alike, an empty table gives an empty result, and columns
    of the result's names are replaced.
    """
    out = ["score", "predicted"]

    @F.pandas_udf("double")
    def score(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([model.score(t, n) for t, n in zip(texts, sizes)], dtype=float)

    keep = [F.col(f"`{c}`") for c in docs.columns if c not in out]
    return docs.select(*keep, score("text", "n_chars").alias("score")).withColumn("predicted", (F.col("score") >= cut).cast("int"))
