"""Language identification in two steps: family first, then the languages within it.

Texts are described by their letter sequences of length one to three.  One
linear support vector machine per family (one against the rest) picks the
family; inside it, one machine for every pair of languages votes, which only
has to learn what tells two close relatives apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.samples import first_by_hash

BUCKETS = 4096
#: Labelled documents a model is fitted on, at most.
MAX_TRAINING_ROWS = 4000
UNKNOWN = "und"

#: Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa ur",
    "Semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_WORDS = re.compile(r"[^\W\d_]+")


def family_of(lang: str) -> str:
    return FAMILY_OF.get(lang.lower().split("-")[0].split("_")[0], lang)


def profile(text: str, at_once: int = 1 << 20) -> np.ndarray:
    """Square roots of the shares of hashed letter sequences, of length 1 as a vector.

    Only letters and the gaps between words count, in lower case; a long text
    is read in pieces, so memory doesn't grow with it.
    """
    counts = np.zeros(BUCKETS)
    for i in range(0, len(text), at_once):
        piece = " " + " ".join(_WORDS.findall(text[i : i + at_once].lower())) + " "
        c = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        one = c * np.uint64(0x9E3779B97F4A7C15)
        two = (one[:-1] ^ c[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
        three = (two[:-1] ^ c[2:]) * np.uint64(0x165667B19E3779F9)
        for grams in (one, two, three):
            counts += np.bincount((grams >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / max(1e-9, np.linalg.norm(counts))


def fit_svm(x: np.ndarray, positive: np.ndarray, negative: np.ndarray, penalty: float = 50.0, steps: int = 150) -> np.ndarray:
    """Linear SVM with squared hinge loss by accelerated gradient steps; the last weight is the bias.

    Both sides count alike, however many rows each has; rows of neither side
    don't count.  Rows of ``x`` have length 1, which bounds the curvature and
    so fixes the step.  ``x`` is used as it is, never copied or widened.
    """
    y = positive.astype(x.dtype) - negative.astype(x.dtype)
    weight = (positive * 0.5 / max(1, positive.sum()) + negative * 0.5 / max(1, negative.sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1] + 1, x.dtype)
    step = x.dtype.type(1 / (1 + 4 * penalty))
    for t in range(1, steps + 1):
        pull = weight * y * np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        new = ahead - step * (ahead - x.dtype.type(2 * penalty) * np.append(pull @ x, pull.sum()))
        ahead = new + x.dtype.type((t - 1) / (t + 2)) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """``family`` has a machine for each family, ``pair`` one for each two languages of a family."""

    languages: dict[str, list[str]] = field(default_factory=dict)
    family: dict[str, np.ndarray] = field(default_factory=dict)
    pair: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for a text without letters or an empty model."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = np.append(profile(text), 1.0)
        margins = {f: float(w @ x) for f, w in self.family.items()}
        best = max(margins, key=margins.get) if margins else next(iter(self.languages))
        sure = _logistic(margins[best]) if margins else 1.0
        langs = self.languages[best]
        votes, support = dict.fromkeys(langs, 0), dict.fromkeys(langs, 0.0)
        for (a, b), w in self.pair.items():
            if a in votes:
                m = float(w @ x)
                votes[a if m >= 0 else b] += 1
                support[a] += m
                support[b] -= m
        lang = max(langs, key=lambda k: (votes[k], support[k], k))
        return lang, sure * (_logistic(support[lang] / (len(langs) - 1)) if len(langs) > 1 else 1.0)


def _logistic(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -8, 8))))


def fit_language_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """A model of ``lang`` over ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``max_rows`` documents are used, chosen by hash of the id among
    those with an id, a language and a letter; only their profiles come to
    the driver.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = first_by_hash(usable.select("doc_id").distinct(), max_rows, "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang": rows["lang"], "x": [profile(t).astype(np.float16).tobytes() for t in rows["text"]]})

    # The chosen ids are at most max_rows numbers.
    rows = (
        usable.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id")
        .mapInPandas(extract, "doc_id long, lang string, x binary")
        .orderBy("doc_id", "lang", F.hash("x")).limit(2 * max_rows).toPandas()
    )
    model = LanguageModel()
    if rows.empty:
        return model
    lang, x = rows["lang"].to_numpy(), np.frombuffer(b"".join(rows.pop("x")), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    del rows
    family = np.array([family_of(k) for k in lang])
    model.languages = {str(f): sorted(map(str, set(lang[family == f]))) for f in sorted(set(family))}
    if len(model.languages) > 1:
        model.family = {f: fit_svm(x, family == f, family != f) for f in model.languages}
    for langs in model.languages.values():
        for a, b in combinations(langs, 2):
            model.pair[a, b] = fit_svm(x, lang == a, lang == b)
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    ``und`` with score 0 where the text is null, empty or has no letter;
    repeated rows alike; an empty table gives an empty result; columns of the
    result's names are replaced.
    """
    out = ["lang_pred", "score"]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=out)

    keep = [F.col(f"`{c}`") for c in docs.columns if c not in out]
    found = docs.select(*keep, predict(F.col(f"`{text}`")).alias("score"))
    return found.select(*keep, "score.lang_pred", "score.score")
