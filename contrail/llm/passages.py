"""Passages that repeat across documents: paragraph MinHash, banding, exact check.

1. A paragraph is a line of a text; short ones (headings, greetings) repeat by
   nature and are left alone.  A passage may also lie inside a longer line or
   run over several short ones, so every stretch of words counts as a sliding
   paragraph too.
2. Each paragraph gets a MinHash signature of its word shingles, cut into as
   many bands as high recall at the wanted similarity needs.  Paragraphs that
   agree in a band are tied to the first one of that band.
3. Inside the groups that these ties form, the exact Jaccard similarity
   decides.  Large groups are compared in blocks of bounded size.
4. Connected paragraphs are one passage.  Its first place stays, the others are
   marked for removal.

Near copies of 50 words or more always share 25 words in a row at the default
similarity, unless they repeat themselves: one changed word costs five shingles.
So finding every equal run of 25 words finds them all, wherever their lines
break.  Few runs are looked at: each holds a seed, a shorter run chosen by its
words alone, and only runs around seeds that several documents have can repeat.
Inside a repeated passage neighbouring runs have the same seed and the same
neighbours in every copy; such a stretch is one place, not one for each run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.blocks import pair_up_blocks
from contrail.llm.components import connected_components, local_groups
from contrail.llm.lineage import cut
from contrail.llm.words import word_count

SHINGLE = 5
SIMILARITY = 0.8
MIN_WORDS = 25
BLOCK_ROWS = 1024
#: Texts hashed at a time when looking for equal runs.
SLICE_ROWS = 256
POLYNOMIAL = np.uint64(0xD1342543DE82EF95)


def tune_bands(similarity: float, recall: float = 0.999, rows: int = 3) -> int:
    """Bands of ``rows`` values each so that a pair of that similarity agrees in one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def word_shingles(texts: list[str], shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of all texts: a 64-bit hash of the shingle that starts there, its text, and its line in that text.

    A word's hash is a polynomial of its bytes, taken for all words at once as
    a difference of running sums.  Shingles end with their text.
    """
    ends = np.cumsum([len(t.encode("utf-8", "replace")) + 1 for t in texts])
    data = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "replace"), np.uint8)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    powers = np.cumprod(np.full(len(data), POLYNOMIAL, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(data), pow(int(POLYNOMIAL), -1, 1 << 64), np.uint64))
    words = (sums[end] - sums[start]) * back[start]
    owner = np.searchsorted(ends, start, side="right")
    mixed = np.zeros(len(words), np.uint64)
    for i in range(shingle):
        inside = np.zeros(len(words), np.uint64)
        left = max(0, len(words) - i)
        same = owner[i:] == owner[:left]
        inside[:left][same] = words[i:][same]
        mixed = (mixed ^ inside) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    breaks = np.flatnonzero(data == 0x0A)
    line = np.searchsorted(breaks, start) - np.searchsorted(breaks, np.concatenate([[0], ends[:-1]]))[owner]
    return mixed, owner, line


def shingle_hashes(paragraphs: list[str], shingle: int = SHINGLE) -> list[np.ndarray]:
    """For each paragraph, 64-bit hashes of its word shingles, repeats included; a short one is one shingle."""
    mixed, owner, _ = word_shingles(paragraphs, shingle)
    whole = np.zeros(len(mixed), bool)
    last = shingle - 1
    whole[: max(0, len(mixed) - last)] = owner[last:] == owner[: max(0, len(mixed) - last)]
    whole |= np.diff(owner, prepend=-1) != 0
    return np.split(mixed[whole], np.searchsorted(owner[whole], np.arange(1, len(paragraphs))))


def run_keys(mixed: np.ndarray, at: np.ndarray, words: int, shingle: int) -> np.ndarray:
    """One 64-bit hash for each run of ``words`` words that starts at ``at``, from the shingles inside it."""
    powers = np.cumprod(np.full(len(mixed), POLYNOMIAL, np.uint64))
    back = np.cumprod(np.full(len(mixed), pow(int(POLYNOMIAL), -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers, dtype=np.uint64)])
    return ((sums[at + words - shingle + 1] - sums[at]) * back[at]).view(np.int64)


def run_fits(owner: np.ndarray, words: int) -> np.ndarray:
    """For each word, whether a run of ``words`` words from there ends inside its text."""
    fits, left = np.zeros(len(owner), bool), max(0, len(owner) - words + 1)
    fits[:left] = owner[words - 1 :] == owner[:left]
    return fits


def seed_words(words: int, shingle: int) -> int:
    """Length of the seeds of runs of ``words`` words: short ones are fewer, but repeat by chance."""
    return max(shingle, words // 3)


def seeds(texts: list[str], words: int = MIN_WORDS, shingle: int = SHINGLE) -> dict[str, np.ndarray]:
    """Short runs, of which every run of ``words`` words holds one, and equal runs the same one.

    Arrays, one value a seed: ``text`` (its index), ``word`` (in that text) and
    ``key`` (hash of its words).  It is the one with the least first shingle.
    The runs that hold a seed and no lesser one form a stretch: ``n_words``,
    its place as ``paragraph`` and ``first_word``, and ``stretch`` (hash of its
    words and the seed's place; 0 if there is no such run).
    """
    mixed, owner, line = word_shingles(texts, shingle)
    length = seed_words(words, shingle)
    n, starts = len(mixed), words - length + 1
    fits = run_fits(owner, length)
    # Starts that do not fit come last in order; a stretch of starts may reach into the next text, which only adds seeds.
    order = np.full(n + 2 * (starts - 1), np.iinfo(np.uint64).max)
    order[starts - 1 : starts - 1 + n][fits] = mixed[fits] >> np.uint64(1)
    least = np.lib.stride_tricks.sliding_window_view(order, starts).argmin(axis=1) + np.arange(n + starts - 1) - starts + 1
    at = np.unique(least[(least >= 0) & (least < n)])
    at = at[fits[at]]
    # least[i + starts - 1] is the seed of the run that starts at word i.
    runs = np.flatnonzero(run_fits(owner, words))
    seed = np.searchsorted(at, least[runs + starts - 1])
    low, n_runs = np.zeros(len(at), np.int64), np.bincount(seed, minlength=len(at))
    low[seed[::-1]] = runs[::-1]
    n_words = np.where(n_runs > 0, n_runs + words - 1, 0)
    text_start, line_start = np.searchsorted(owner, owner[at]), _line_starts(line, owner)[low]
    stretch = np.where(n_runs > 0, run_keys(mixed, low, np.maximum(n_words, shingle), shingle) ^ (at - low), 0)
    return {
        "text": owner[at], "word": at - text_start, "key": run_keys(mixed, at, length, shingle), "stretch": stretch,
        "paragraph": line[low], "first_word": low - line_start, "n_words": n_words,
    }


def _line_starts(line: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the first word of its line."""
    new_line = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return np.repeat(new_line, np.diff(new_line, append=len(line)))


def excerpts(texts: list[str], words: int = MIN_WORDS, shingle: int = SHINGLE, near: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Every run of ``words`` words, or those around the seeds ``near`` (text and word of each).

    Arrays, one value an excerpt: ``text`` (its index), ``paragraph`` (the line
    it starts in), ``first_word`` (in that line) and ``key`` (hash of its words).
    """
    mixed, owner, line = word_shingles(texts, shingle)
    wanted = run_fits(owner, words)
    if near is not None:
        text_start = np.searchsorted(owner, near[0])
        last = text_start + near[1]
        change = np.zeros(len(mixed) + 1, np.int64)
        np.add.at(change, np.maximum(text_start, last - words + seed_words(words, shingle)), 1)
        np.add.at(change, last + 1, -1)
        wanted &= np.cumsum(change)[:-1] > 0
    at = np.flatnonzero(wanted)
    return {"text": owner[at], "paragraph": line[at], "first_word": at - _line_starts(line, owner)[at], "key": run_keys(mixed, at, words, shingle)}


def band_keys(shingles: list[np.ndarray], bands: int, rows: int = 3) -> np.ndarray:
    """For each set of shingles, one 64-bit key for each band of its MinHash signature."""
    key = np.tile(np.arange(bands, dtype=np.uint64), (len(shingles), 1))
    at = np.cumsum([0, *map(len, shingles[:-1])])
    everything = np.concatenate(shingles)
    factors = np.random.default_rng(23).integers(1, 1 << 63, (rows, bands), np.uint64) | np.uint64(1)
    for row in factors:
        for band, factor in enumerate(row):
            key[:, band] ^= np.minimum.reduceat(everything * factor, at)
        key *= np.uint64(0xC2B2AE3D27D4EB4F)
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def similar_groups(shingles: list[np.ndarray], similarity: float) -> np.ndarray:
    """Groups of sets connected by a Jaccard similarity of at least ``similarity``: each one's smallest member.

    A set is only compared with sets of other groups, so a group of near copies
    takes about one comparison a member.
    """
    n = len(shingles)
    size = np.array([len(s) for s in shingles])
    at = np.concatenate([[0], np.cumsum(size)[:-1]])
    ids = np.unique(np.concatenate(shingles), return_inverse=True)[1].ravel()
    group = np.arange(n)
    held = np.zeros(ids.max(initial=0) + 1, bool)
    for i in range(n - 1):
        if (group[i + 1 :] == group[i]).all():
            continue
        held[ids[at[i] : at[i] + size[i]]] = True
        shared = np.add.reduceat(held[ids[at[i + 1] :]], at[i + 1 :] - at[i + 1], dtype=np.int64)
        held[ids[at[i] : at[i] + size[i]]] = False
        alike = i + 1 + np.flatnonzero(shared >= similarity * (size[i] + size[i + 1 :] - shared) - 1e-9)
        alike = alike[group[alike] != group[i]]
        if len(alike):
            group = local_groups(group[alike], np.full(len(alike), group[i]), n)[group]
    return group


def excerpt_places(docs: DataFrame, min_words: int, shingle: int) -> DataFrame:
    """Where runs of ``min_words`` words stand that other ``docs`` (``doc_id``, ``text``) may have too; equal ones have the same ``passage_id``."""

    def rows(part: pa.RecordBatch, ids: list[str], found: dict[str, np.ndarray], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
        owner = pa.array(found["text"])
        return pa.RecordBatch.from_arrays([*[part.column(c).take(owner) for c in ids], *[pa.array(found[c], k) for c, k in kinds.items()]], [*ids, *kinds])

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                found = seeds([t or "" for t in part.column("text").to_pylist()], min_words, shingle)
                kinds = {"word": pa.int32(), "key": pa.int64(), "stretch": pa.int64(), "paragraph": pa.int32(), "first_word": pa.int32(), "n_words": pa.int32()}
                yield rows(part, ["doc_id", "version"], found, kinds)

    def find_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                words = part.column("near")
                near = np.repeat(np.arange(part.num_rows), words.value_lengths().to_numpy()), words.flatten().to_numpy()
                found = excerpts(part.column("text").to_pylist(), min_words, shingle, near)
                yield rows(part, ["doc_id"], found, {"paragraph": pa.int32(), "first_word": pa.int32(), "key": pa.int64()})

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Rows of one id may have different texts.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    places = cut(docs.mapInArrow(find_seeds, f"doc_id {kind}, version long, word int, key long, stretch long, paragraph int, first_word int, n_words int"))
    ends = [f("doc_id").alias(name) for f, name in ((F.min, "first"), (F.max, "last"))]
    shared = cut(places.groupBy("key").agg(*ends, (F.min("stretch") == F.max("stretch")).alias("alike")).where("first != last").select("key", "alike"))
    repeated = cut(places.join(shared, "key"))
    stretches = repeated.where("alike and stretch != 0").select("doc_id", "paragraph", "first_word", F.col("n_words").cast("long").alias("n_words"), F.col("stretch").alias("passage_id"))
    # Where copies differ around a seed, the runs are looked at one by one.
    near = cut(repeated.where("not alike").groupBy("doc_id", "version").agg(F.collect_set("word").alias("near")))
    found = docs.join(near, ["doc_id", "version"]).select("doc_id", "text", "near").mapInArrow(find_excerpts, f"doc_id {kind}, paragraph int, first_word int, key long")
    return stretches.union(found.select("doc_id", "paragraph", "first_word", F.lit(min_words).cast("long").alias("n_words"), F.col("key").alias("passage_id")))


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, similarity: float = SIMILARITY, shingle: int = SHINGLE
) -> DataFrame:
    """Every place of a paragraph that also stands, alike or nearly so, in another document.

    Columns: ``doc_id``, ``paragraph`` (line number from 0), ``first_word`` (in
    that line, from 0), ``n_words``, ``passage_id`` (one number for all places
    of a passage), ``first_doc_id`` and ``removed`` (false for the first place
    by id and line).  Whole lines and equal stretches of ``min_words`` words or
    more are reported alike, so places overlap; a stretch may go over the end of
    its line.

    Null and empty texts and documents without an id have no passages.  A
    paragraph repeated only inside one document is not reported; repeated rows
    of one id are one document.  An empty table gives an empty result.
    """
    bands = tune_bands(similarity)
    every_line = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    every_line = every_line.where(F.length("line") >= 2 * min_words - 1).withColumn("key", F.xxhash64("line"))
    lines = every_line.withColumn("n_words", word_count(F.col("line"))).where(F.col("n_words") >= min_words)

    @F.pandas_udf("array<long>")
    def sketch(paragraphs: pd.Series) -> pd.Series:
        return pd.Series(list(band_keys(shingle_hashes(paragraphs.tolist(), shingle), bands)) if len(paragraphs) else [], dtype=object)

    places = cut(lines.select("doc_id", "paragraph", "n_words", "key", sketch("line").alias("bands")))
    banded = places.select("key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("key").alias("head"), F.max("key").alias("last")).where("head != last").drop("last")
    ties = banded.join(heads, "band").where("key != head").select(F.col("key").alias("a"), F.col("head").alias("b"))
    candidates = connected_components(ties)

    # One copy of each candidate's text is enough: the one at its first place.  The places are stored before they meet the
    # texts, so that Spark knows their size: while they are few, it sends them to the texts and not the texts through a shuffle.
    spot = F.xxhash64("doc_id", "paragraph")
    wanted = places.select("key", spot.alias("spot")).join(candidates, places["key"] == candidates["node"]).groupBy("key", "component").agg(F.min("spot").alias("spot"))

    @F.pandas_udf("array<long>")
    def shingles(paragraphs: pd.Series) -> pd.Series:
        return pd.Series([np.unique(s).view(np.int64) for s in shingle_hashes(paragraphs.tolist(), shingle)], dtype=object)

    compared = cut(pair_up_blocks(cut(wanted), "component", F.col("key"), BLOCK_ROWS).select("key", "spot", "task"))
    tasks = every_line.select("key", spot.alias("spot"), "line").join(compared, ["key", "spot"]).select("task", "key", shingles("line").alias("shingles"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows["key"].to_numpy()
        group = similar_groups([s.view(np.uint64) for s in rows["shingles"]], similarity)
        moved = group != np.arange(len(key))
        return pd.DataFrame({"a": key[moved], "b": key[group[moved]]})

    groups = connected_components(tasks.groupBy("task").applyInPandas(verify, "a long, b long"))
    whole_lines = places.drop("bands").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "paragraph", F.lit(0).alias("first_word"), F.col("n_words").cast("long").alias("n_words"), F.coalesce("component", "key").alias("passage_id")
    )
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    found = cut(whole_lines.union(excerpt_places(named, min_words, shingle)))
    place = F.struct("doc_id", "paragraph", "first_word")
    # Stored first, so that the join below reads two plain tables: Spark then splits a passage that holds a large part of all rows.
    repeated = cut(found.groupBy("passage_id").agg(F.min(place).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id != last"))
    return found.join(repeated, "passage_id").select(
        "doc_id", "paragraph", "first_word", "n_words", "passage_id", F.col("first.doc_id").alias("first_doc_id"), (place != F.col("first")).alias("removed")
    )
