"""Remove long byte strings that earlier documents have, by a logarithmic family of suffix arrays.

Documents come in batches, ranges of ascending id.  A batch's suffix array lists
the suffixes that start in it, cut to the length that counts as long and sorted,
so a batch is compared with all earlier ones by scanning sorted arrays side by
side.  Arrays of equal size are merged, so there are few of them and each entry
is merged a logarithmic number of times.  Since only equality matters, suffixes
are kept and sorted by fingerprint (64 bits) instead of alphabetically.  The
arrays are split by fingerprint over many tasks.

Most text is unique and need not be listed suffix by suffix.  Each long string
has an anchor: of the half as long strings inside it, the one with the least
fingerprint.  Neighbouring strings mostly have the same anchor and form a
stretch.  So there are two rounds:

1. Batches list their anchors, each with the stretch around it.  A stretch that
   an earlier batch has is removed.  An anchor that no other text surrounds
   differently needs no closer look either.
2. For the rest, mostly the edges of repeated passages, all suffixes are listed.

Both rounds are exact: the first document that has a string always lists it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.lineage import cut

MIN_BYTES = 50
#: Text in a batch, and text whose fingerprints share one task of the index.
BATCH_BYTES, PART_BYTES = 4 << 20, 32 << 20
#: Positions fingerprinted at a time; their number fits into the low bits that a fingerprint gives up.
POSITION_BITS = 18
BLOCK = 1 << POSITION_BITS
MULTIPLIER = 0xD1342543DE82EF95
#: What a round says about a listed entry.
NEW, KNOWN, UNSURE = 0, 1, 2


class SuffixLevels:
    """Sorted arrays of fingerprints whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """For each entry of a sorted batch without repeats, whether an earlier batch has it; then keeps the new ones."""
        known = np.zeros(len(batch), bool)
        for level in self.levels:
            at = np.searchsorted(level, batch)
            known |= level[np.minimum(at, len(level) - 1)] == batch
        fresh = batch[~known]
        while self.levels and len(fresh) and len(self.levels[-1]) <= len(fresh):
            # Both parts are sorted, which this kind of sort makes use of.
            fresh = np.sort(np.concatenate([self.levels.pop(), fresh]), kind="stable")
        if len(fresh):
            self.levels.append(fresh)
        return known


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base & (1 << 64) - 1, np.uint64))


def _mix(key: np.ndarray) -> np.ndarray:
    key = (key ^ key >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ key >> np.uint64(29)


class Batch:
    """The texts of a batch, one after the other, and the stretches of long strings with the same anchor.

    One value a stretch: ``low`` and ``high`` (first and last start of its
    strings), ``anchor`` and ``around`` (fingerprints of the anchor and of all
    the stretch's text), and ``owner`` (the text that it lies in).
    """

    def __init__(self, texts: list[bytes], min_bytes: int = MIN_BYTES) -> None:
        self.min_bytes = min_bytes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        powers, back = _powers(MULTIPLIER, BLOCK + min_bytes), _powers(pow(MULTIPLIER, -1, 1 << 64), BLOCK + min_bytes)
        parts = [self._stretches(start, powers, back) for start in range(0, max(0, len(self.data) - min_bytes + 1), BLOCK)]
        self.low, self.high, self.anchor, self.around = (
            np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, kind) for i, kind in enumerate([np.int64, np.int64, np.uint64, np.uint64])
        )
        self.owner = np.searchsorted(self.ends, self.low, side="right")

    def _stretches(self, start: int, powers: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, ...]:
        data = self.data[start : start + BLOCK + self.min_bytes - 1]
        half = self.min_bytes // 2
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers[: len(data)], dtype=np.uint64)])
        halves = _mix((sums[half:] - sums[:-half]) * back[: len(data) - half + 1])
        # The least value of every run of neighbours, from those of shorter runs; its low bits are its place in the run's block.
        place = np.arange(len(halves), dtype=np.uint64)
        least = halves >> np.uint64(POSITION_BITS + 1) << np.uint64(POSITION_BITS + 1) | place
        wanted, width = self.min_bytes - half + 1, 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & np.uint64((1 << POSITION_BITS + 1) - 1)).astype(np.int64)
        # Strings that would run over the end of a text are no strings.
        for end in self.ends[np.searchsorted(self.ends, start) : np.searchsorted(self.ends, start + len(data))] - start:
            at[max(0, end - self.min_bytes + 1) : end] = -1
        low = np.flatnonzero(np.diff(at, prepend=-2))
        high = np.append(low[1:], len(at)) - 1
        low, high = low[at[low] >= 0], high[at[low] >= 0]
        around = _mix((sums[high + self.min_bytes] - sums[low]) * back[low] ^ (at[low] - low).astype(np.uint64))
        return low + start, high + start, halves[at[low]], around

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct anchors in order, the stretch around each (0 where the batch has several), and each stretch's anchor."""
        anchors, which = np.unique(self.anchor, return_inverse=True)
        if not len(anchors):
            return anchors, anchors, which
        order = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[order], np.arange(len(anchors)))
        around = self.around[order]
        least, most = np.minimum.reduceat(around, starts), np.maximum.reduceat(around, starts)
        return anchors, np.where(least == most, least, 0), which

    def strings(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All long strings of some stretches: the distinct fingerprints in order, each string's, and its start."""
        count = self.high[stretches] - self.low[stretches] + 1
        first = np.cumsum(count) - count
        starts = np.repeat(self.low[stretches] - first, count) + np.arange(count.sum())
        powers, keys = _powers(MULTIPLIER, self.min_bytes), np.zeros(len(starts), np.uint64)
        for i in range(self.min_bytes):
            keys += self.data[starts + i] * powers[i]
        keys, which = np.unique(_mix(keys), return_inverse=True)
        return keys, which, starts


def _earlier(which: np.ndarray, n: int, doc: np.ndarray) -> np.ndarray:
    """For entries of ``n`` kinds that stand in ``doc``: whether a smaller document has one of the same kind."""
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, which, doc)
    return least[which] < doc


def _listed(batch: int, entries: np.ndarray, parts: int, *more: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Entries and what belongs to them, by part of the index."""
    part = (entries % np.uint64(parts)).astype(np.int64)
    for p in np.unique(part).tolist():
        yield batch, p, b"".join(column[part == p].tobytes() for column in (entries, *more))


def _placed(entries: np.ndarray, parts: int, answers: dict[int, bytes]) -> np.ndarray:
    """The index's answers in the order of the entries."""
    part = (entries % np.uint64(parts)).astype(np.int64)
    found = np.zeros(len(entries), np.uint8)
    for p, answer in answers.items():
        found[part == p] = np.frombuffer(answer, np.uint8)
    return found


def _answers(table: pa.Table, round_: int) -> dict[int, bytes]:
    return {p: a for p, r, a in zip(*(table.column(c).to_pylist() for c in ("part", "round", "answer"))) if r == round_}


def drop_repeated_bytes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES, batch_bytes: int = BATCH_BYTES, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Every document without the bytes that lie in a string of ``min_bytes`` bytes of a document with a smaller id.

    Columns: ``doc_id``, ``n_bytes``, ``removed`` (start and end of each run of
    removed bytes, counted in the original) and ``kept`` (the other bytes, which
    may cut a character in two).  Texts are compared as they came in, in UTF-8.

    A null text is empty.  Rows of one id are one document to each other, and
    nothing is removed from the smallest.  Rows without an id are returned
    whole, and others are not compared with them.  An empty table gives an
    empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    named = rows.where("doc_id is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, parts = max(1, -(-total // batch_bytes)), max(1, -(-total // part_bytes))
    # One id for each batch reaches the driver and the tasks.
    bounds = np.array(sorted(set(named.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.2 / batches)))) if batches > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def batch_of(ids):
        return ids.__class__(np.searchsorted(bounds, ids.to_numpy(), side="left").astype(np.int32))

    dealt = named.withColumn("batch", batch_of("doc_id"))
    entries = pa.schema([("batch", pa.int32()), ("part", pa.int32()), ("entries", pa.binary())])
    answer = pa.schema([("batch", pa.int32()), ("part", pa.int32()), ("round", pa.int32()), ("answer", pa.binary())])
    listed_type, answer_type = "batch int, part int, entries binary", "batch int, part int, round int, answer binary"

    def table(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
        return pa.Table.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*found), schema)], schema=schema) if (found := list(rows)) else schema.empty_table()

    def list_anchors(key: tuple, texts: pa.Table) -> pa.Table:
        anchors, around, _ = Batch(texts.column("text").to_pylist(), min_bytes).anchors()
        return table(_listed(key[0].as_py(), anchors, parts, around), entries)

    def compare_anchors(key: tuple, listed: pa.Table) -> pa.Table:
        listed = listed.sort_by("batch")
        batches = [np.frombuffer(e, np.uint64).reshape(2, -1) for e in listed.column("entries").to_pylist()]
        anchors, around = np.concatenate(batches, axis=1)
        order = np.argsort(anchors, kind="stable")
        starts = np.flatnonzero(np.diff(anchors[order], prepend=~anchors[order[:1]]))
        several = np.minimum.reduceat(around[order], starts) != np.maximum.reduceat(around[order], starts)
        unsure = np.zeros(len(anchors), bool)
        unsure[order] = np.repeat(several, np.diff(starts, append=len(anchors)))
        levels, known = SuffixLevels(), []
        for _, stretches in batches:
            # Where a batch has several stretches around an anchor, it lists none of them.
            distinct, which = np.unique(stretches, return_inverse=True)
            known.append(levels.add(distinct)[which] & (stretches != 0))
        said = np.where(np.concatenate(known), KNOWN, np.where(unsure | (around == 0), UNSURE, NEW)).astype(np.uint8)
        cuts = np.cumsum([b.shape[1] for b in batches])[:-1]
        return table(((b, key[0].as_py(), 1, s.tobytes()) for b, s in zip(listed.column("batch").to_pylist(), np.split(said, cuts))), answer)

    def list_strings(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        batch = Batch(texts.column("text").to_pylist(), min_bytes)
        anchors, _, which = batch.anchors()
        unsure = np.flatnonzero(_placed(anchors, parts, _answers(answers, 1))[which] == UNSURE)
        return table(_listed(key[0].as_py(), batch.strings(unsure)[0], parts), entries)

    def compare_strings(key: tuple, listed: pa.Table) -> pa.Table:
        listed, levels = listed.sort_by("batch"), SuffixLevels()
        found = zip(*(listed.column(c).to_pylist() for c in ("batch", "entries")))
        return table(((b, key[0].as_py(), 2, levels.add(np.frombuffer(e, np.uint64)).astype(np.uint8).tobytes()) for b, e in found), answer)

    def remove(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        batch = Batch(texts.column("text").to_pylist(), min_bytes)
        ids = texts.column("doc_id").to_numpy()
        anchors, _, which = batch.anchors()
        said = _placed(anchors, parts, _answers(answers, 1))[which]
        gone = (said == KNOWN) | (said == NEW) & _earlier(which, len(anchors), ids[batch.owner])
        unsure = np.flatnonzero(said == UNSURE)
        strings, which, starts = batch.strings(unsure)
        doc = ids[np.repeat(batch.owner[unsure], batch.high[unsure] - batch.low[unsure] + 1)]
        starts = starts[(_placed(strings, parts, _answers(answers, 2))[which] == KNOWN) | _earlier(which, len(strings), doc)]
        change = np.zeros(len(batch.data) + 1, np.int32)
        np.add.at(change, np.concatenate([batch.low[gone], starts]), 1)
        np.add.at(change, np.concatenate([batch.high[gone], starts]) + min_bytes, -1)
        covered = np.cumsum(change[:-1]) > 0
        spans, kept, begin = [], [], 0
        for end in batch.ends.tolist():
            own = covered[begin:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(batch.data[begin:end][~own].tobytes())
            begin = end
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(np.diff(batch.ends, prepend=0)), "removed": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})

    by_batch = dealt.groupBy("batch")
    first = cut(by_batch.applyInArrow(list_anchors, listed_type).groupBy("part").applyInArrow(compare_anchors, answer_type))
    strings = by_batch.cogroup(first.groupBy("batch")).applyInArrow(list_strings, listed_type)
    second = cut(strings.groupBy("part").applyInArrow(compare_strings, answer_type))
    done = by_batch.cogroup(first.union(second).groupBy("batch")).applyInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    unnamed = rows.where("doc_id is null").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.array().cast("array<struct<start: long, end: long>>").alias("removed"), F.col("text").alias("kept"))
    return done.union(unnamed)
