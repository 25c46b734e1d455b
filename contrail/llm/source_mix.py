"""Mix the documents of several sources to target weights.

A source's documents are shuffled by hash and laid end to end; a document then
covers a range of words in its source's stream.  The mix reads each stream from
its start up to the source's target, and starts over when the stream ends.

The order in which sources take turns is a low-discrepancy schedule: the van
der Corput points of 2^``slot_bits`` time steps fall into the cumulative
weights, so any stretch of the mix holds every source near its share.  The
slots of a source are ranked in time and cut its target into equal blocks of
words; joining documents and slots on (source, rank) gives each document its
places in the mix.

Positions come from two-level prefix sums (hash buckets inside a source, then
documents inside a bucket), so a source with a third of all rows is still
worked on by many tasks.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.lineage import cut

WEIGHT_CYCLE = (1, 2, 3)
MAX_REPEATS = 3
SLOT_BITS = 17
#: Rows that share a prefix sum: a source of a third of all rows has many such buckets at any size.
BUCKET_ROWS = 16_384
MIN_BUCKETS = 512
#: The schedule has 2^SLOT_BITS rows and at most one more a source; up to so many sources it is broadcast.
MAX_BROADCAST_SOURCES = 100_000


def _by_name() -> list[Column]:
    """Sources by code point, null last: ``_source`` is "" for null, else "=" and the name."""
    return [F.col("_source") == "", F.col("_source")]


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_repeats: int = MAX_REPEATS, slot_bits: int = SLOT_BITS
) -> DataFrame:
    """``sizes`` (``_source``, ``source_size``; one row a source) with ``target`` and its points.

    Sources weigh ``weights`` in turn and share the words of all sources.  A
    target stops at ``max_repeats`` times its source's size, and the excess
    goes to the others by weight.  Taken in the order in which they fill up,
    the first sources are full and the rest stand at one common level per unit
    of weight, the highest that any number of full sources gives.

    ``first_point`` and ``n_slots`` say which van der Corput points j / 2^bits
    lie in the source's part of the summed targets.  A source too small for
    any point shares the one below its part, so that every source takes part.
    """
    points = 1 << slot_bits
    everything = Window.partitionBy()
    fill_order = Window.orderBy("_fill", *_by_name()).rowsBetween(Window.unboundedPreceding, -1)
    name_order = Window.orderBy(*_by_name())
    turn = ((F.row_number().over(name_order) - 1) % len(weights) + 1).cast("int")
    total = lambda c: F.sum(c).over(everything)
    full = lambda c: F.coalesce(F.sum(c).over(fill_order), F.lit(0))
    cap = F.col("source_size") * max_repeats
    high = F.sum("target").over(name_order.rowsBetween(Window.unboundedPreceding, 0)) / F.nullif(total("target"), F.lit(0.0))
    bound = lambda share: F.ceil(F.round(share * points, 6)).cast("long")
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("_fill", cap / F.col("_weight"))
        .withColumn("_level", (total("source_size") - full("source_size") * max_repeats) / (total("_weight") - full("_weight")))
        .withColumn("target", F.least(cap.cast("double"), F.col("_weight") * F.max("_level").over(everything)))
        .withColumns({"_high": high, "_low": high - F.col("target") / F.nullif(total("target"), F.lit(0.0))})
        .withColumn("first_point", F.least(bound(F.col("_low")), F.lit(points - 1)))
        .withColumn("n_slots", F.greatest(bound(F.col("_high")) - F.col("first_point"), F.lit(1)))
        .select("_source", "source_size", "target", "first_point", "n_slots")
    )


def slot_schedule(targets: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """(``_source``, ``_rank``, ``slot``): the time steps at which each source takes its turns.

    Point j / 2^bits belongs to the time step with the bits of j reversed.
    """
    point = F.explode(F.sequence("first_point", F.col("first_point") + F.col("n_slots") - 1)).alias("_point")
    step = F.conv(F.reverse(F.lpad(F.bin("_point"), slot_bits, "0")), 2, 10).cast("long")
    rank = F.row_number().over(Window.partitionBy("_source").orderBy("slot")).cast("long") - 1
    return targets.where("target > 0").select("_source", point).select("_source", step.alias("slot")).withColumn("_rank", rank)


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    order_by: tuple[str, ...] = ("doc_id",),
    whole: bool = False,
    seed: int = 17,
    weights: tuple[int, ...] = WEIGHT_CYCLE,
    max_repeats: int = MAX_REPEATS,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """The places of every document in the mix: ``docs`` with a struct column ``mix``.

    One row for each slot that takes words of a document, and one with a null
    ``slot`` for a document that the mix doesn't take.  Fields of ``mix``:
    ``row`` (tells input rows apart), ``size``, ``source_size``, ``target``,
    ``slot`` (time step), ``repeat`` (0 for the first reading of the source),
    ``from_word`` and ``n_words`` (the part taken).

    ``size`` is the number of words; null counts as 0.  Documents are cut where
    a slot ends, so that sources meet their targets to the word.  With
    ``whole``, a document goes undivided to the slot that takes its middle
    word, and sources meet their targets to within half a document.

    The shuffle order is a hash of the columns ``order_by`` and the size, so
    reruns agree.  Repeated rows are documents of their own; documents without
    words are never taken; null sources are one source; an empty table gives
    an empty mix.
    """
    n_buckets = max(MIN_BUCKETS, -(-docs.count() // BUCKET_ROWS))
    # The caller's columns travel in a struct of their own, whatever their names.
    rows = (
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
            _source_key(F.col(f"`{source}`")).alias("_source"),
            F.coalesce(size, F.lit(0)).cast("long").alias("_size"),
        )
        .withColumn("_order", F.xxhash64(F.lit(seed), *[F.col("_doc")[c] for c in order_by], F.col("_size")))
        .withColumn("_bucket", F.pmod(F.shiftright("_order", 32), F.lit(n_buckets)))
    )
    buckets = cut(rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_bucket_size")))
    slots = F.broadcast if buckets.select("_source").distinct().count() <= MAX_BROADCAST_SOURCES else lambda schedule: schedule
    targets = source_targets(buckets.groupBy("_source").agg(F.sum("_bucket_size").alias("source_size")), weights, max_repeats, slot_bits)
    earlier = lambda c, keys, order: F.coalesce(F.sum(c).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = buckets.select("_source", "_bucket", earlier("_bucket_size", ["_source"], "_bucket").alias("_bucket_start")).join(targets, "_source")
    placed = rows.withColumns({
        "_row": F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_order")),
        "_before": earlier("_size", ["_source", "_bucket"], "_order"),
    }).join(starts, ["_source", "_bucket"])

    # Word x of a stream is taken in slot floor(((x + 1) * n_slots - 1) / end),
    # so that slot r begins at word floor(r * end / n_slots).
    end = F.round("target").cast("long")
    at = lambda word: F.expr(f"(cast({word} + 1 as decimal(20, 0)) * n_slots - 1) div _end")
    first_word = "_begin + _size div 2" if whole else "_begin"
    last_word = "_begin + _size div 2" if whole else "least(_begin + _size, _end) - 1"
    ranks = F.when((F.col("_size") > 0) & (F.expr(first_word) < F.col("_end")), F.sequence(at(f"({first_word})"), at(f"({last_word})")))
    slot_begin = lambda rank: F.expr(f"cast(cast({rank} as decimal(20, 0)) * _end div n_slots as bigint)")
    cut_from = F.lit(0) if whole else F.greatest(slot_begin("_rank") - F.col("_begin"), F.lit(0))
    cut_to = F.col("_size") if whole else F.least(slot_begin("(_rank + 1)") - F.col("_begin"), F.col("_size"))
    repeats = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    takes = (
        placed.withColumns({"_end": end, "_start": F.col("_bucket_start") + F.col("_before")})
        .withColumn("_repeat", F.explode(repeats))
        .withColumn("_begin", F.col("_start") + F.col("_repeat") * F.col("source_size"))
        .withColumn("_ranks", ranks)
        .where(F.col("_ranks").isNotNull() | (F.col("_repeat") == 0))
        # A row that isn't taken keeps a rank of its own below zero: it meets no slot and piles up nowhere.
        .withColumn("_rank", F.explode(F.coalesce("_ranks", F.array(-F.col("_row").cast("long")))))
    )
    taken = F.col("_rank") >= 0
    return takes.join(slots(slot_schedule(targets, slot_bits)), ["_source", "_rank"], "left").select(
        *[F.col("_doc")[c].alias(c) for c in docs.columns if c != "mix"],
        F.struct(
            F.concat_ws("/", "_bucket", "_row", "_source").alias("row"),
            F.col("_size").alias("size"),
            F.col("source_size"),
            F.col("target"),
            F.col("slot"),
            F.when(taken, F.col("_repeat")).alias("repeat"),
            F.when(taken, cut_from).alias("from_word"),
            F.when(taken, cut_to - cut_from).otherwise(0).cast("long").alias("n_words"),
        ).alias("mix"),
    )


def words_taken(mixed: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document of a mix: ``keep``, sizes, target, ``taken`` words and the first slot."""
    m = F.col("mix")
    same = [m[c].alias(c) for c in ("row", "size", "source_size", "target")]
    return (
        mixed.groupBy(*keep, *same)
        .agg(F.sum(m["n_words"]).alias("taken"), F.min(m["slot"]).alias("first_slot"))
        .drop("row")
    )
