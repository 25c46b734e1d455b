"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure of a text is a Spark expression, and every rule compares one
measure with a bound, so the whole filter is a projection over the scan: no
shuffle, no user function, and a long or often repeated document costs only
its own row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import word_array

SYMBOLS = "#*$%&|<>"
#: Marks that prose uses sparingly.
MARKS = "!?=+/\\@^_~[]{}0123456789"

#: Frequent function words of languages in Latin script: English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish and Polish.
STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für in ist mit nicht sich und von zu
    avec dans de des du elle en est et il la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    alla anche che come con da dei della di gli il non nel per più sono una
    ao as com como da das do dos em mais não na no os ou para por são uma
    aan dat de een het met niet om op te van voor wordt zijn
    att av den det efter en ett för han inte med och om på som till är
    ale bez być dla jako jest nie od oraz po przez się tak że
""".split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; ``why`` names the failure.

    A rule for ``latin`` script passes any text that is mostly in another one.
    """

    measure: str
    low: float
    high: float
    why: str
    latin: bool = False


#: Bytes a character (UTF-8) up to which a text counts as Latin script; accents are few, other letters take two or more.
LATIN_BYTES = 1.4

RULES = (
    Rule("mean_word_chars", 2.0, 16.0, "words of unusual length", latin=True),
    Rule("symbol_share", 0.0, 0.10, "too many symbols for its words"),
    Rule("mark_share", 0.0, 1.00, "too many digits and exclamation or other marks"),
    Rule("stop_word_share", 0.06, 1.0, "too few function words", latin=True),
    Rule("dup_line_share", 0.0, 0.60, "mostly repeated lines"),
)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Two struct columns: ``row`` (the columns of ``docs``) and ``found`` (counts and ratios of its text).

    Repeated three-word windows are found by sorting pairs of a window's 64-bit
    hash and its position.  Equal windows are neighbours then, and a false match
    has a chance below one in ten million for a text of a million words.
    """
    t = F.coalesce(F.col("row")[text], F.lit(""))
    words, lines, n = F.col("_words"), F.col("_lines"), F.size("_words")
    blank = lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) == 0
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    neighbour = lambda k: F.get(F.col("_windows"), k)["hash"]
    hit = lambda x, k: (neighbour(k - 1) == x["hash"]) | (neighbour(k + 1) == x["hash"])
    new_words = lambda s, k: F.least(F.lit(3), F.coalesce(F.get(F.col("_starts"), k + 1) - s, F.lit(3)))
    count_marks = lambda marks: (F.length(t) - F.length(F.translate(t, marks, ""))).cast("long")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
        .withColumns({"_words": word_array(t), "_lines": F.filter(F.split(t, "\n"), lambda x: ~blank(x))})
        .withColumn("_windows", F.sort_array(F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0))), window)))
        .withColumn("_starts", F.sort_array(F.transform(F.filter("_windows", hit), lambda x: x["at"])))
        .withColumns({
            "_n": n.cast("long"),
            "_chars": F.length(F.array_join(words, "")).cast("long"),
            "_symbols": count_marks(SYMBOLS),
            "_marks": count_marks(MARKS),
            "_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_repeat": F.aggregate(F.transform("_starts", new_words), F.lit(0).cast("long"), lambda a, x: a + x),
            "_stops": F.size(F.filter(words, lambda w: w.isin(sorted(set(STOP_WORDS))))),
        })
        .select("row", F.struct(
            F.col("_n").alias("n_words"),
            F.col("_chars").alias("word_chars"),
            F.col("_symbols").alias("n_symbols"),
            F.col("_dup_lines").alias("n_dup_lines"),
            F.col("_repeat").alias("n_repeat_words"),
            share(F.col("_chars"), F.col("_n")).alias("mean_word_chars"),
            share(F.col("_symbols"), F.col("_n")).alias("symbol_share"),
            share(F.col("_marks"), F.col("_n")).alias("mark_share"),
            share(F.col("_stops"), F.col("_n")).alias("stop_word_share"),
            share(F.col("_dup_lines"), F.size(lines)).alias("dup_line_share"),
            (F.octet_length(t) <= LATIN_BYTES * F.length(t)).alias("latin"),
        ).alias("found"))
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeat_percent: int = 50, text: str = "text") -> DataFrame:
    """Counts, the base check and the verdict of the rule table for every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed`` (fewer than ``min_words`` words,
    or more than ``max_repeat_percent`` % of them in repeated three-word
    windows), ``failed_rules`` (the reasons of the failing rules, in table
    order) and ``kept``.  Columns of the same names in ``docs`` are replaced.

    A null or empty text has zero words, so it fails the base check; repeated
    rows are each judged alike; an empty table gives an empty result.
    """
    m = F.col("found")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    applies = lambda r: m["latin"] if r.latin else F.lit(True)
    failed = [F.when(applies(r) & ~m[r.measure].between(r.low, r.high), F.lit(r.why)) for r in rules]
    out = counts + ["base_failed", "failed_rules", "kept"]
    return (
        measure_text(docs, text)
        .withColumns({"_base": base, "_failed": F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")})
        .select(
            *[F.col("row")[c].alias(c) for c in docs.columns if c not in out],
            *[m[c].alias(c) for c in counts],
            F.col("_base").alias("base_failed"),
            F.col("_failed").alias("failed_rules"),
            (~F.col("_base") & (F.size("_failed") == 0)).alias("kept"),
        )
    )
