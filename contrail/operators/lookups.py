"""Code lookups: attach labels to legs and audit codes without a label.

Lookups are code lists (weekdays, months, quarters, airlines, airports), so
they are broadcast to the join instead of shuffling the flight table.  The
broadcast is guarded: :func:`broadcast_if_small` counts at most
``max_rows + 1`` lookup rows and only hints a broadcast under that bound;
beyond it the join stays a shuffle join (which adaptive execution may still
turn into a broadcast at run time from measured sizes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import after_last_colon, before_last_colon

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    For a stored table (a lookup) counting up to ``max_rows + 1`` rows is
    cheap.  A table computed from large inputs (per-route statistics, per-
    split line counts) is first checkpointed with ``materialize=True``, so
    the count and the join read the small stored result instead of
    computing it twice.
    """
    if materialize:
        from contrail.session import checkpoint_root

        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_sizes(lookups: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> list[bool]:
    """For each lookup, whether it has at most ``max_rows`` rows; one job for all of them."""
    tagged = [t.select(F.lit(i).alias("_t")).limit(max_rows + 1) for i, t in enumerate(lookups)]
    counts = {r["_t"]: r["count"] for r in reduce(DataFrame.unionByName, tagged).groupBy("_t").count().collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(lookups))]


def label(
    df: DataFrame, lookup: DataFrame, code_col: str, label_col: str, describe=None, small: bool | None = None
) -> DataFrame:
    """Left join ``lookup.Description`` (optionally transformed) onto ``df`` as ``label_col``.

    Rows keep their order of columns and their count; a NULL code or a code
    without a lookup row gets a NULL label.  ``small`` says whether the
    lookup is known to be within the broadcast bound; when omitted it is
    checked here.
    """
    desc = F.col("Description") if describe is None else describe(F.col("Description"))
    key = f"_code_{label_col}"
    side = lookup.select(F.col("Code").alias(key), desc.alias(label_col))
    if small is None:
        side = broadcast_if_small(side)
    elif small:
        side = F.broadcast(side)
    return df.join(side, df[code_col] == side[key], "left").drop(key)


def label_weekday(flights: DataFrame, weekday_codes: DataFrame) -> DataFrame:
    return label(flights.select("DAY_OF_WEEK"), weekday_codes, "DAY_OF_WEEK", "DOW")


def label_month(flights: DataFrame, month_codes: DataFrame) -> DataFrame:
    return label(flights.select("MONTH"), month_codes, "MONTH", "MONTH_LABEL")


def label_quarter(flights: DataFrame, quarter_codes: DataFrame) -> DataFrame:
    return label(flights.select("QUARTER"), quarter_codes, "QUARTER", "QUARTER_LABEL")


def label_all(
    df: DataFrame,
    weekday_codes: DataFrame,
    month_codes: DataFrame,
    quarter_codes: DataFrame,
    airline_codes: DataFrame,
    airport_codes: DataFrame,
) -> DataFrame:
    """Weekday, month, quarter, airline (name without its code) and both airport labels.

    The five lookups are sized in one job before the joins are planned.
    """
    wk, mo, qu, al, ap = lookup_sizes([weekday_codes, month_codes, quarter_codes, airline_codes, airport_codes])
    out = label(df, weekday_codes, "DAY_OF_WEEK", "DOW", small=wk)
    out = label(out, month_codes, "MONTH", "MONTH_LABEL", small=mo)
    out = label(out, quarter_codes, "QUARTER", "QUARTER_LABEL", small=qu)
    out = label(out, airline_codes, "AIRLINE_ID", "AIRLINE_NAME", describe=before_last_colon, small=al)
    out = label(out, airport_codes, "ORIGIN_AIRPORT_ID", "ORIGIN_NAME", small=ap)
    return label(out, airport_codes, "DEST_AIRPORT_ID", "DEST_NAME", small=ap)


def unknown_codes(
    flights: DataFrame,
    weekday_codes: DataFrame,
    month_codes: DataFrame,
    quarter_codes: DataFrame,
    airline_codes: DataFrame,
    airport_codes: DataFrame,
) -> DataFrame:
    """Codes used by legs that have no lookup row, with the number of legs carrying each.

    One scan of the flights: every row emits its (lookup, code) uses, those are
    counted with a map-side partial aggregation, and only the distinct codes
    meet the (broadcast) lookups in an anti join.  An airport that is both
    origin and destination of a row counts once for that row.
    """
    uses = F.array(
        F.struct(F.lit("weekday").alias("lookup"), F.col("DAY_OF_WEEK").alias("code")),
        F.struct(F.lit("month").alias("lookup"), F.col("MONTH").alias("code")),
        F.struct(F.lit("quarter").alias("lookup"), F.col("QUARTER").alias("code")),
        F.struct(F.lit("airline").alias("lookup"), F.col("AIRLINE_ID").alias("code")),
        F.struct(F.lit("airport").alias("lookup"), F.col("ORIGIN_AIRPORT_ID").alias("code")),
        F.struct(F.lit("airport").alias("lookup"), F.col("DEST_AIRPORT_ID").alias("code")),
    )
    counted = (
        flights.select(F.explode(F.array_distinct(uses)).alias("u"))
        .select("u.lookup", "u.code")
        .where(F.col("code").isNotNull())
        .groupBy("lookup", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    tagged = [
        t.select(F.lit(name).alias("lookup"), F.col("Code").alias("code"))
        for name, t in [
            ("weekday", weekday_codes),
            ("month", month_codes),
            ("quarter", quarter_codes),
            ("airline", airline_codes),
            ("airport", airport_codes),
        ]
    ]
    known = broadcast_if_small(reduce(DataFrame.unionByName, tagged))
    return counted.join(known, ["lookup", "code"], "left_anti").select("lookup", "code", "rows")


def carrier_code_consistency(flights: DataFrame, airline_codes: DataFrame) -> DataFrame:
    """Each (airline id, carrier code) pair of the legs against the code the airline lookup gives."""
    pairs = flights.groupBy("AIRLINE_ID", "CARRIER").agg(F.count(F.lit(1)).alias("rows"))
    codes = broadcast_if_small(
        airline_codes.select(F.col("Code").alias("_code"), after_last_colon("Description").alias("lookup_code"))
    )
    joined = pairs.join(codes, pairs["AIRLINE_ID"] == codes["_code"], "left")
    status = (
        F.when(F.col("lookup_code").isNull(), "missing")
        .when(F.col("CARRIER") == F.col("lookup_code"), "match")
        .otherwise("mismatch")
    )
    return joined.select("AIRLINE_ID", "CARRIER", "rows", "lookup_code", status.alias("status"))
