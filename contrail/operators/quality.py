"""Delivery audits and clean-up: repeats, corrections, missing values, bad codes and clocks.

Monthly deliveries repeat rows, resend corrected legs with a later
``loaded_at``, leave values out and carry unvalidated codes.  These
transforms find and fix that with aggregations keyed by file, column or
natural leg key; none gathers a group in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.text import clean_tail, flight_date
from contrail.schemas import CLOCK_COLUMNS, LEG_KEY


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """Distinct rows: rows equal in every column (NULLs equal) collapse to one.

    Copies agree in their leg key, so rows first move by it and a task holds the
    distinct rows of one partition, not those of a whole file.
    """
    return flights.repartition(*LEG_KEY).distinct()


def latest_per_key(flights: DataFrame, key: list[str] = LEG_KEY, order: str = "loaded_at") -> DataFrame:
    """For each natural key the row with the greatest ``loaded_at``.

    Rows of a key are ranked by ``loaded_at`` (latest first) and then by
    every other column, so exact repeats collapse and even two different
    rows loaded at the same instant resolve the same way every time: merging
    deliveries in any order, or merging one again, yields the same table.
    NULL key parts group together.  Spark plans the ``row_number() = 1``
    filter with a map-side group limit, so every task sends at most one row
    per key into the shuffle, however many copies a hot key has.
    """
    others = [c for c in flights.columns if c not in key and c != order]
    w = Window.partitionBy(*key).orderBy(F.col(order).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others])
    return flights.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def duplicate_key_report(flights: DataFrame, key: list[str] = LEG_KEY) -> DataFrame:
    """Per delivered file: rows, exact repeats, revisions of earlier deliveries, distinct keys.

    An exact repeat is a row identical to another (all columns) that is not
    the first of its copies.  A revision is a row whose key was delivered
    earlier (smaller ``loaded_at``) with different flight content.  Copies
    are first counted per distinct row; a window over the versions of each
    key then compares a version with everything loaded before it.  All of this
    needs the rows of a key together, so they move once.
    """
    content_cols = [c for c in flights.columns if c not in ("src_file", "loaded_at")]
    versions = flights.repartition(*key).groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("_copies"))
    content = F.struct(*[F.col(c) for c in content_cols])
    versions = versions.withColumns({"_content": content, "_t": F.unix_micros("loaded_at")})
    earlier = (
        Window.partitionBy(*[F.col(k) for k in key])
        .orderBy("_t")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lo, hi = F.min("_content").over(earlier), F.max("_content").over(earlier)
    revised = lo.isNotNull() & ~(lo.eqNullSafe(F.col("_content")) & hi.eqNullSafe(F.col("_content")))
    flagged = versions.withColumn("_revision", revised)
    per_key = flagged.groupBy("src_file", *[k for k in key if k != "src_file"]).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("exact_repeats"),
        F.sum(F.when(F.col("_revision"), F.col("_copies")).otherwise(0)).alias("revisions"),
    )
    return per_key.groupBy("src_file").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "exact_repeats", "revisions")], F.count(F.lit(1)).alias("keys")
    )


def normalize_tail_numbers(flights: DataFrame) -> DataFrame:
    """Each raw registration, its clean form (trimmed, upper case, empty as NULL) and its row count."""
    return (
        flights.where(F.col("TAIL_NUM").isNotNull())
        .groupBy("TAIL_NUM")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("TAIL_NUM", clean_tail("TAIL_NUM").alias("TAIL_NUM_CLEAN"), "rows")
    )


def tail_airline_conflicts(flights: DataFrame) -> DataFrame:
    """Clean registrations flown under two or more airline ids."""
    return (
        flights.withColumn("_tail", clean_tail("TAIL_NUM"))
        .where(F.col("_tail").isNotNull())
        .groupBy(F.col("_tail").alias("TAIL_NUM"))
        .agg(F.countDistinct("AIRLINE_ID").alias("airlines"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("airlines") >= 2)
    )


def calendar_code_check(flights: DataFrame) -> DataFrame:
    """Per file and check, rows whose month, quarter or weekday code disagrees with the date or is missing."""
    d = flight_date("FL_DATE")
    month_bad = F.col("MONTH").isNull() | (F.col("MONTH") != F.month(d))
    quarter_bad = F.col("QUARTER").isNull() | (F.col("QUARTER") != F.quarter(d))
    weekday_bad = ~F.col("DAY_OF_WEEK").eqNullSafe(F.weekday(d) + 1)
    checks = F.when(d.isNull(), F.array(F.lit("date_unreadable"))).otherwise(
        F.filter(
            F.array(
                F.when(month_bad, F.lit("month")),
                F.when(quarter_bad, F.lit("quarter")),
                F.when(weekday_bad, F.lit("weekday")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return (
        flights.select("src_file", F.explode(checks).alias("check"))
        .groupBy("src_file", "check")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def invalid_clock_report(flights: DataFrame, columns: list[str] = CLOCK_COLUMNS) -> DataFrame:
    """Per HHMM column: NULLs, midnight written 2400, values that are not clock times, min and max."""

    def stats(c: str) -> list[Column]:
        t = F.col(c)
        bad = t.isNotNull() & ((t < 0) | (t > 2400) | (t % 100 >= 60))
        return [
            F.count(F.when(t.isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(t == 2400, 1)).alias(f"{c}__midnight"),
            F.count(F.when(bad, 1)).alias(f"{c}__invalid"),
            F.min(t).alias(f"{c}__min"),
            F.max(t).alias(f"{c}__max"),
        ]

    wide = flights.agg(*[s for c in columns for s in stats(c)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__midnight").alias("midnight_2400"),
                    F.col(f"{c}__invalid").alias("invalid"),
                    F.col(f"{c}__min").cast("int").alias("min"),
                    F.col(f"{c}__max").cast("int").alias("max"),
                )
                for c in columns
            ]
        )
    ).alias("r")
    return wide.select(rows).select("r.*")


def null_profile_by_file(flights: DataFrame, group: str = "src_file") -> DataFrame:
    """Per file and column, the file's rows and how many of them leave the column NULL."""
    columns = [c for c in flights.columns if c != group]
    wide = flights.groupBy(group).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls") for c in columns],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls")) for c in columns])
    ).alias("r")
    return wide.select(group, "_rows", rows).select(
        group, F.col("r.column").alias("column"), F.col("_rows").alias("rows"), F.col("r.nulls").alias("nulls")
    )


def late_delivery_report(flights: DataFrame) -> DataFrame:
    """Per file: rows, rows whose flight month precedes the file's month, first and last load time."""
    file_month = F.regexp_extract("src_file", r"^\d{4}-(\d{2})-", 1)
    file_month = F.when(file_month != "", file_month.cast("int"))
    flight_month = F.month(flight_date("FL_DATE"))
    return flights.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(flight_month < file_month, 1)).alias("late_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def delivery_completeness(flights: DataFrame, key: list[str] = LEG_KEY) -> DataFrame:
    """Per flight month: legs, those that only files of later months hold, and how long after the month's end they came.

    Days are counted from midnight UTC on the first of the next month to the
    first time that a late leg was loaded.
    """
    month = F.trunc(flight_date("FL_DATE"), "month")
    legs = (
        flights.groupBy(*key).agg(F.min(F.substring("src_file", 1, 7)).alias("file_month"), F.min("loaded_at").alias("loaded"))
        .select(month.alias("month"), "file_month", "loaded").where("month is not null")
    )
    late = F.col("file_month") > F.date_format("month", "yyyy-MM")
    month_end = F.unix_date(F.add_months("month", 1)) * F.lit(86_400_000_000)
    days = F.when(late, (F.unix_micros("loaded") - month_end) / 86_400_000_000)
    return legs.groupBy("month").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(late).alias("late_legs"),
        (1 - F.count_if(late) / F.count(F.lit(1))).alias("complete_share"),
        F.avg(days).alias("avg_days"),
        F.max(days).alias("max_days"),
    )


__all__ = [
    "dedupe_flights",
    "latest_per_key",
    "duplicate_key_report",
    "normalize_tail_numbers",
    "tail_airline_conflicts",
    "calendar_code_check",
    "invalid_clock_report",
    "null_profile_by_file",
    "late_delivery_report",
    "delivery_completeness",
]
