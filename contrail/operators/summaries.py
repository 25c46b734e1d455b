"""Keyed counts, key-value reductions and column summaries.

All of these are single-pass aggregations: Spark computes partial results in
each task before the shuffle (map-side combining), so a group never has to be
gathered in one place to be counted or summed, however hot its key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.features import DURATION_COLUMNS, flight_features


def count_by_key(df: DataFrame, key: str = "AIRLINE_ID") -> DataFrame:
    """Rows per key value; a NULL key forms one group."""
    return df.groupBy(key).count()


def key_value_pairs(df: DataFrame, key: str = "AIRLINE_ID") -> DataFrame:
    """Every row as a (key, 1) pair, ready for a keyed reduction."""
    return df.select(key, F.lit(1).cast("int").alias("value"))


def sum_by_key(pairs: DataFrame, key: str = "AIRLINE_ID", value: str = "value") -> DataFrame:
    """Sum of values per key: the group-then-sum and the reduce-by-key of pairs are the same plan."""
    return pairs.groupBy(key).agg(F.sum(value).cast("long").alias("total"))


def _stats(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).alias(f"{c}__count"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_samp(x).alias(f"{c}__stddev"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
    ]


def _unpivot_stats(wide: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Turn ``<col>__<stat>`` columns into one row per column name."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("name"),
                    F.col(f"{c}__count").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    ).alias("s")
    return wide.select(*keep, rows).select(*keep, "s.*")


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed summary of numeric columns: non-null count, mean, sample stddev, min, max.

    One global aggregation computes every statistic of every column in a
    single scan; the one-row result is then unpivoted to a row per column.
    Statistics are over non-NULL values as doubles; the standard deviation
    is NULL below two values and everything but the count is NULL for none.
    """
    wide = df.agg(*[s for c in columns for s in _stats(c)])
    return _unpivot_stats(wide, columns, [])


def describe_by(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """:func:`describe` per group: one row per (group, column)."""
    wide = df.groupBy(*keys).agg(*[s for c in columns for s in _stats(c)])
    return _unpivot_stats(wide, columns, keys)


def describe_durations(flights: DataFrame) -> DataFrame:
    """Summary of the six float32 hour and duration columns of the feature table."""
    return describe(flight_features(flights), DURATION_COLUMNS)


def describe_durations_by_airline(flights: DataFrame) -> DataFrame:
    """Scheduled and actual trip durations summarised per airline."""
    return describe_by(flight_features(flights), ["AIRLINE_ID"], ["CRS_Total_Time", "Actual_Total_Time"])
