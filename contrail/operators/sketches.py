"""Approximate summaries for exploration: distinct counts, quantiles, samples.

These use Spark's mergeable sketches, which are built per task and merged
after the shuffle, so their memory does not grow with a group's size:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary of
``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_minutes, wrap_signed_minutes


def approx_distinct_tails_by_airline(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registrations (as stored, NULLs left out) per airline.

    ``rsd`` is the HyperLogLog++ relative standard deviation; 0.01 keeps the
    estimate well inside 5% of the exact count.
    """
    return flights.groupBy("AIRLINE_ID").agg(F.approx_count_distinct("TAIL_NUM", rsd=rsd).alias("tails"))


def approx_delay_quantiles_by_airline(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of arrival delay minutes per airline, rank error about 1/accuracy."""
    d = wrap_signed_minutes(clock_minutes("ARR_TIME") - clock_minutes("CRS_ARR_TIME"))
    rows = flights.where(F.col("ARR_TIME").isNotNull() & F.col("CRS_ARR_TIME").isNotNull()).withColumn("_d", d)
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("AIRLINE_ID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("AIRLINE_ID", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def sample_legs(flights: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample: every row, each copy of a repeat included, is kept with probability ``fraction``.

    Independent per-row draws give every airline its proportional share
    without needing to know the airlines in advance.
    """
    return flights.sample(withReplacement=False, fraction=fraction, seed=seed)
