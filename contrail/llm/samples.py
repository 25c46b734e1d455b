"""Bounded training samples that don't depend on partitioning or run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, n: int, *by: str, seed: int = 11) -> DataFrame:
    """At most ``n`` rows: those whose hash of the columns ``by`` is smallest."""
    return rows.orderBy(F.xxhash64(F.lit(seed), *by), *by).limit(n)
