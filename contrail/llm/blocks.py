"""Compare the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.lineage import cut


def pair_up_blocks(rows: DataFrame, group: str, member: Column, block_rows: int) -> DataFrame:
    """``rows`` once for each pair of blocks that its own block is part of.

    A group is cut into blocks of about ``block_rows`` members by hash, and
    every unordered pair of blocks (a block with itself too) is one task, so any
    two members meet.  Adds ``task`` (long), ``side`` (0 or 1: the block's place
    in the pair) and ``alone`` (the pair is a block with itself).  Groups of
    one member are left out: there is nothing to compare.
    """
    sizes = cut(rows.groupBy(group).count().where("count > 1").select(group, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")))
    places = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.struct(F.least("_block", other).alias("low"), F.greatest("_block", other).alias("high")),
    )
    return (
        rows.join(sizes, group)
        .withColumn("_block", F.pmod(F.xxhash64(F.lit(3), member), F.col("_blocks")).cast("int"))
        .withColumn("_pair", F.explode(places))
        .withColumns({
            "task": F.xxhash64(group, "_pair.low", "_pair.high"),
            "side": F.when(F.col("_block") == F.col("_pair.low"), 0).otherwise(1),
            "alone": F.col("_pair.low") == F.col("_pair.high"),
        })
        .drop("_blocks", "_block", "_pair")
    )
