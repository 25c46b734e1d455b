"""Flight tables stored for later analysis: the clean one, and the one with every version of a leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.cleaning import clean_flights, undated
from contrail.operators.history import leg_history
from contrail.session import new_work_path
from contrail.sources.tables import flights


def write_clean_table(rows: DataFrame, table: str, quarantine: str) -> None:
    """Write the clean rows to the new folder ``table``, one subfolder a month, and undated rows to ``quarantine``.

    Of the two scans the second reads dates only, but for the few rows it keeps.
    """
    clean = clean_flights(rows).withColumn("flight_month", F.date_format("FL_DATE", "yyyy-MM"))
    clean.write.partitionBy("flight_month").parquet(table)
    undated(rows).write.parquet(quarantine)


def build_clean_flights(spark: SparkSession, tables_dir: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Build the clean flight table and return it."""
    table, quarantine = table or new_work_path(spark, "clean-flights"), quarantine or new_work_path(spark, "undated-flights")
    write_clean_table(flights(spark, tables_dir), table, quarantine)
    return spark.read.parquet(table).drop("flight_month")


def build_leg_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Store every version of every leg and return them; ``operators.history.as_of`` reads the state at any time."""
    table = table or new_work_path(spark, "leg-history")
    leg_history(flights(spark, tables_dir)).write.parquet(table)
    return spark.read.parquet(table)
