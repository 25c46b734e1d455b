"""Every version of a leg with the time span in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.operators.quality import latest_per_key
from contrail.schemas import FLIGHT_COLUMNS, LEG_KEY


def leg_history(flights: DataFrame) -> DataFrame:
    """One row per leg and version, numbered from 1, valid from ``valid_from`` until before ``valid_to``.

    A delivery that repeats what the one before it said opens no version.  The
    newest version of a leg has no ``valid_to``.  Of rows loaded at the same time
    the one that the keyed flight table would keep counts.  The rows of a leg
    move once and serve both steps.
    """
    loads = latest_per_key(flights.repartition(*LEG_KEY), [*LEG_KEY, "loaded_at"], order="src_file")
    leg = Window.partitionBy(*LEG_KEY).orderBy("loaded_at")
    content = F.struct(*[c for c in FLIGHT_COLUMNS if c not in LEG_KEY])
    versions = loads.withColumn("before", F.lag(content).over(leg)).where(~content.eqNullSafe(F.col("before")))
    return versions.select(
        "src_file", *FLIGHT_COLUMNS, F.row_number().over(leg).alias("version"), F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(leg).alias("valid_to")
    )


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The flight table as it stood at ``time``: of each leg the version that was valid then."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
