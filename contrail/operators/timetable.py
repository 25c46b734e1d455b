"""The timetable behind the daily legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SERVICE = ["AIRLINE_ID", "FL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_DEP_TIME", "CRS_ARR_TIME"]


def flight_timetable(clean: DataFrame, longest_gap: int = 7) -> DataFrame:
    """Periods in which each service runs, with its weekdays (Monday = 1) and legs, from the clean flight table.

    A service is a flight number between two airports at fixed times.  More than
    ``longest_gap`` days without it end a period.
    """
    dates = Window.partitionBy(*SERVICE).orderBy("FL_DATE")
    starts = F.coalesce(F.datediff("FL_DATE", F.lag("FL_DATE").over(dates)) > longest_gap, F.lit(False))
    periods = clean.select(*SERVICE, "FL_DATE", starts.alias("starts")).withColumn("period", F.count_if("starts").over(dates))
    return periods.groupBy(*SERVICE, "period").agg(
        F.min("FL_DATE").alias("first_date"),
        F.max("FL_DATE").alias("last_date"),
        F.array_join(F.array_sort(F.collect_set((F.weekday("FL_DATE") + 1).cast("string"))), "").alias("weekdays"),
        F.count(F.lit(1)).alias("legs"),
    ).drop("period")
