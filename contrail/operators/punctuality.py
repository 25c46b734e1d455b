"""Lateness against comparable legs: earlier days of a route or flight, other airlines, coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.operators.cleaning import current_legs
from contrail.operators.features import late_flag
from contrail.schemas import LEG_KEY

ROUTE = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]
FLIGHT = [*ROUTE, "AIRLINE_ID", "FL_NUM"]


def recent_rates(daily: DataFrame, keys: list[str], prefix: str, days: int) -> DataFrame:
    """For each key and date, known legs and their late share over the ``days`` days before it.

    ``daily`` has the counts ``known`` and ``late`` per date and finer keys.  A
    window holds one row a day, however many legs a route has.
    """
    day = F.unix_date("date")
    before = Window.partitionBy(*keys).orderBy(day).rangeBetween(-days, -1)
    sums = daily.groupBy(*keys, "date").agg(F.sum("known").alias("known"), F.sum("late").alias("late"))
    known, late = F.coalesce(F.sum("known").over(before), F.lit(0)), F.sum("late").over(before)
    return sums.select(*keys, "date", known.alias(f"{prefix}_known"), F.when(known > 0, late / known).alias(f"{prefix}_late_rate"))


def leg_recent_punctuality(flights: DataFrame, days: int = 28) -> DataFrame:
    """Every leg with the late share of its route and of its flight number over the days before its own.

    Only earlier dates count, so the rates can be used to predict the leg.  The
    joins leave out legs without airline, flight number or airport; doing so
    first lets the rates and the legs share one shuffle of the flight rows.
    """
    placed = " and ".join(f"{c} is not null" for c in FLIGHT)
    legs = late_flag(current_legs(flights).where(placed)).select(*LEG_KEY, "date", "DEST_AIRPORT_ID", "late")
    daily = legs.groupBy(*FLIGHT, "date").agg(F.count("late").alias("known"), F.sum(F.coalesce("late", F.lit(0))).alias("late"))
    rates = recent_rates(daily, FLIGHT, "flight", days).join(recent_rates(daily, ROUTE, "route", days), [*ROUTE, "date"])
    return legs.join(rates, [*FLIGHT, "date"]).select(
        *LEG_KEY, "DEST_AIRPORT_ID", "late", "route_known", "route_late_rate", "flight_known", "flight_late_rate"
    )


def airline_late_rate_matched(clean: DataFrame) -> DataFrame:
    """Per airline, its late arrivals next to those expected from others landing at the same airport in the same hour.

    ``clean`` is the clean flight table.  Legs are first counted per slot and
    airline, so a slot is as many rows as it has airlines.
    """
    due = F.when(F.col("CRS_ARR_TIME") < F.col("CRS_DEP_TIME"), F.date_add("FL_DATE", 1)).otherwise(F.col("FL_DATE"))
    slot = ["due", "DEST_AIRPORT_ID", "hour"]
    own = (
        late_flag(clean).where("late is not null")
        .groupBy("AIRLINE_ID", due.alias("due"), "DEST_AIRPORT_ID", F.floor(F.col("CRS_ARR_TIME") / 100).alias("hour"))
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("late").alias("late"))
    )
    everyone = Window.partitionBy(*slot)
    others, others_late = F.sum("legs").over(everyone) - F.col("legs"), F.sum("late").over(everyone) - F.col("late")
    matched = own.withColumn("expected", F.when(others > 0, F.col("legs") * others_late / others))
    compared = F.col("expected").isNotNull()
    totals = matched.groupBy("AIRLINE_ID").agg(
        F.sum("legs").alias("legs"),
        (F.sum("late") / F.sum("legs")).alias("late_rate"),
        F.sum(F.when(compared, F.col("legs")).otherwise(0)).alias("compared"),
        F.sum(F.when(compared, F.col("late")).otherwise(0)).alias("compared_late"),
        F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected_late"),
    )
    return totals.withColumn("ratio", F.when(F.col("expected_late") != 0, F.col("compared_late") / F.col("expected_late")))


def late_arrivals_forecast(clean: DataFrame, start: dt.date = dt.date(2015, 6, 17), days: int = 14, weight: float = 50.0) -> DataFrame:
    """Expected late arrivals per airport for ``days`` days from ``start`` on, next to what came and to the last week known.

    Of the days to forecast only the schedule is used.  Each leg due counts
    with the chance that one like it is late: the past share of its airport and
    hour of arrival, drawn towards that of the airport, and this towards that of
    all, as if ``weight`` more legs had had the wider share.
    """
    legs = late_flag(clean).select("DEST_AIRPORT_ID", "FL_DATE", F.floor(F.col("CRS_ARR_TIME") / 100).alias("hour"), F.coalesce("late", F.lit(0)).alias("late"))
    counts = legs.groupBy("DEST_AIRPORT_ID", "FL_DATE", "hour").agg(F.count(F.lit(1)).alias("legs"), F.sum("late").alias("late"))
    past = counts.where(F.col("FL_DATE") < start)
    sums = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("legs").alias("legs"), F.sum("late").alias("late"))
    drawn = lambda wider: (F.col("late") + weight * F.coalesce(wider, F.lit(0.0))) / (F.col("legs") + weight)
    overall = sums(past).select(F.try_divide("late", "legs").alias("overall"))
    airports = sums(past, "DEST_AIRPORT_ID").join(F.broadcast(overall)).select("DEST_AIRPORT_ID", drawn(F.col("overall")).alias("airport"))
    hours = sums(past, "DEST_AIRPORT_ID", "hour").join(airports, "DEST_AIRPORT_ID").select("DEST_AIRPORT_ID", "hour", drawn(F.col("airport")).alias("chance"))
    coming = counts.where(F.col("FL_DATE").between(start, start + dt.timedelta(days - 1))).join(hours, ["DEST_AIRPORT_ID", "hour"], "left")
    expected = coming.join(airports, "DEST_AIRPORT_ID", "left").join(F.broadcast(overall)).groupBy("DEST_AIRPORT_ID", "FL_DATE").agg(
        F.sum(F.col("legs") * F.coalesce("chance", "airport", "overall", F.lit(0.0))).alias("forecast"), F.sum("late").alias("actual")
    )
    # The last known week stands for each coming one.
    ahead = F.explode(F.sequence(F.lit(7), F.lit(days + 6), F.lit(7)))
    week = sums(past.where(F.col("FL_DATE") >= start - dt.timedelta(7)), "DEST_AIRPORT_ID", "FL_DATE").select(
        "DEST_AIRPORT_ID", "FL_DATE", F.col("late").alias("last_week"), ahead.alias("ahead")
    ).select("DEST_AIRPORT_ID", F.expr("date_add(FL_DATE, ahead)").alias("FL_DATE"), "last_week")
    every_day = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days - 1)))).alias("FL_DATE")
    return (
        counts.select("DEST_AIRPORT_ID").distinct().select("DEST_AIRPORT_ID", every_day)
        .join(expected, ["DEST_AIRPORT_ID", "FL_DATE"], "left").join(week, ["DEST_AIRPORT_ID", "FL_DATE"], "left")
        .select("DEST_AIRPORT_ID", "FL_DATE", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("forecast", "double"), ("actual", "long"), ("last_week", "long"))])
    )
