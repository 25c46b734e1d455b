"""Lateness and traffic breakdowns: rates per key, ranks, roll-ups, cubes, pivots, histograms.

Every report aggregates the flight table once (partial aggregation before
the shuffle, so hot keys such as the hub airport cost nothing extra) and
only then joins labels or applies windows, on the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.clock import clock_minutes, wrap_signed_minutes
from contrail.functions.text import flight_date
from contrail.operators.features import flight_features, late_flag
from contrail.operators.lookups import label


def _rate(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def late_counts(flights: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Per group: rows, rows whose late flag is known, late rows, and the late share."""
    return (
        late_flag(flights)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("late").alias("known"),
            F.count(F.when(F.col("late") == 1, 1)).alias("late_flights"),
        )
        .withColumn("late_rate", _rate("late_flights", "known"))
    )


def late_rate_by_airline(flights: DataFrame) -> DataFrame:
    return late_counts(flights, ["AIRLINE_ID"])


def late_rate_by_weekday(flights: DataFrame, weekday_codes: DataFrame) -> DataFrame:
    counts = late_counts(flights, ["DAY_OF_WEEK"])
    return label(counts, weekday_codes, "DAY_OF_WEEK", "DOW").select(
        "DAY_OF_WEEK", "DOW", "flights", "known", "late_flights", "late_rate"
    )


def late_rate_by_month(flights: DataFrame, month_codes: DataFrame) -> DataFrame:
    counts = late_counts(flights, ["MONTH"])
    return label(counts, month_codes, "MONTH", "MONTH_LABEL").select(
        "MONTH", "MONTH_LABEL", "flights", "known", "late_flights", "late_rate"
    )


def late_rate_by_origin(flights: DataFrame, airport_codes: DataFrame) -> DataFrame:
    counts = late_counts(flights, ["ORIGIN_AIRPORT_ID"])
    return label(counts, airport_codes, "ORIGIN_AIRPORT_ID", "ORIGIN_NAME").select(
        "ORIGIN_AIRPORT_ID", "ORIGIN_NAME", "flights", "known", "late_flights", "late_rate"
    )


def overnight_legs(flights: DataFrame) -> DataFrame:
    """Per airline, legs whose scheduled or actual duration is negative (they cross midnight)."""
    f = flight_features(flights)
    return f.groupBy("AIRLINE_ID").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("CRS_Total_Time") < 0, 1)).alias("negative_scheduled"),
        F.count(F.when(F.col("Actual_Total_Time") < 0, 1)).alias("negative_actual"),
    )


def month_over_month_by_airline(flights: DataFrame) -> DataFrame:
    """Each airline-month next to the same airline's previous month."""
    cur = late_counts(flights.where(F.col("MONTH").isNotNull()), ["AIRLINE_ID", "MONTH"]).select(
        "AIRLINE_ID", "MONTH", "flights", "late_rate"
    )
    prev = cur.select(
        F.col("AIRLINE_ID").alias("_airline"),
        (F.col("MONTH") + 1).alias("_month"),
        F.col("flights").alias("prev_flights"),
        F.col("late_rate").alias("prev_late_rate"),
    )
    joined = cur.join(
        prev, (cur["AIRLINE_ID"] == prev["_airline"]) & (cur["MONTH"] == prev["_month"]), "left"
    )
    return joined.select(
        "AIRLINE_ID",
        "MONTH",
        "flights",
        "late_rate",
        "prev_flights",
        "prev_late_rate",
        (F.col("flights") - F.col("prev_flights")).alias("change"),
    )


def airline_late_rank_by_month(flights: DataFrame) -> DataFrame:
    """Airlines ranked within each month by late share; ties share a rank."""
    counts = late_counts(flights.where(F.col("MONTH").isNotNull()), ["MONTH", "AIRLINE_ID"]).where(
        F.col("known") > 0
    )
    w = Window.partitionBy("MONTH").orderBy(F.col("late_rate").desc())
    return counts.select("MONTH", "AIRLINE_ID", "known", "late_rate", F.rank().over(w).alias("rank"))


def airline_share_by_month(flights: DataFrame) -> DataFrame:
    """Each airline's share of the month's legs (window over the small per-month result)."""
    counts = (
        flights.where(F.col("MONTH").isNotNull())
        .groupBy("MONTH", "AIRLINE_ID")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    total = F.sum("flights").over(Window.partitionBy("MONTH"))
    return counts.withColumn("share", _rate("flights", total))


def cancellations_by_airline_month(flights: DataFrame) -> DataFrame:
    """Flights, cancellations (no departure) and diversions (departed, no arrival)."""
    return (
        flights.groupBy("AIRLINE_ID", "MONTH")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("DEP_TIME").isNull(), 1)).alias("cancelled"),
            F.count(F.when(F.col("DEP_TIME").isNotNull() & F.col("ARR_TIME").isNull(), 1)).alias("diverted"),
        )
        .withColumn("cancel_rate", _rate("cancelled", "flights"))
    )


def airline_month_pivot(flights: DataFrame) -> DataFrame:
    """Leg counts pivoted to one column per month of the quarter, plus other months and total."""
    m = F.col("MONTH")
    return flights.groupBy("AIRLINE_ID").agg(
        F.count(F.when(m == 4, 1)).alias("m4"),
        F.count(F.when(m == 5, 1)).alias("m5"),
        F.count(F.when(m == 6, 1)).alias("m6"),
        F.count(F.when(m.isNull() | ~m.isin(4, 5, 6), 1)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def airline_month_rollup(flights: DataFrame) -> DataFrame:
    """Leg and late counts per airline and month with airline subtotals and a grand total."""
    g = F.col("_g")
    level = F.when(g == 0, "month").when(g == 1, "airline").otherwise("all")
    return (
        late_flag(flights)
        .rollup("AIRLINE_ID", "MONTH")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("late") == 1, 1)).alias("late_flights"),
            F.grouping_id().alias("_g"),
        )
        .select(level.alias("level"), "AIRLINE_ID", "MONTH", "flights", "late_flights")
    )


def weekday_hour_cube(flights: DataFrame) -> DataFrame:
    """Leg counts over all grouping sets of weekday code and scheduled departure hour."""
    g = F.col("_g")
    grouping = F.when(g == 0, "both").when(g == 1, "weekday").when(g == 2, "hour").otherwise("none")
    return (
        flights.withColumn("hour", F.floor(F.col("CRS_DEP_TIME") / 100).cast("int"))
        .cube("DAY_OF_WEEK", "hour")
        .agg(F.count(F.lit(1)).alias("flights"), F.grouping_id().alias("_g"))
        .select(grouping.alias("grouping"), "DAY_OF_WEEK", "hour", "flights")
    )


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    hour = F.floor(F.col("CRS_DEP_TIME") / 100).cast("int").alias("hour")
    return late_counts(flights, [hour]).select("hour", "flights", "late_rate")


def distance_histogram(flights: DataFrame, width: float = 250.0) -> DataFrame:
    """Legs per distance bucket of ``width`` miles and their share of all legs."""
    bucket = (F.floor(F.col("DISTANCE") / width) * width).cast("double").alias("bucket")
    counts = flights.groupBy(bucket).agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return counts.withColumn("share", _rate("flights", total))


def arrival_delay_minutes(flights: DataFrame) -> Column:
    """Arrival delay in minutes, brought into [-720, 720) so a day wrap is not a day late."""
    return wrap_signed_minutes(clock_minutes("ARR_TIME") - clock_minutes("CRS_ARR_TIME"))


def arrival_delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    d = arrival_delay_minutes(flights)
    rows = flights.where(F.col("ARR_TIME").isNotNull() & F.col("CRS_ARR_TIME").isNotNull())
    bucket = (F.floor(d / width) * width).cast("int").alias("bucket")
    return rows.groupBy("AIRLINE_ID", bucket).agg(F.count(F.lit(1)).alias("flights"))


def daily_late_counts(flights: DataFrame) -> DataFrame:
    dated = late_flag(flights).withColumn("FL_DATE", flight_date("FL_DATE")).where(F.col("FL_DATE").isNotNull())
    return dated.groupBy("AIRLINE_ID", "FL_DATE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("late").alias("known"),
        F.count(F.when(F.col("late") == 1, 1)).alias("late_flights"),
    )


def daily_late_rate_moving_average(flights: DataFrame, days: int = 7) -> DataFrame:
    """Daily late share per airline with a trailing ``days``-day average (a range window on days)."""
    daily = daily_late_counts(flights).withColumn("_day", F.unix_date("FL_DATE"))
    w = Window.partitionBy("AIRLINE_ID").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "AIRLINE_ID",
        "FL_DATE",
        "known",
        "late_flights",
        _rate("late_flights", "known").alias("late_rate"),
        _rate(F.sum("late_flights").over(w), F.sum("known").over(w)).alias("avg7"),
    )


def cumulative_flights_by_airline(flights: DataFrame) -> DataFrame:
    """Running total of each airline's legs by flight date."""
    daily = (
        flights.withColumn("FL_DATE", flight_date("FL_DATE"))
        .where(F.col("FL_DATE").isNotNull())
        .groupBy("AIRLINE_ID", "FL_DATE")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    w = Window.partitionBy("AIRLINE_ID").orderBy("FL_DATE").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("flights").over(w))


def flight_number_reliability(flights: DataFrame) -> DataFrame:
    """Per airline flight number: legs, cancellations, legs with a known late flag, late legs, shares."""
    counts = late_flag(flights).groupBy("AIRLINE_ID", "FL_NUM").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("DEP_TIME").isNull(), 1)).alias("cancelled"),
        F.count("late").alias("known"),
        F.count(F.when(F.col("late") == 1, 1)).alias("late_flights"),
    )
    return counts.withColumns(
        {"late_rate": _rate("late_flights", "known"), "cancel_rate": _rate("cancelled", "flights")}
    )
