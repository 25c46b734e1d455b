"""Airport and route reports.

The hub airport carries about a tenth of all legs.  Every report here first
aggregates by its key with partial (map-side) aggregation, so the hub's rows
are pre-summed inside each task and the shuffle moves one row per key and
task; per-leg outputs (speed outliers) join the small per-route statistics
back instead of windowing over the hot route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.clock import clock_minutes, wrap_day_minutes
from contrail.functions.text import clean_tail, flight_date
from contrail.operators.features import flight_features, late_flag
from contrail.operators.lookups import broadcast_if_small, label
from contrail.operators.rates import _rate

ROUTE = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]


def route_performance(flights: DataFrame) -> DataFrame:
    f = flight_features(flights)
    return f.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("flights"),
        _rate(F.count(F.when(F.col("late") == 1, 1)), F.count("late")).alias("late_rate"),
        F.avg(F.col("CRS_Total_Time").cast("double")).alias("avg_crs_total"),
        F.avg(F.col("Actual_Total_Time").cast("double")).alias("avg_actual_total"),
    )


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport in one scan: each leg emits its two airport uses."""
    uses = F.explode(
        F.array(
            F.struct(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("DEST_AIRPORT_ID").alias("airport_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )
    ).alias("u")
    return (
        flights.select(uses)
        .select("u.*")
        .where(F.col("airport_id").isNotNull())
        .groupBy("airport_id")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )


def busiest_airports(flights: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Airports ranked by departures plus arrivals; ties share a rank.

    The rank window has no partition key, but it runs on the per-airport
    result, which is bounded by the number of airports, not by the legs.
    """
    moves = airport_movements(flights).withColumn("movements", F.col("departures") + F.col("arrivals"))
    named = label(moves, airport_codes, "airport_id", "name")
    w = Window.orderBy(F.col("movements").desc())
    return named.select(
        "airport_id", "name", "departures", "arrivals", "movements", F.rank().over(w).alias("rank")
    )


def airport_degree(flights: DataFrame) -> DataFrame:
    """Distinct airports each airport flies to (out) and is flown to from (in)."""
    edges = flights.select(*ROUTE).where(
        F.col("ORIGIN_AIRPORT_ID").isNotNull() | F.col("DEST_AIRPORT_ID").isNotNull()
    ).distinct()
    ends = F.explode(
        F.array(
            F.struct(
                F.col("ORIGIN_AIRPORT_ID").alias("airport_id"),
                F.when(F.col("DEST_AIRPORT_ID").isNotNull(), 1).otherwise(0).alias("o"),
                F.lit(0).alias("i"),
            ),
            F.struct(
                F.col("DEST_AIRPORT_ID").alias("airport_id"),
                F.lit(0).alias("o"),
                F.when(F.col("ORIGIN_AIRPORT_ID").isNotNull(), 1).otherwise(0).alias("i"),
            ),
        )
    ).alias("e")
    return (
        edges.select(ends)
        .select("e.*")
        .where(F.col("airport_id").isNotNull())
        .groupBy("airport_id")
        .agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"))
    )


def airport_daily_departures(flights: DataFrame) -> DataFrame:
    dated = flights.withColumn("FL_DATE", flight_date("FL_DATE")).where(F.col("FL_DATE").isNotNull())
    return dated.groupBy("ORIGIN_AIRPORT_ID", "FL_DATE").agg(
        F.count(F.lit(1)).alias("scheduled"), F.count("DEP_TIME").alias("operated")
    )


def taxi_out_by_origin(flights: DataFrame, long_minutes: float = 30.0) -> DataFrame:
    t = F.col("TAXI_OUT")
    return flights.groupBy("ORIGIN_AIRPORT_ID").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(t).alias("taxi_n"),
        F.avg(t).alias("avg_taxi_out"),
        F.max(t).alias("max_taxi_out"),
        _rate(F.count(F.when(t > long_minutes, 1)), F.count(t)).alias("p_long"),
    )


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """Scheduled block minus actual block minutes per route (each wrapped into one day)."""
    times = ["CRS_DEP_TIME", "CRS_ARR_TIME", "DEP_TIME", "ARR_TIME"]
    complete = flights.where(F.greatest(*[F.col(c).isNull().cast("int") for c in times]) == 0)
    sched = wrap_day_minutes(clock_minutes("CRS_ARR_TIME") - clock_minutes("CRS_DEP_TIME"))
    actual = wrap_day_minutes(clock_minutes("ARR_TIME") - clock_minutes("DEP_TIME"))
    padded = complete.withColumn("_pad", (sched - actual).cast("int"))
    return padded.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_pad").alias("avg_padding"),
        F.min("_pad").alias("min_padding"),
        F.max("_pad").alias("max_padding"),
    )


def block_speed_outliers(flights: DataFrame, z_limit: float = 3.0, min_rows: int = 3) -> DataFrame:
    """Legs whose airborne speed is more than ``z_limit`` standard deviations from their route's mean."""
    airborne = wrap_day_minutes(clock_minutes("WHEELS_ON") - clock_minutes("WHEELS_OFF"))
    legs = (
        flights.withColumn("_air", airborne)
        .where(F.col("_air").isNotNull() & (F.col("_air") != 0) & F.col("DISTANCE").isNotNull())
        .withColumn("speed", F.col("DISTANCE") / (F.col("_air").cast("double") / 60.0))
        .select(*ROUTE, "FL_DATE", "AIRLINE_ID", "FL_NUM", "speed")
    )
    stats = (
        legs.groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("speed").alias("_mean"),
            F.stddev_samp("speed").alias("_sd"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
        .select(
            F.col("ORIGIN_AIRPORT_ID").alias("_o"),
            F.col("DEST_AIRPORT_ID").alias("_d"),
            "_mean",
            "_sd",
        )
    )
    stats = broadcast_if_small(stats, materialize=True)
    joined = legs.join(
        stats,
        (legs["ORIGIN_AIRPORT_ID"] == stats["_o"]) & (legs["DEST_AIRPORT_ID"] == stats["_d"]),
        "inner",
    )
    z = (F.col("speed") - F.col("_mean")) / F.col("_sd")
    return joined.where(F.abs(F.col("speed") - F.col("_mean")) > z_limit * F.col("_sd")).select(
        *ROUTE, "FL_DATE", "AIRLINE_ID", "FL_NUM", "speed", z.alias("z")
    )


def top_routes_by_airline(flights: DataFrame, k: int = 5) -> DataFrame:
    counts = flights.groupBy("AIRLINE_ID", *ROUTE).agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("AIRLINE_ID").orderBy(
        F.col("flights").desc(), F.col("ORIGIN_AIRPORT_ID").asc(), F.col("DEST_AIRPORT_ID").asc()
    )
    ranked = counts.withColumn("pos", F.row_number().over(w))
    return ranked.where(F.col("pos") <= k).select("AIRLINE_ID", "pos", *ROUTE, "flights")


def heavy_routes(flights: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``min_share`` of all legs, with their counts.

    Route counts come from a partial aggregation (one row per route and
    task before the shuffle), so they are exact at no extra cost: the
    number of routes is bounded by the airport pairs, not by the legs.  The
    leg total is one number from a global partial aggregation; the threshold
    is then a plain filter, so no task ever sees all routes.
    """
    counts = flights.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("flights"))
    total = flights.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("flights") >= F.lit(min_share * total)).select(*ROUTE, "flights")


def route_distance_consistency(flights: DataFrame) -> DataFrame:
    known = flights.where(F.col("DISTANCE").isNotNull())
    return (
        known.groupBy(*ROUTE)
        .agg(
            F.countDistinct("DISTANCE").alias("values"),
            F.min("DISTANCE").alias("min_distance"),
            F.max("DISTANCE").alias("max_distance"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("values") >= 2)
    )


def top_late_tails(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` aircraft with most late arrivals (a distributed top-k, then numbered)."""
    per_tail = (
        late_flag(flights)
        .withColumn("_tail", clean_tail("TAIL_NUM"))
        .where(F.col("_tail").isNotNull())
        .groupBy(F.col("_tail").alias("TAIL_NUM"))
        .agg(
            F.count(F.when(F.col("late") == 1, 1)).alias("late_flights"),
            F.count("late").alias("known"),
        )
    )
    top = per_tail.orderBy(F.col("late_flights").desc(), F.col("TAIL_NUM").asc()).limit(k)
    w = Window.orderBy(F.col("late_flights").desc(), F.col("TAIL_NUM").asc())
    return top.select(F.row_number().over(w).alias("pos"), "TAIL_NUM", "late_flights", "known")
