"""Leg pairing and aircraft rotations.

``leg_pairs`` is the self-join of the preparation job: two legs pair when they
share weekday, airline, aircraft and flight number and the first is due to
arrive before the second is due to leave.  The date is deliberately not
compared, so legs weeks apart pair up, and an overnight leg (arrival clock
below departure clock) pairs with itself.

Plan shape.  Scheduled legs repeat every week with the same flight number,
aircraft and clock times, so many input rows project to identical join
values.  Each side is first collapsed to distinct join values with a
multiplicity (a partial aggregation that runs before any shuffle), the join
then works on those distinct values, and the output is expanded back to one
row per ordered pair of input rows.  The result is exactly the row-level
join, repeats included, but the join's per-key work shrinks by the square of
the weekly repetition.  Rows with a missing or empty aircraft never take part:
they would otherwise form the largest key group of all (cancelled legs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.clock import clock_hours, clock_minutes, wrap_day_minutes
from contrail.functions.text import clean_tail, flight_date

PAIR_KEYS = ["DAY_OF_WEEK", "AIRLINE_ID", "TAIL_NUM", "FL_NUM"]
PAIR_COLUMNS = [
    "AIRLINE_ID",
    "FL_NUM",
    "TAIL_NUM",
    "DEST_AIRPORT_ID",
    "CRS_Arr_Time_f",
    "ORIGIN_AIRPORT_ID",
    "CRS_Dep_Time_f",
]


def _pairable(flights: DataFrame) -> DataFrame:
    """Legs that can pair: every key present and a non-empty registration."""
    cond = F.col("TAIL_NUM") != ""
    for k in PAIR_KEYS:
        cond = cond & F.col(k).isNotNull()
    return flights.where(cond)


def _with_hours(flights: DataFrame) -> DataFrame:
    legs = _pairable(flights)
    if "CRS_Arr_Time_f" not in legs.columns:
        legs = legs.withColumn("CRS_Arr_Time_f", clock_hours("CRS_ARR_TIME"))
    if "CRS_Dep_Time_f" not in legs.columns:
        legs = legs.withColumn("CRS_Dep_Time_f", clock_hours("CRS_DEP_TIME"))
    return legs


def _number(legs: DataFrame) -> Column:
    """How many legs the rows of a group stand for: ``_legs`` each in :func:`collapsed_legs`, else one."""
    return F.sum("_legs") if "_legs" in legs.columns else F.count(F.lit(1))


def _arriving(legs: DataFrame) -> DataFrame:
    return (
        legs.where(F.col("CRS_Arr_Time_f").isNotNull())
        .groupBy(*PAIR_KEYS, "DEST_AIRPORT_ID", "CRS_Arr_Time_f")
        .agg(_number(legs).alias("n_first"))
    )


def _departing(legs: DataFrame) -> DataFrame:
    return (
        legs.where(F.col("CRS_Dep_Time_f").isNotNull())
        .groupBy(*PAIR_KEYS, "ORIGIN_AIRPORT_ID", "CRS_Dep_Time_f")
        .agg(_number(legs).alias("n_second"))
    )


def pair_groups(flights: DataFrame) -> DataFrame:
    """Distinct pair values with ``n`` = how many ordered pairs of input rows produce them.

    Columns: the four keys, the seven pair columns and ``n``.  Expanding ``n``
    gives :func:`leg_pairs`; counting reports can use ``n`` directly.
    """
    first, second = pair_sides(flights)
    return _join_sides(first, second)


def collapsed_legs(flights: DataFrame) -> DataFrame:
    """Distinct legs that can pair, by what pairing reads of them, with their number ``_legs``.

    They are partitioned by the pair keys: once cached, both sides of
    :func:`pair_sides` and their joins are worked out where the legs lie.
    Copies are counted before any row moves, so a much repeated leg fills no task.
    """
    values = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_Arr_Time_f", "CRS_Dep_Time_f"]
    legs = _with_hours(flights).groupBy(*PAIR_KEYS, *values).agg(F.count(F.lit(1)).alias("_legs"))
    return legs.repartition(*PAIR_KEYS)


def pair_sides(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct arriving-leg and departing-leg join values, each with its multiplicity.

    The arriving side carries ``n_first`` rows per (keys, destination,
    scheduled arrival hours), the departing side ``n_second`` per (keys,
    origin, scheduled departure hours); both are partial aggregations.
    Takes flights or :func:`collapsed_legs`.
    """
    hours = _with_hours(legs)
    return _arriving(hours), _departing(hours)


def join_pair_sides(arriving: DataFrame, departing: DataFrame) -> DataFrame:
    """Pair groups from collapsed sides; a join value may appear in several rows of a side."""
    return _join_sides(arriving, departing)


def _join_sides(first: DataFrame, second: DataFrame) -> DataFrame:
    a, b = first.alias("a"), second.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in PAIR_KEYS]
    cond.append(F.col("a.CRS_Arr_Time_f") < F.col("b.CRS_Dep_Time_f"))
    return a.join(b, cond, "inner").select(
        F.col("a.DAY_OF_WEEK").alias("DAY_OF_WEEK"),
        F.col("a.AIRLINE_ID").alias("AIRLINE_ID"),
        F.col("a.FL_NUM").alias("FL_NUM"),
        F.col("a.TAIL_NUM").alias("TAIL_NUM"),
        F.col("a.DEST_AIRPORT_ID").alias("DEST_AIRPORT_ID"),
        F.col("a.CRS_Arr_Time_f").alias("CRS_Arr_Time_f"),
        F.col("b.ORIGIN_AIRPORT_ID").alias("ORIGIN_AIRPORT_ID"),
        F.col("b.CRS_Dep_Time_f").alias("CRS_Dep_Time_f"),
        (F.col("a.n_first") * F.col("b.n_second")).alias("n"),
    )


def leg_pairs(flights: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per ordered pair of input legs (a, b) that pair, repeats included.

    Works on raw flights or on the feature table (it reuses the hour columns
    when present).  Columns: a's airline, flight number, aircraft, destination
    and scheduled arrival hours; b's origin and scheduled departure hours.
    ``parts`` fixes the number of partitions.
    """
    groups = pair_groups(flights).select(*PAIR_COLUMNS, "n")
    return expand_copies(groups, parts).select(*PAIR_COLUMNS)


#: Where the number of partitions is fixed, a row moves as up to this many copies.
COPIES_MOVED_AS_ONE = 1000


def expand_copies(groups: DataFrame, parts: int | None = None) -> DataFrame:
    """Each row ``n`` times.

    In two steps of at most the square root of ``n`` each: a leg repeated
    50,000 times pairs with itself 2.5 billion times, far beyond what one array
    can hold, while two arrays of 50,000 numbers are small.  Between the steps
    the parts of large groups are dealt out evenly, so no task expands one alone.
    With ``parts`` they go to that many partitions; a task that has to write all
    copies then reads each distinct row about once.
    """
    side = F.ceil(F.sqrt("n"))
    if parts:
        side = F.greatest(side, F.lit(COPIES_MOVED_AS_ONE).cast("long"))
    blocks = groups.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, side)))
    return (
        (blocks.repartition(parts) if parts else blocks.hint("rebalance"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(side, F.col("n") - F.col("_from")))))
        .drop("_from", "_copy")
    )


def leg_pairs_rowwise(flights: DataFrame) -> DataFrame:
    """The same pairs as :func:`leg_pairs`, joined row by row without collapsing repeats.

    Kept as the plain form of the self-join; the collapsed plan is tested
    against it.
    """
    legs = _pairable(flights).select(
        *PAIR_KEYS,
        "ORIGIN_AIRPORT_ID",
        "DEST_AIRPORT_ID",
        clock_hours("CRS_ARR_TIME").alias("CRS_Arr_Time_f"),
        clock_hours("CRS_DEP_TIME").alias("CRS_Dep_Time_f"),
    )
    a, b = legs.alias("a"), legs.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in PAIR_KEYS]
    cond.append(F.col("a.CRS_Arr_Time_f") < F.col("b.CRS_Dep_Time_f"))
    return a.join(b, cond, "inner").select(
        F.col("a.AIRLINE_ID").alias("AIRLINE_ID"),
        F.col("a.FL_NUM").alias("FL_NUM"),
        F.col("a.TAIL_NUM").alias("TAIL_NUM"),
        F.col("a.DEST_AIRPORT_ID").alias("DEST_AIRPORT_ID"),
        F.col("a.CRS_Arr_Time_f").alias("CRS_Arr_Time_f"),
        F.col("b.ORIGIN_AIRPORT_ID").alias("ORIGIN_AIRPORT_ID"),
        F.col("b.CRS_Dep_Time_f").alias("CRS_Dep_Time_f"),
    )


def leg_pair_counts_by_airline(flights: DataFrame) -> DataFrame:
    """Per airline: pair rows the self-join yields and distinct pair rows, without expanding pairs."""
    groups = pair_groups(flights)
    per_value = groups.groupBy(*PAIR_COLUMNS).agg(F.sum("n").alias("n"))
    return per_value.groupBy("AIRLINE_ID").agg(
        F.sum("n").cast("long").alias("pairs"),
        F.count(F.lit(1)).alias("distinct_pairs"),
    )


AIRCRAFT_DAY = ["_date", "_tail"]
#: Order of an aircraft's legs within a day.
DEPARTURES = ["_dep", "AIRLINE_ID", "FL_NUM", "ORIGIN_AIRPORT_ID", "loaded_at"]


def _dated_legs(flights: DataFrame, by: list[str] = AIRCRAFT_DAY) -> DataFrame:
    """Distinct rows with a readable date and a registration, both normalised, partitioned by the columns ``by``.

    Adds the scheduled times as minutes of the day, ``_dep`` and ``_arr``.  Copies
    agree in every column, so rows that moved by ``by`` are made distinct where they
    arrive.  One sort, by ``by``, then :data:`DEPARTURES`, then the rest, brings copies
    together and serves windows over the same columns, so a task holds its rows once.
    """
    legs = (
        flights.withColumn("_date", flight_date("FL_DATE"))
        .withColumn("_tail", clean_tail("TAIL_NUM"))
        .where(F.col("_date").isNotNull() & F.col("_tail").isNotNull())
        .repartition(*by)
        .withColumns({"_dep": clock_minutes("CRS_DEP_TIME"), "_arr": clock_minutes("CRS_ARR_TIME")})
    )
    copies = Window.partitionBy(*dict.fromkeys([*by, *DEPARTURES, *legs.columns])).orderBy(by[0])
    return legs.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def leg_connections(flights: DataFrame) -> DataFrame:
    """Real connections: same date, airline, flight number and aircraft, the next leg leaving
    from the airport the first reached, after the first is due in (minutes of day).

    Only legs that share these keys with another one are joined, a small part of all.
    """
    keys = ["_date", "AIRLINE_ID", "FL_NUM", "_tail"]
    legs = (
        _dated_legs(flights, keys)
        .where(F.col("CRS_DEP_TIME").isNotNull() & F.col("CRS_ARR_TIME").isNotNull())
        .select(
            "_date",
            "AIRLINE_ID",
            "FL_NUM",
            "_tail",
            "ORIGIN_AIRPORT_ID",
            "DEST_AIRPORT_ID",
            "_arr",
            "_dep",
        )
        .withColumn("_legs", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .where("_legs > 1")
    )
    a, b = legs.alias("a"), legs.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys]
    cond += [
        F.col("a.DEST_AIRPORT_ID") == F.col("b.ORIGIN_AIRPORT_ID"),
        F.col("a._arr") < F.col("b._dep"),
    ]
    return a.join(b, cond, "inner").select(
        F.col("a._date").alias("FL_DATE"),
        F.col("a.AIRLINE_ID").alias("AIRLINE_ID"),
        F.col("a.FL_NUM").alias("FL_NUM"),
        F.col("a._tail").alias("TAIL_NUM"),
        F.col("a.ORIGIN_AIRPORT_ID").alias("FROM_AIRPORT_ID"),
        F.col("a.DEST_AIRPORT_ID").alias("VIA_AIRPORT_ID"),
        F.col("b.DEST_AIRPORT_ID").alias("TO_AIRPORT_ID"),
        F.col("a._arr").alias("ARR_MIN"),
        F.col("b._dep").alias("DEP_MIN"),
    )


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in departure order, with the ground time since the previous leg.

    The window is partitioned by (date, aircraft), so a partition holds one
    aircraft-day: a handful of legs however large the table grows.
    """
    legs = _dated_legs(flights)
    w = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*DEPARTURES)
    return legs.select(
        F.col("_date").alias("FL_DATE"),
        F.col("_tail").alias("TAIL_NUM"),
        F.row_number().over(w).alias("seq"),
        "AIRLINE_ID",
        "FL_NUM",
        "ORIGIN_AIRPORT_ID",
        "DEST_AIRPORT_ID",
        "loaded_at",
        F.lag("DEST_AIRPORT_ID").over(w).alias("prev_dest"),
        (F.col("_dep") - F.lag("_arr").over(w)).cast("int").alias("ground_min"),
    )


def aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Legs, scheduled block minutes and airlines per aircraft and day.

    The rows of an aircraft-day already lie together in order, so each is summed up
    where it lies and no table of all aircraft-days is built in memory.
    """
    day = Window.partitionBy(*AIRCRAFT_DAY)
    block = wrap_day_minutes(F.col("_arr") - F.col("_dep"))
    return (
        _dated_legs(flights)
        .select(
            F.col("_tail").alias("TAIL_NUM"),
            F.col("_date").alias("FL_DATE"),
            F.count(F.lit(1)).over(day).alias("legs"),
            F.sum(block).over(day).cast("long").alias("block_minutes"),
            F.size(F.collect_set("AIRLINE_ID").over(day)).cast("long").alias("airlines"),
            F.row_number().over(day.orderBy(*DEPARTURES)).alias("_leg"),
        )
        .where("_leg = 1")
        .drop("_leg")
    )


def turnaround_by_airport(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Scheduled ground time of aircraft turning at each airport: turns, minimum, median, 90th percentile.

    A turn is a rotation step whose previous leg arrived where this one
    leaves.  Percentiles come from the mergeable ``percentile_approx``
    summary (rank error about 1/accuracy), so the hub's many turns are
    summarised per task before the shuffle.
    """
    turns = aircraft_rotations(flights).where(
        (F.col("seq") > 1) & (F.col("prev_dest") == F.col("ORIGIN_AIRPORT_ID"))
    )
    q = F.percentile_approx("ground_min", [0.5, 0.9], accuracy)
    return (
        turns.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"))
        .agg(F.count(F.lit(1)).alias("turns"), F.min("ground_min").alias("min_ground"), q.alias("_q"))
        .select(
            "airport_id",
            "turns",
            "min_ground",
            F.col("_q")[0].cast("int").alias("p50_ground"),
            F.col("_q")[1].cast("int").alias("p90_ground"),
        )
    )


def delay_propagation_by_airport(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """How often a late inbound aircraft leaves late again, per airport where it turns.

    Legs of an aircraft-day are ordered as in :func:`aircraft_rotations`; a
    turn is a leg whose previous leg arrived at its origin.  The inbound
    delay is the previous leg's actual minus scheduled arrival, the outbound
    delay this leg's actual minus scheduled departure (both wrapped into
    [-720, 720) minutes).  Per airport: turns, turns with a known late
    inbound (more than ``late_minutes``), those that also left late, and the
    share that propagated.
    """
    from contrail.functions.clock import wrap_signed_minutes

    legs = _dated_legs(flights).withColumns(
        {
            "_in": wrap_signed_minutes(clock_minutes("ARR_TIME") - clock_minutes("CRS_ARR_TIME")),
            "_out": wrap_signed_minutes(clock_minutes("DEP_TIME") - clock_minutes("CRS_DEP_TIME")),
        }
    )
    w = Window.partitionBy(*AIRCRAFT_DAY).orderBy(*DEPARTURES)
    turns = legs.select(
        "ORIGIN_AIRPORT_ID",
        "_out",
        F.lag("DEST_AIRPORT_ID").over(w).alias("_prev_dest"),
        F.lag("_in").over(w).alias("_prev_in"),
    ).where(F.col("_prev_dest") == F.col("ORIGIN_AIRPORT_ID"))
    late_in = F.col("_prev_in") > late_minutes
    return (
        turns.groupBy(F.col("ORIGIN_AIRPORT_ID").alias("airport_id"))
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.count(F.when(late_in, 1)).alias("late_inbound"),
            F.count(F.when(late_in & (F.col("_out") > late_minutes), 1)).alias("propagated"),
        )
        .withColumn("propagation_rate", F.try_divide(F.col("propagated").cast("double"), F.col("late_inbound").cast("double")))
    )
