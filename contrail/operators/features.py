"""The derived flight columns: clock hours, trip durations, lateness flags.

``flight_features`` appends eight columns to every leg and never changes the
row count.  The columns are native expressions, so Catalyst folds the three
dependency levels into one projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import clock_hours, elapsed_hours, exceeds_flag

HOUR_COLUMNS = {
    "CRS_Dep_Time_f": "CRS_DEP_TIME",
    "Dep_Time_f": "DEP_TIME",
    "CRS_Arr_Time_f": "CRS_ARR_TIME",
    "Arr_Time_f": "ARR_TIME",
}

FEATURE_COLUMNS = [
    "CRS_Dep_Time_f",
    "Dep_Time_f",
    "CRS_Arr_Time_f",
    "Arr_Time_f",
    "CRS_Total_Time",
    "Actual_Total_Time",
    "late",
    "longerTT",
]

DURATION_COLUMNS = FEATURE_COLUMNS[:6]


def with_clock_hours(df: DataFrame) -> DataFrame:
    """Append the four float32 hour columns of the scheduled and actual times."""
    return df.withColumns({name: clock_hours(src) for name, src in HOUR_COLUMNS.items()})


def with_durations(df: DataFrame) -> DataFrame:
    """Append scheduled and actual trip durations (arrival minus departure, float32)."""
    return df.withColumns(
        {
            "CRS_Total_Time": elapsed_hours("CRS_Dep_Time_f", "CRS_Arr_Time_f"),
            "Actual_Total_Time": elapsed_hours("Dep_Time_f", "Arr_Time_f"),
        }
    )


def with_flags(df: DataFrame) -> DataFrame:
    """Append ``late`` (arrived after schedule) and ``longerTT`` (trip took longer than planned)."""
    return df.withColumns(
        {
            "late": exceeds_flag("CRS_Arr_Time_f", "Arr_Time_f"),
            "longerTT": exceeds_flag("CRS_Total_Time", "Actual_Total_Time"),
        }
    )


def flight_features(flights: DataFrame) -> DataFrame:
    """Every input column unchanged, then the eight derived columns in their fixed order."""
    return flights.transform(with_clock_hours).transform(with_durations).transform(with_flags)


def late_flag(df: DataFrame) -> DataFrame:
    """Append only ``late`` (1, 0 or NULL) without keeping the intermediate hour columns."""
    return df.withColumn("late", exceeds_flag(clock_hours("CRS_ARR_TIME"), clock_hours("ARR_TIME")))


def clock_to_hours(flights: DataFrame) -> DataFrame:
    """Every HHMM clock column of each leg converted to float32 hours."""
    return flights.select(
        "CRS_DEP_TIME",
        clock_hours("CRS_DEP_TIME").alias("CRS_Dep_Time_f"),
        clock_hours("DEP_TIME").alias("Dep_Time_f"),
        clock_hours("WHEELS_OFF").alias("Wheels_Off_f"),
        clock_hours("WHEELS_ON").alias("Wheels_On_f"),
        clock_hours("CRS_ARR_TIME").alias("CRS_Arr_Time_f"),
        clock_hours("ARR_TIME").alias("Arr_Time_f"),
    )


def departure_hours_preview(flights: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` legs with their scheduled departure next to its value in hours.

    No ordering is imposed, as in an exploratory preview; the limit is pushed
    below the projection so only a few rows are read.
    """
    return flights.select("CRS_DEP_TIME", clock_hours("CRS_DEP_TIME").alias("CRS_Dep_Time_f")).limit(n)


def departure_hours(flights: DataFrame) -> DataFrame:
    """Every leg's scheduled departure next to its value in hours."""
    return flights.select("CRS_DEP_TIME", clock_hours("CRS_DEP_TIME").alias("CRS_Dep_Time_f"))


def apply_scalar_udf(df: DataFrame, name: str, fn, return_type, *columns: str, vectorized: bool = True) -> DataFrame:
    """Append ``fn(*columns)`` as column ``name`` for a caller's own per-row logic.

    With ``vectorized`` (the default) ``fn`` receives pandas Series and runs on
    Arrow batches; otherwise it is a plain Python function of scalars, still
    shipped to executors with Arrow.  Built-in expressions stay preferable.
    """
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))
