"""Runners for the reports: each reads the tables it needs from ``tables_dir`` and returns a DataFrame.

Nothing is collected: the caller decides whether to show, save or stream the
result.  Scans read only the columns a report uses (Parquet column pruning)
and filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import (
    airport_flow, cleaning, features, graph, legs, lookups, models, punctuality, quality, rates, routes, sketches, summaries, timetable,
)
from contrail.sources.tables import flights, lookup


def _f(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights(spark, tables_dir)


# Derived columns and leg pairs ------------------------------------------------


def flight_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.flight_features(_f(spark, tables_dir))


def clock_to_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.clock_to_hours(_f(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return features.departure_hours_preview(_f(spark, tables_dir), n)


def leg_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.leg_pairs(_f(spark, tables_dir))


def leg_pair_counts_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.leg_pair_counts_by_airline(_f(spark, tables_dir))


def turnaround_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.turnaround_by_airport(_f(spark, tables_dir))


def delay_propagation_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.delay_propagation_by_airport(_f(spark, tables_dir))


def flight_number_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.flight_number_reliability(_f(spark, tables_dir))


def leg_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.leg_connections(_f(spark, tables_dir))


def aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.aircraft_rotations(_f(spark, tables_dir))


def aircraft_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.aircraft_utilization(_f(spark, tables_dir))


# Lookups ------------------------------------------------------------------------


def label_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.label_weekday(_f(spark, tables_dir), lookup(spark, tables_dir, "weekday_codes"))


def label_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.label_month(_f(spark, tables_dir), lookup(spark, tables_dir, "month_codes"))


def label_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.label_quarter(_f(spark, tables_dir), lookup(spark, tables_dir, "quarter_codes"))


def labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with weekday, month, quarter, airline and airport labels."""
    return lookups.label_all(
        features.flight_features(_f(spark, tables_dir)),
        *[lookup(spark, tables_dir, n) for n in ("weekday_codes", "month_codes", "quarter_codes", "airline_codes", "airport_codes")],
    )


def unknown_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.unknown_codes(
        _f(spark, tables_dir),
        *[lookup(spark, tables_dir, n) for n in ("weekday_codes", "month_codes", "quarter_codes", "airline_codes", "airport_codes")],
    )


def carrier_code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.carrier_code_consistency(_f(spark, tables_dir), lookup(spark, tables_dir, "airline_codes"))


# Keyed counts and summaries -------------------------------------------------------


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.count_by_key(_f(spark, tables_dir))


def key_value_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.key_value_pairs(_f(spark, tables_dir))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.sum_by_key(summaries.key_value_pairs(_f(spark, tables_dir)))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.describe_durations(_f(spark, tables_dir))


def describe_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.describe_durations_by_airline(_f(spark, tables_dir))


# Lateness and traffic -------------------------------------------------------------


def late_rate_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_rate_by_airline(_f(spark, tables_dir)).select(
        "AIRLINE_ID", "flights", "known", "late_flights", "late_rate"
    )


def late_rate_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_rate_by_weekday(_f(spark, tables_dir), lookup(spark, tables_dir, "weekday_codes"))


def late_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_rate_by_month(_f(spark, tables_dir), lookup(spark, tables_dir, "month_codes"))


def late_rate_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_rate_by_origin(_f(spark, tables_dir), lookup(spark, tables_dir, "airport_codes"))


def overnight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.overnight_legs(_f(spark, tables_dir))


def month_over_month_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.month_over_month_by_airline(_f(spark, tables_dir))


def airline_late_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.airline_late_rank_by_month(_f(spark, tables_dir))


def airline_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.airline_share_by_month(_f(spark, tables_dir))


def cancellations_by_airline_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.cancellations_by_airline_month(_f(spark, tables_dir))


def airline_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.airline_month_pivot(_f(spark, tables_dir))


def airline_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.airline_month_rollup(_f(spark, tables_dir))


def weekday_hour_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.weekday_hour_cube(_f(spark, tables_dir))


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.hourly_departure_profile(_f(spark, tables_dir))


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.distance_histogram(_f(spark, tables_dir))


def arrival_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.arrival_delay_histogram(_f(spark, tables_dir))


def daily_late_rate_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.daily_late_rate_moving_average(_f(spark, tables_dir))


def cumulative_flights_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.cumulative_flights_by_airline(_f(spark, tables_dir))


# Airports and routes -----------------------------------------------------------------


def route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_performance(_f(spark, tables_dir))


def busiest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.busiest_airports(_f(spark, tables_dir), lookup(spark, tables_dir, "airport_codes"))


def airport_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.airport_degree(_f(spark, tables_dir))


def airport_daily_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.airport_daily_departures(_f(spark, tables_dir))


def taxi_out_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.taxi_out_by_origin(_f(spark, tables_dir))


def schedule_padding_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.schedule_padding_by_route(_f(spark, tables_dir))


def block_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.block_speed_outliers(_f(spark, tables_dir))


def top_routes_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.top_routes_by_airline(_f(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.heavy_routes(_f(spark, tables_dir), 0.01)


def route_distance_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_distance_consistency(_f(spark, tables_dir))


def top_late_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.top_late_tails(_f(spark, tables_dir))


# Network ------------------------------------------------------------------------------


def airport_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.reachability(_f(spark, tables_dir))


def route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(_f(spark, tables_dir))


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.traffic_rank(_f(spark, tables_dir))


# Delivery audits and clean-up -----------------------------------------------------------


def dedupe_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_flights(_f(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_f(spark, tables_dir))


def normalize_tail_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_tail_numbers(_f(spark, tables_dir))


def tail_airline_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tail_airline_conflicts(_f(spark, tables_dir))


def calendar_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.calendar_code_check(_f(spark, tables_dir))


def invalid_clock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_clock_report(_f(spark, tables_dir))


def null_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile_by_file(_f(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_delivery_report(_f(spark, tables_dir))


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delivery_completeness(_f(spark, tables_dir))


# Between legs, and lateness against earlier days -------------------------------------------


def taxi_out_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_flow.taxi_out_by_queue(_f(spark, tables_dir))


def one_stop_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_flow.one_stop_connections(_f(spark, tables_dir))


def connection_risk_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_flow.connection_risk_by_hub(_f(spark, tables_dir))


def leg_recent_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.leg_recent_punctuality(_f(spark, tables_dir))


def airline_late_rate_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.airline_late_rate_matched(cleaning.clean_flights(_f(spark, tables_dir)))


def late_arrivals_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return punctuality.late_arrivals_forecast(cleaning.clean_flights(_f(spark, tables_dir)))


def flight_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.flight_timetable(cleaning.clean_flights(_f(spark, tables_dir)))


# Approximate and sampled -----------------------------------------------------------------


def approx_distinct_tails_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_tails_by_airline(_f(spark, tables_dir))


def approx_delay_quantiles_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_delay_quantiles_by_airline(_f(spark, tables_dir))


def sample_flights_by_airline(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    return sketches.sample_legs(_f(spark, tables_dir), 0.01, seed)


# Models ------------------------------------------------------------------------------------


def late_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.late_classifier(_f(spark, tables_dir))


def arrival_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.arrival_delay_regression(_f(spark, tables_dir))


# Building blocks on their own ------------------------------------------------------------

CLOCK_AND_TAXI = ["CRS_DEP_TIME", "DEP_TIME", "TAXI_OUT", "WHEELS_OFF", "WHEELS_ON", "TAXI_IN", "CRS_ARR_TIME", "ARR_TIME"]


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clock and taxi columns of every leg, in the given order (a pruned Parquet scan)."""
    return _f(spark, tables_dir).select(*CLOCK_AND_TAXI)


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg with one appended derived column: the scheduled departure in hours."""
    from contrail.functions.clock import clock_hours

    return _f(spark, tables_dir).withColumn("CRS_Dep_Time_f", clock_hours("CRS_DEP_TIME"))


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leg pairs through aliased table references, joined row by row."""
    return legs.leg_pairs_rowwise(_f(spark, tables_dir))


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs whose scheduled arrival clock (in hours) is before their scheduled departure clock."""
    from pyspark.sql import functions as F

    f = features.with_clock_hours(_f(spark, tables_dir))
    return f.where(F.col("CRS_Arr_Time_f") < F.col("CRS_Dep_Time_f")).select(
        "FL_DATE", "AIRLINE_ID", "FL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "CRS_Dep_Time_f", "CRS_Arr_Time_f"
    )


def elapsed_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled and actual trip durations of every leg, arrival minus departure in float32."""
    f = features.flight_features(_f(spark, tables_dir))
    return f.select("CRS_Dep_Time_f", "CRS_Arr_Time_f", "CRS_Total_Time", "Dep_Time_f", "Arr_Time_f", "Actual_Total_Time")


def late_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg's scheduled and actual arrival hours and its late flag."""
    f = features.flight_features(_f(spark, tables_dir))
    return f.select("CRS_Arr_Time_f", "Arr_Time_f", "late")


def longer_trip_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg's scheduled and actual durations and its longer-trip flag."""
    f = features.flight_features(_f(spark, tables_dir))
    return f.select("CRS_Total_Time", "Actual_Total_Time", "longerTT")


def apply_scalar_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function applied to every leg through an Arrow-batched pandas UDF.

    The function is defined inside the runner so it travels to the Python
    workers by value, without the package having to be installed there.
    """
    from pyspark.sql import types as T

    def minutes_of_day(hhmm):
        """HHMM values (a pandas Series) to minutes of the day."""
        return (hhmm // 100) * 60 + hhmm % 100

    df = _f(spark, tables_dir).select("CRS_DEP_TIME")
    return features.apply_scalar_udf(df, "CRS_Dep_Minutes", minutes_of_day, T.LongType(), "CRS_DEP_TIME")
