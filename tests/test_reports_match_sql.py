"""Every report against its reference SQL, run by DuckDB over the same Parquet tables."""

import pytest

import frames
from contrail.plans import clean_table, deliveries, lines, loading, reports, saved, sql_views

RUNNERS = {
    "flight_features_labeled": saved.labeled_features_table,
    "save_flight_features": saved.save_flight_features,
    "csv_sink_roundtrip": saved.csv_sink_roundtrip,
    "csv_sink_single_file": saved.single_file_pairs,
    "sql_over_views": sql_views.sql_over_views,
    "validate_flight_lines": lines.validate_flight_lines,
    "clean_flights": clean_table.build_clean_flights,
    "file_load_report": loading.file_load_report,
    "recover_bad_lines": loading.recover_bad_lines,
    "leg_history": clean_table.build_leg_history,
    "published_late_rates": deliveries.published_late_rates,
    "merge_monthly_deliveries": deliveries.merge_monthly_deliveries,
    "upsert_flight_corrections": deliveries.upsert_flight_corrections,
    "group_then_sum": reports.sum_by_key,
    "reduce_by_key": reports.sum_by_key,
}


def runner(name):
    return RUNNERS.get(name) or getattr(reports, name)


NAMES = frames.sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, name):
    tables = frames.tables_dir("sf0.01")
    want = frames.duck(tables).sql(frames.oracle_sql(name)).fetchall()
    frames.assert_same_rows(runner(name)(spark, tables), want)


ODD = [
    "flight_features",
    "leg_pairs",
    "leg_pair_counts_by_airline",
    "leg_connections",
    "aircraft_rotations",
    "aircraft_utilization",
    "duplicate_key_report",
    "upsert_flight_corrections",
    "merge_monthly_deliveries",
    "clean_flights",
    "delivery_completeness",
    "file_load_report",
    "leg_history",
    "published_late_rates",
    "recover_bad_lines",
    "flight_timetable",
    "airline_late_rate_matched",
    "taxi_out_by_queue",
    "one_stop_connections",
    "connection_risk_by_hub",
    "leg_recent_punctuality",
    "dedupe_flights",
    "calendar_code_check",
    "null_profile_by_file",
    "late_rate_by_weekday",
    "unknown_code_report",
    "normalize_tail_numbers",
    "airline_month_rollup",
    "weekday_hour_cube",
    "validate_flight_lines",
]
