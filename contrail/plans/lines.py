"""Runners over the raw line table of the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.flight_csv import classify_lines
from contrail.sources.tables import flight_lines


def validate_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line classed as header, empty, valid or bad, with its file and line number."""
    return classify_lines(flight_lines(spark, tables_dir))
