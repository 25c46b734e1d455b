"""Jobs that save tables: CSV exports, the single-file pair export, the labelled analysis table.

Each job writes into a new folder (an existing folder fails the write before
anything is written) and returns what it wrote, read back, so the output can
be checked against what was meant to be written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.features import flight_features
from contrail.operators.legs import leg_pairs
from contrail.operators.lookups import label_all
from contrail.plans.prepare import PAIR_SCHEMA
from contrail.schemas import FLIGHT_TABLE_SCHEMA
from contrail.session import new_work_path
from contrail.sources.sinks import data_files, read_csv, write_csv
from contrail.sources.tables import flights, lookup

FEATURE_SCHEMA = T.StructType(
    FLIGHT_TABLE_SCHEMA.fields
    + [T.StructField(c, T.FloatType()) for c in ["CRS_Dep_Time_f", "Dep_Time_f", "CRS_Arr_Time_f", "Arr_Time_f", "CRS_Total_Time", "Actual_Total_Time"]]
    + [T.StructField("late", T.IntegerType()), T.StructField("longerTT", T.IntegerType())]
)


def csv_round_trip(spark: SparkSession, df: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back with ``schema``.

    A second write to the same folder must be refused; if it were not, the
    job raises rather than return a mixed folder.
    """
    write_csv(df, path)
    try:
        write_csv(df, path)
    except Exception as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
            raise
    else:
        raise RuntimeError(f"writing into the existing folder {path} was not refused")
    return read_csv(spark, path, schema)


def csv_sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flight rows through a CSV folder and back."""
    return csv_round_trip(spark, flights(spark, tables_dir), FLIGHT_TABLE_SCHEMA, new_work_path(spark, "flights-csv"))


def save_flight_features(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The feature table saved as CSV, one subfolder per flight month, read back."""
    path = path or new_work_path(spark, "flight-features-csv")
    write_csv(flight_features(flights(spark, tables_dir)), path, partition_by=["MONTH"])
    return read_csv(spark, path, FEATURE_SCHEMA)


def describe_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """(files, lines, header) of a CSV output folder: data files, text lines, the first line."""
    files = data_files(spark, path)
    text = spark.read.text(path)
    stats = text.agg(F.count(F.lit(1)).alias("lines")).first()
    first = text.limit(1).collect()
    header = first[0][0] if first else None
    return spark.createDataFrame(
        [(len(files), stats["lines"], header)], "files bigint, lines bigint, header string"
    )


def single_file_pairs(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The leg pairs written as exactly one CSV file with a header; describes the folder."""
    path = path or new_work_path(spark, "leg-pairs-csv")
    write_csv(leg_pairs(flights(spark, tables_dir), parts=1), path)
    return describe_csv_folder(spark, path)


def labeled_features_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The analysis table (features plus every label) written as Parquet partitioned by MONTH, read back."""
    path = path or new_work_path(spark, "flight-features-labeled")
    table = label_all(
        flight_features(flights(spark, tables_dir)),
        *[lookup(spark, tables_dir, n) for n in ("weekday_codes", "month_codes", "quarter_codes", "airline_codes", "airport_codes")],
    )
    columns = table.columns
    table.write.mode("errorifexists").partitionBy("MONTH").parquet(path)
    return spark.read.parquet(path).select(*columns)
