"""The batch preparation job: monthly flight CSV files in, leg pairs out as CSV.

1. Parse the files under the declared 22-field schema, once: files that start
   with a header (April files) lose line 1, the others hold only data.  The
   result is stored (:mod:`contrail.plans.loading`) and serves both outputs.
2. Pair the valid legs of all months, repeats kept (the self-join of
   :func:`contrail.operators.legs.leg_pairs`), and write the pairs as CSV with a
   header into a new folder; an existing output folder fails the job before
   anything is written.
3. Write every line that does not parse, with its file name, line number and
   text, to a quarantine folder.

A single output file suits local use only; the pairs are written in
parallel by default (``files=None``), and ``files=1`` adds one final
repartition so only the write itself is single-task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.operators.legs import leg_pairs
from contrail.plans.loading import load_flight_files
from contrail.session import new_work_path, path_exists
from contrail.sources.sinks import read_csv, write_csv

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("AIRLINE_ID", T.IntegerType()),
        T.StructField("FL_NUM", T.IntegerType()),
        T.StructField("TAIL_NUM", T.StringType()),
        T.StructField("DEST_AIRPORT_ID", T.IntegerType()),
        T.StructField("CRS_Arr_Time_f", T.FloatType()),
        T.StructField("ORIGIN_AIRPORT_ID", T.IntegerType()),
        T.StructField("CRS_Dep_Time_f", T.FloatType()),
    ]
)


@dataclass
class PreparedFlights:
    pairs_path: str
    quarantine_path: str | None


def prepare_flights(
    spark: SparkSession,
    header_paths: list[str],
    headerless_paths: list[str],
    pairs_path: str,
    quarantine_path: str | None = None,
    files: int | None = None,
) -> PreparedFlights:
    """Run the job; fails if an output folder exists."""
    for p in (pairs_path, quarantine_path):
        if p and path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")
    loaded = load_flight_files(spark, header_paths, headerless_paths, new_work_path(spark, "prepared-lines"))
    write_csv(leg_pairs(loaded.flights(), parts=files), pairs_path)
    if quarantine_path:
        write_csv(loaded.bad_lines(), quarantine_path)
    return PreparedFlights(pairs_path, quarantine_path)


def read_pairs(spark: SparkSession, pairs_path: str) -> DataFrame:
    return read_csv(spark, pairs_path, PAIR_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    )
    return read_csv(spark, quarantine_path, schema)
