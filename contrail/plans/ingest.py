"""Exactly-once loading of monthly flight CSV files into a typed, month-partitioned table.

The landing folder is read as a file stream of text lines.  The stream's
checkpoint records which files were taken, so a file is loaded once however
often the job runs; every micro-batch writes its rows and its quarantined
lines into partitions of its own (``batch=<id>``) with dynamic partition
overwrite, so a batch replayed after a stop replaces its partial output
instead of duplicating it.

Within a batch the lines are numbered exactly (file splits counted, no shuffle
of lines), parsed with the declared 22-field schema, header lines of header
files skipped, valid rows written partitioned by ``MONTH`` and bad lines
written with file name, line number and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.loading import APRIL_FILES
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_TABLE_SCHEMA
from contrail.sources.flight_csv import bad_lines, lines_to_rows, number_scanned_lines
from contrail.streaming.jobs import LINE_SCHEMA, overwrite_batch, run_available


def ingest_flight_files(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    header_files: str = APRIL_FILES,
    files_per_batch: int = 8,
    wait: bool = True,
):
    """Load every new file of ``landing`` into ``table`` and bad lines into ``quarantine``."""
    stream = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_block_length").alias("_len"),
            F.col("value").alias("line"),
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        scanned = batch.withColumn("_id", F.monotonically_increasing_id()).persist()
        lines = number_scanned_lines(scanned).withColumn("has_header", F.col("file_name").rlike(header_files))
        rows = lines_to_rows(lines, header_files=F.col("has_header"), with_file=True)
        overwrite_batch(rows, table, batch_id, partition_by=["MONTH"])
        overwrite_batch(bad_lines(lines, header_files=F.col("has_header")), quarantine, batch_id)
        scanned.unpersist()

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query) if wait else query


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table: source file name, then the 21 flight fields.  Without any row yet, it is empty."""
    fields = T.StructType([f for f in FLIGHT_TABLE_SCHEMA.fields if f.name != "loaded_at"])
    return spark.read.schema(fields).parquet(table).select("src_file", *FLIGHT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The bad lines with their file and line number; empty where no line was bad."""
    return spark.read.schema(LINE_SCHEMA).parquet(quarantine).select("file_name", "line_no", "line")
