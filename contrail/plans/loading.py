"""Parse flight file lines once, store the outcome of each, and serve every use from there.

A stored load keeps the typed rows of valid lines, the text of rejected ones
and, for every line, where it stood.  The flight rows, the table of bad lines and the
report all read that one result, so they always agree and no line is parsed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_FILE_SCHEMA
from contrail.session import new_work_path
from contrail.sources.flight_csv import fixed_splits, number_lines, parse_lines, recover_clock
from contrail.sources.tables import flight_lines

# Files whose name starts with an April month carry a header line.
APRIL_FILES = r"^\d{4}-04-"

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("text_key", T.BinaryType()),
        *[f for f in FLIGHT_FILE_SCHEMA.fields if f.name in FLIGHT_COLUMNS],
        T.StructField("outcome", T.StringType()),
    ]
)


@dataclass
class LoadedLines:
    """A load stored in the folder ``path``, by outcome: ``header``, ``loaded`` or ``rejected``."""

    spark: SparkSession
    path: str

    def _read(self) -> DataFrame:
        return self.spark.read.schema(LOAD_SCHEMA).parquet(self.path)

    def flights(self, with_file: bool = False) -> DataFrame:
        """Typed flight rows of the valid lines, repeats included; with ``src_file`` first if wanted."""
        names = [F.col("file_name").alias("src_file")] if with_file else []
        return self._read().where("outcome = 'loaded'").select(*names, *FLIGHT_COLUMNS)

    def bad_lines(self) -> DataFrame:
        """File name, line number and unchanged text of every rejected line."""
        return self._read().where("outcome = 'rejected'").select("file_name", "line_no", "line")

    def report(self) -> DataFrame:
        """Per file: its lines, and how many were the header, loaded, loaded though repeated, and rejected.

        Each distinct text of a file is counted before files are, so a text that
        fills a file is one row a task.
        """
        loaded = F.col("outcome") == "loaded"
        texts = self._read().groupBy("file_name", "text_key").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("outcome") == "header").alias("header_lines"),
            F.count_if(loaded).alias("loaded"),
            F.min(F.struct("line_no", loaded.cast("int").alias("loaded"))).alias("first"),
        )
        total = lambda c: F.sum(c).cast("long")
        return texts.groupBy("file_name").agg(
            total("lines").alias("lines"),
            total("header_lines").alias("header_lines"),
            total("loaded").alias("loaded"),
            total(F.when(F.col("loaded") > 0, F.col("loaded") - F.col("first.loaded")).otherwise(0)).alias("repeated"),
            total(F.col("lines") - F.col("header_lines") - F.col("loaded")).alias("rejected"),
        )


def load_lines(lines: DataFrame, path: str, has_header: Column) -> LoadedLines:
    """Parse ``lines`` (``file_name``, ``line_no``, ``line``) into the new folder ``path``.

    ``has_header`` is true for lines of files that start with a header: their
    line 1 is taken as such, whatever it holds.  Headers anywhere else, empty
    lines and lines that do not parse to a flight row are rejected.
    """
    parsed = parse_lines(lines)
    outcome = F.when(has_header & (F.col("line_no") == 1), "header").when(F.col("status") == "valid", "loaded").otherwise("rejected")
    found = parsed.withColumn("outcome", outcome)
    loaded = F.col("outcome") == "loaded"
    found.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        F.when(F.col("outcome") == "rejected", F.col("line")).alias("line"),
        F.unhex(F.md5("_text")).alias("text_key"),
        *[F.when(loaded, F.col(f"_p.{c}")).alias(c) for c in FLIGHT_COLUMNS],
        "outcome",
    ).write.partitionBy("outcome").parquet(path)
    return LoadedLines(lines.sparkSession, path)


def load_flight_files(spark: SparkSession, header_paths: list[str], headerless_paths: list[str], path: str) -> LoadedLines:
    """Load monthly CSV files, those that start with a header and those that do not, into the new folder ``path``."""
    parts = []
    with fixed_splits(spark):
        for paths, header in ((header_paths, True), (headerless_paths, False)):
            if paths:
                parts.append(number_lines(spark, paths).withColumn("has_header", F.lit(header)))
        if not parts:
            raise ValueError("no flight files given")
        return load_lines(parts[0] if len(parts) == 1 else parts[0].union(parts[1]), path, F.col("has_header"))


def file_load_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load the lines of all monthly files and account for every one."""
    lines = flight_lines(spark, tables_dir)
    return load_lines(lines, path or new_work_path(spark, "loaded-lines"), F.col("file_name").rlike(APRIL_FILES)).report()


def recover_bad_lines(spark: SparkSession, tables_dir: str, still_bad: str | None = None) -> DataFrame:
    """Flight rows restored from rejected lines; lines that stay bad go to the new folder ``still_bad``, unchanged."""
    lines = flight_lines(spark, tables_dir)
    loaded = load_lines(lines, new_work_path(spark, "loaded-lines"), F.col("file_name").rlike(APRIL_FILES))
    path = new_work_path(spark, "tried-lines")
    recover_clock(loaded.bad_lines()).write.parquet(path)
    tried = spark.read.parquet(path)
    tried.where("repaired is null").select("file_name", "line_no", "line").write.parquet(still_bad or new_work_path(spark, "still-bad-lines"))
    return tried.where("repaired is not null").drop("line")
