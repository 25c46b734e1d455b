"""Monthly flight CSV files.

A monthly file has 21 fields per line and a trailing comma (an empty 22nd
field).  April files start with a header line; May and June files do not.
Times are quoted HHMM text (``"0905"``), a missing value is blank or ``""``.

Two ways in, with one parsing rule (Spark's CSV parser under the declared
schema, ``PERMISSIVE`` mode with a corrupt-record column):

* :func:`read_flight_csv` - ``spark.read.csv`` over files, with or without a
  header; the typed rows of the valid lines.
* :func:`number_lines` + :func:`parse_lines` - the files read as text with
  every line's file and line number, so bad lines can be reported where they
  are.  Numbering is exact and needs no shuffle of the lines: a first pass
  counts the lines of every file split (``_metadata.file_block_start``), a
  running sum over those small per-split counts gives each split's first
  line number, and the second pass numbers lines within their split.  The
  first pass runs when the numbering is built (its small result is
  checkpointed); the second runs with the query that uses the lines.

A line is valid when it splits (quotes honoured, a trailing CR ignored) into
exactly 22 fields, the last empty, and the first 21 parse to their types.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from contrail.functions.clock import clock_minutes
from contrail.operators.lookups import broadcast_if_small
from contrail.schemas import (
    CORRUPT_FIELD,
    FLIGHT_COLUMNS,
    FLIGHT_FILE_SCHEMA,
    FLIGHT_HEADER_LINE,
    TRAILING_FIELD,
)

# Quotes are escaped by doubling them, as in RFC 4180.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}

PARSE_SCHEMA = T.StructType(FLIGHT_FILE_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])


def _valid_row(corrupt: Column, trailing: Column) -> Column:
    return corrupt.isNull() & trailing.isNull()


def _every_field_read() -> Column:
    """A condition that is always true but refers to all 22 fields.

    It keeps every field in the scan's required schema, so the parser
    converts (and validates) each one whatever the query projects; the
    optimizer cannot fold it away because it does not know the value range.
    """
    flags = [F.col(c).isNull().cast("int") for c in FLIGHT_COLUMNS + [TRAILING_FIELD]]
    return F.greatest(*flags) <= 1


def read_flight_csv_raw(spark: SparkSession, paths: str | list[str], header: bool) -> DataFrame:
    """Every parsed line with the corrupt-record and trailing columns and the source file name.

    The CSV reader converts only the columns a plan requires, so a malformed
    value in a column no later step reads would not mark its line corrupt.
    :func:`read_flight_csv` therefore makes its validity filter depend on
    every field (:func:`_every_field_read`).
    """
    df = spark.read.csv(paths, schema=PARSE_SCHEMA, header=header, enforceSchema=True, **CSV_OPTIONS)
    return df.withColumn("_file", F.col("_metadata.file_name"))


def read_flight_csv(spark: SparkSession, paths: str | list[str], header: bool, with_file: bool = False) -> DataFrame:
    """Typed flight rows of the valid lines of the files; the empty trailing field is dropped.

    ``header=True`` skips the first line of every file.  Empty lines are
    skipped by the reader.  With ``with_file`` a leading ``src_file`` column
    names the file each row came from.
    """
    raw = read_flight_csv_raw(spark, paths, header)
    valid = raw.where(_valid_row(F.col(CORRUPT_FIELD), F.col(TRAILING_FIELD)) & _every_field_read())
    cols = ([F.col("_file").alias("src_file")] if with_file else []) + [F.col(c) for c in FLIGHT_COLUMNS]
    return valid.select(*cols)


def read_flight_files(
    spark: SparkSession, header_paths: list[str], headerless_paths: list[str], with_file: bool = False
) -> DataFrame:
    """Files with a header and files without, read separately and combined by column position.

    Reading both kinds with one ``header`` setting would either drop a data
    line of every headerless file or keep every header as a bad line.
    """
    parts = []
    if header_paths:
        parts.append(read_flight_csv(spark, header_paths, header=True, with_file=with_file))
    if headerless_paths:
        parts.append(read_flight_csv(spark, headerless_paths, header=False, with_file=with_file))
    if not parts:
        raise ValueError("no flight files given")
    return union_by_position(parts)


def union_by_position(tables: list[DataFrame]) -> DataFrame:
    """Concatenate tables by column position, keeping every row and the first table's names."""
    return reduce(DataFrame.union, tables)


# ---------------------------------------------------------------------------
# Numbered lines and line classification


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text lines with the file split each came from and a per-task increasing id."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_block_length").alias("_len"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def number_scanned_lines(scan: DataFrame) -> DataFrame:
    """Line numbers for a scan made by :func:`scan_lines` (or the same columns from a file stream).

    Within one task a split's lines are consecutive and in file order, so a
    line's number is its id minus the split's first id, plus the lines of
    the file's earlier splits.  Only the per-split counts are aggregated and
    windowed; the lines themselves are never shuffled.

    The two passes must split the files the same way (same file-scan
    settings); a line whose split was not counted, or whose position falls
    outside its split's count, fails the job instead of being misnumbered.
    """
    keys = ["_path", "_block", "_len"]
    blocks = scan.groupBy(*keys).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *keys, "_first", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per file split (a path and a few numbers): materialised once,
    # then broadcast while it stays under a million splits.
    numbered = scan.join(broadcast_if_small(offsets, max_rows=1_000_000, materialize=True), keys, "left")
    index = F.col("_id") - F.col("_first")
    consistent = F.col("_first").isNotNull() & (index >= 0) & (index < F.col("_n"))
    line_no = F.when(consistent, index + F.col("_before") + 1).otherwise(
        F.raise_error(F.lit("file splits differ between the counting and numbering passes"))
    )
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "line")


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Cut files the same way in every scan inside the block, even if executors join or leave.

    File splits otherwise follow the current number of cores.
    """
    setting = "spark.sql.files.minPartitionNum"
    open_ = spark.conf.get(setting, None) is None
    if open_:
        spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if open_:
            spark.conf.unset(setting)


def number_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file_name, line_no, line) for every line of the files, empty lines included.

    ``line`` comes without its line end, LF or CRLF.  Where executors may join or
    leave, call this and use the result inside :func:`fixed_splits`.
    """
    return number_scanned_lines(scan_lines(spark, paths))


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Append ``_text`` (line without its CR), the parsed struct ``_p`` and ``status``.

    status is 'header' for the header text, 'empty' for an empty line,
    'valid' for a line that parses to a flight row, 'bad' otherwise.
    """
    text = _strip_cr(F.col(line_col))
    parsed = F.from_csv(text, PARSE_SCHEMA.simpleString(), CSV_OPTIONS)
    out = lines.withColumns({"_text": text}).withColumn("_p", parsed)
    valid = _valid_row(F.col(f"_p.{CORRUPT_FIELD}"), F.col(f"_p.{TRAILING_FIELD}"))
    status = (
        F.when(F.col("_text") == FLIGHT_HEADER_LINE, "header")
        .when(F.col("_text") == "", "empty")
        .when(valid, "valid")
        .otherwise("bad")
    )
    return out.withColumn("status", status)


def classify_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, status) for every line."""
    return parse_lines(lines).select("file_name", "line_no", "status")


def lines_to_rows(lines: DataFrame, header_files: Column | None = None, with_file: bool = False) -> DataFrame:
    """Typed flight rows of the valid data lines, in the manner of the CSV reader.

    ``header_files`` is a condition on the line columns that is true for
    files that start with a header; line 1 of those files is skipped
    whatever it holds, as ``header=True`` does.
    """
    parsed = parse_lines(lines)
    if header_files is not None:
        parsed = parsed.where(~(header_files & (F.col("line_no") == 1)))
    cols = ([F.col("file_name").alias("src_file")] if with_file else []) + [
        F.col(f"_p.{c}").alias(c) for c in FLIGHT_COLUMNS
    ]
    data = parsed.where(F.col("status") != "empty")
    return data.where(F.col("status") == "valid").select(*cols)


def bad_lines(lines: DataFrame, header_files: Column | None = None) -> DataFrame:
    """(file_name, line_no, line) of every line that is neither data nor an expected header; empty lines too."""
    parsed = parse_lines(lines)
    if header_files is not None:
        parsed = parsed.where(~(header_files & (F.col("line_no") == 1)))
    return parsed.where(F.col("status").isin("bad", "empty", "header")).select("file_name", "line_no", "line")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of lines that are bad or empty (headers and data pass)."""
    return parse_lines(lines).where(F.col("status").isin("bad", "empty")).select("file_name", "line_no", "line")


# ---------------------------------------------------------------------------
# Repair

# Leaving the gate plus taxiing out is take-off; landing plus taxiing in is arrival.
CLOCK_SUMS = [("DEP_TIME", "TAXI_OUT", "WHEELS_OFF"), ("WHEELS_ON", "TAXI_IN", "ARR_TIME")]


def _split_fields(text: Column, width: int) -> Column:
    """The fields of a CSV line as strings ``c0``, ``c1``...; the corrupt-record field is set unless there are ``width``."""
    schema = ", ".join([f"c{i} string" for i in range(width)] + [f"{CORRUPT_FIELD} string"])
    return F.from_csv(text, schema, CSV_OPTIONS)


def recover_clock(bad: DataFrame) -> DataFrame:
    """Add to rejected lines (``file_name``, ``line_no``, ``line``) the flight row that each stands for, where it can be told.

    That is so if a single field is unreadable, and it is a clock time or taxi
    time that follows from two others of the line: ``repaired`` names it.
    Elsewhere ``repaired`` and the flight columns are NULL.  Clock times are
    restored as 1 to 2400.
    """
    types = {f.name: f.dataType.simpleString() for f in FLIGHT_FILE_SCHEMA.fields if f.name in FLIGHT_COLUMNS}
    split = bad.withColumn("f", _split_fields(_strip_cr(F.col("line")), len(FLIGHT_COLUMNS) + 1))
    text = {c: F.when(F.col(f"f.c{i}") != "", F.col(f"f.c{i}")) for i, c in enumerate(FLIGHT_COLUMNS)}
    read = split.select("*", *[text[c].try_cast(kind).alias(c) for c, kind in types.items()])
    unreadable = F.filter(F.array(*[F.when(text[c].isNotNull() & F.col(c).isNull(), c) for c in FLIGHT_COLUMNS]), lambda c: c.isNotNull())
    whole = F.col(f"f.{CORRUPT_FIELD}").isNull() & F.coalesce(F.col(f"f.c{len(FLIGHT_COLUMNS)}") == "", F.lit(True)) & (F.size(unreadable) == 1)
    read = read.select("file_name", "line_no", "line", *FLIGHT_COLUMNS, F.when(whole, unreadable[0]).alias("broken"))

    clocks = [c for start, _, end in CLOCK_SUMS for c in (start, end)]
    rolling = [c for _, c, _ in CLOCK_SUMS]
    usable = {c: F.when(F.col(c).between(0, 2400) & (F.col(c) % 100 < 60), clock_minutes(c)).alias(f"{c}_min") for c in clocks}
    usable |= {c: F.when((F.col(c) >= 0) & (F.col(c) == F.floor(c)), F.col(c)).alias(f"{c}_min") for c in rolling}
    sums = {}
    for start, taxi, end in CLOCK_SUMS:
        sums |= {start: F.expr(f"{end}_min - {taxi}_min"), taxi: F.expr(f"{end}_min - {start}_min"), end: F.expr(f"{start}_min + {taxi}_min")}
    # The one value to restore, in minutes of the day; NULL if it does not follow.
    missing = F.coalesce(*[F.when(F.col("broken") == c, total) for c, total in sums.items()])
    found = read.select("*", *usable.values()).withColumn("minute", F.pmod(missing, F.lit(1440)).cast("int"))
    found = found.withColumn("clock", F.when(F.col("minute") == 0, 2400).otherwise(F.floor(F.col("minute") / 60) * 100 + F.col("minute") % 60).cast("int"))
    value = {c: F.when(F.col("broken") == c, F.col("minute" if c in rolling else "clock")).otherwise(F.col(c)) for c in sums}
    row = F.when(F.col("minute").isNotNull(), F.struct(F.col("broken").alias("repaired"), *[value.get(c, F.col(c)).cast(types[c]).alias(c) for c in FLIGHT_COLUMNS]))
    return found.select("file_name", "line_no", row.alias("row"), "line").select("file_name", "line_no", "row.*", "line")


# ---------------------------------------------------------------------------
# Schema inference


def _all_match(value: Column, ok: Column) -> Column:
    """True when every non-empty value satisfies ``ok`` (and there is at least one)."""
    present = value.isNotNull() & (value != "")
    return F.bool_and(F.when(present, ok))


def read_header(spark: SparkSession, path: str) -> str:
    """The first line of one file; nothing else of it is read."""
    return spark.read.text(path).first()[0]


def infer_line_schema(lines: DataFrame, header_line: str) -> DataFrame:
    """Column types of CSV data lines, inferred in one distributed aggregation.

    Only lines that split into exactly as many fields as the header are
    considered.  For each position the type is the first of int, bigint,
    double, date (all ``YYYY-MM-DD``) and string that holds every non-empty
    value (quotes removed); a position without values is string.  Returns
    (position, name, type); an empty header name becomes ``_c<position>``.
    """
    names = header_line.rstrip("\r").split(",")
    width = len(names)
    schema = T.StructType(
        [T.StructField(f"c{i}", T.StringType(), True) for i in range(width)]
        + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
    )
    text = _strip_cr(F.col("line"))
    parsed = lines.select(text.alias("_text"), F.from_csv(text, schema.simpleString(), CSV_OPTIONS).alias("p"))
    well_formed = parsed.where(F.col(f"p.{CORRUPT_FIELD}").isNull() & (F.col("_text") != ""))
    checks = []
    for i in range(width):
        v = F.col(f"p.c{i}")
        checks += [
            _all_match(v, v.try_cast("int").isNotNull()).alias(f"int{i}"),
            _all_match(v, v.try_cast("bigint").isNotNull()).alias(f"bigint{i}"),
            _all_match(v, v.try_cast("double").isNotNull()).alias(f"double{i}"),
            _all_match(v, v.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()).alias(
                f"date{i}"
            ),
        ]
    flags = well_formed.agg(*checks)
    rows = []
    for i, name in enumerate(names):
        kind = (
            F.when(F.col(f"int{i}"), "int")
            .when(F.col(f"bigint{i}"), "bigint")
            .when(F.col(f"double{i}"), "double")
            .when(F.col(f"date{i}"), "date")
            .otherwise("string")
        )
        rows.append(
            F.struct(F.lit(i).alias("position"), F.lit(name if name else f"_c{i}").alias("name"), kind.alias("type"))
        )
    return flags.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------------------
# Lookups


def read_lookup_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A code lookup file: header ``Code,Description``, quoted values, CRLF line ends."""
    return spark.read.csv(paths, schema="Code INT, Description STRING", header=True, quote='"', escape='"', mode="FAILFAST")
