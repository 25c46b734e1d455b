"""Streaming jobs over landing folders of monthly deliveries.

Sources are file streams: a folder of flight files (Parquet, the flight table
schema) or of raw line files.  Files are taken in arrival order, a bounded
number per micro-batch.  Every job keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off and a file is never processed
twice.

Sinks are exactly-once in one of two ways:

* Spark's file sink (append), whose commit log ignores a replayed batch; or
* ``foreachBatch`` writing each batch into its own ``batch=<id>`` partition
  with dynamic partition overwrite, so replaying a batch after a failure
  replaces that batch's output instead of adding to it.

``run_available`` processes everything that has arrived and stops, which is
how a scheduled job runs; ``start`` with a processing-time trigger keeps a job
running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.features import flight_features, late_flag
from contrail.operators.legs import PAIR_COLUMNS, collapsed_legs, expand_copies, join_pair_sides, pair_sides
from contrail.schemas import FLIGHT_TABLE_COLUMNS, FLIGHT_TABLE_SCHEMA
from contrail.session import file_system, path_exists
from contrail.sources.flight_csv import quarantine_lines
from contrail.sources.keyed_table import KeyedTable

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress, and how much it takes at a time.

    A batch takes as many files as fit into ``batch_bytes`` (one at least), so
    many small deliveries cost one batch, not one each.
    """

    source: str
    output: str
    checkpoint: str
    batch_bytes: int = 10 << 30


def flight_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Flight rows as they land in the source folder (Parquet files with the flight table schema)."""
    return spark.readStream.schema(FLIGHT_TABLE_SCHEMA).option("maxBytesPerTrigger", paths.batch_bytes).parquet(paths.source)


def line_stream(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Raw (file_name, line_no, line) rows as they land in the source folder."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", paths.batch_bytes).parquet(paths.source)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own partition; a replay of the batch overwrites it."""
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch")
        .parquet(path)
    )


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has processed everything and stopped."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


# ---------------------------------------------------------------------------


def stream_flight_features(spark: SparkSession, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append the derived feature columns of every arriving leg to a Parquet table."""
    out = flight_features(flight_stream(spark, paths))
    writer = out.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(paths.output)


def stream_late_counts_by_airline(spark: SparkSession, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running per-airline leg, known and late counts, published as a new small version each batch.

    The state holds one row per airline.  After every batch the full current
    counts are written to ``version=<batch id>``; a replayed batch rewrites
    only its own version, and :func:`read_latest_counts` reads the newest
    complete one.
    """
    counts = (
        late_flag(flight_stream(spark, paths))
        .groupBy("AIRLINE_ID")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("late").alias("known"),
            F.count(F.when(F.col("late") == 1, 1)).alias("late_flights"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output.rstrip('/')}/version={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_dedupe_flights(spark: SparkSession, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct flight row on once, however late its copies arrive.

    Repeated deliveries are identical in every column, ``loaded_at`` included,
    so a copy can only stand among the stored rows of the same load day.  The
    output is kept by load day and batch; a batch reads the days it brings rows
    of and adds what they lack.  Nothing is held in state, and a replayed batch
    ignores and overwrites its own partitions.
    """
    spark_ = spark

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format("loaded_at", "yyyy-MM-dd"), F.lit("unknown"))
        rows = batch.distinct().withColumn("load_day", day).persist()
        days = [r[0] for r in rows.select("load_day").distinct().collect()]
        if path_exists(spark_, paths.output):
            stored = read_distinct_flights(spark_, paths.output, F.col("load_day").isin(days) & (F.col("batch") < batch_id))
            same = [rows[c].eqNullSafe(stored[c]) for c in FLIGHT_TABLE_COLUMNS]
            new = rows.join(stored, same, "left_anti")
        else:
            new = rows
        overwrite_batch(new, paths.output, batch_id, partition_by=["load_day"])
        rows.unpersist()

    writer = flight_stream(spark, paths).writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_distinct_flights(spark: SparkSession, table: str, where=None) -> DataFrame:
    """The rows written by :func:`stream_dedupe_flights`; ``where`` may use ``load_day`` and ``batch``."""
    rows = _read_parts(spark, table, FLIGHT_TABLE_SCHEMA, "load_day string, batch long")
    return (rows if where is None else rows.where(where)).select(*FLIGHT_TABLE_COLUMNS)


def _read_parts(spark: SparkSession, table: str, schema: T.StructType, parts: str = "batch long") -> DataFrame:
    """A partitioned table by its declared schema, so that one without any row yet reads as empty."""
    return spark.read.schema(T.StructType([*schema.fields, *T.StructType.fromDDL(parts).fields])).parquet(table)


def stream_quarantine_lines(spark: SparkSession, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append every bad or empty raw line, with its file and line number, to a quarantine table."""
    bad = quarantine_lines(line_stream(spark, paths))
    writer = bad.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(paths.output)


def stream_leg_pairs(
    spark: SparkSession, paths: StreamPaths, legs_table: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the leg pairs incrementally.

    Each batch pairs its new legs with themselves and with every leg of
    earlier batches (both directions), so each pair is emitted once, in the
    batch of its later leg.  Earlier legs are kept already collapsed: per
    batch, the distinct arriving and departing join values with their
    multiplicities (``legs_table/arriving`` and ``legs_table/departing``, one
    partition per batch), so history is joined without being re-aggregated.
    The new legs move once to where they pair, and only history moves to them.
    The new sides are added after the batch's pairs are written; a replayed
    batch overwrites all three of its partitions.
    """
    spark_ = spark
    arriving_path = f"{legs_table.rstrip('/')}/arriving"
    departing_path = f"{legs_table.rstrip('/')}/departing"

    def history(path: str, batch_id: int, like: DataFrame) -> DataFrame | None:
        if not path_exists(spark_, path):
            return None
        return _read_parts(spark_, path, like.schema).where(F.col("batch") < batch_id).drop("batch")

    def process(batch: DataFrame, batch_id: int) -> None:
        legs = collapsed_legs(batch).persist()
        new_arr, new_dep = pair_sides(legs)
        groups = join_pair_sides(new_arr, new_dep)
        old_arr, old_dep = history(arriving_path, batch_id, new_arr), history(departing_path, batch_id, new_dep)
        if old_arr is not None:
            groups = groups.unionByName(join_pair_sides(old_arr, new_dep))
        if old_dep is not None:
            groups = groups.unionByName(join_pair_sides(new_arr, old_dep))
        pairs = expand_copies(groups).select(*PAIR_COLUMNS)
        overwrite_batch(pairs, paths.output, batch_id)
        overwrite_batch(new_arr, arriving_path, batch_id)
        overwrite_batch(new_dep, departing_path, batch_id)
        legs.unpersist()

    writer = flight_stream(spark, paths).writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_upsert_corrections(spark: SparkSession, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Merge each batch into a :class:`~contrail.sources.keyed_table.KeyedTable`; the later ``loaded_at`` wins.

    The batch's number is the version it writes, so a replayed batch starts from
    the same state and overwrites its own output.
    """
    table = KeyedTable(spark, paths.output)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=batch_id)

    writer = flight_stream(spark, paths).writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _complete_versions(spark: SparkSession, table: str) -> list[int]:
    if not path_exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    fs, hpath = file_system(spark, table)
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return found


def read_latest_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version written by :func:`stream_late_counts_by_airline`."""
    versions = _complete_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/version={max(versions)}")
