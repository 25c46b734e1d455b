"""Jobs that take in one monthly delivery after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import flight_date
from contrail.operators.cleaning import clean_flights, clean_legs
from contrail.operators.features import late_flag
from contrail.session import new_work_path, path_exists
from contrail.sources.keyed_table import KeyedTable
from contrail.sources.tables import flights


def deliveries(rows: DataFrame) -> list[tuple[str, int]]:
    """The deliveries in ``rows`` in order, each the months that its files are named after, with its number of rows."""
    named = rows.groupBy(F.substring("src_file", 1, 7).alias("delivery")).count().where("delivery is not null")
    return sorted((r["delivery"], r["count"]) for r in named.collect())


def of_delivery(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.substring("src_file", 1, 7) == name)


def merge_deliveries(spark: SparkSession, rows: DataFrame, table: KeyedTable) -> DataFrame:
    """Merge each delivery in ``rows`` into ``table`` and report what each merge did.

    Columns: ``delivery``, ``rows`` (repeats included), the legs ``inserted``,
    ``replaced`` and left ``unchanged``, and ``table_rows`` after the merge.
    """
    report = []
    for name, n_rows in deliveries(rows):
        done = table.changes(table.merge(of_delivery(rows, name)))
        report.append((name, n_rows, done["inserted"], done["replaced"], done["unchanged"], table.read().count()))
    return spark.createDataFrame(report, "delivery string, rows long, inserted long, replaced long, unchanged long, table_rows long")


def merge_monthly_deliveries(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build a stored flight table from all deliveries and report each merge."""
    return merge_deliveries(spark, flights(spark, tables_dir), KeyedTable(spark, path or new_work_path(spark, "merged-flights")))


def upsert_flight_corrections(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The stored flight table after merging all rows at once: the latest delivery of every leg."""
    table = KeyedTable(spark, path or new_work_path(spark, "upserted-flights"))
    table.merge(flights(spark, tables_dir))
    return table.read()


PUBLISHED = "month date, AIRLINE_ID int, legs long, known long, late_rate double, previous_rate double, delivery string"


def publish_late_rates(spark: SparkSession, delivery: DataFrame, name: str, before: str | None, table: KeyedTable, published: str) -> None:
    """Merge ``delivery`` into ``table`` and publish each airline's late rate of every month known by then.

    The figures go to ``delivery=<name>`` in the folder ``published``; those of
    the delivery ``before`` become the previous ones.  Only months that the
    delivery touches are counted again.  A delivery already published is left
    as it is.  A table kept ``by_date`` holds each leg once however its date is
    written, so its rows need not move again.
    """
    target = f"{published.rstrip('/')}/delivery={name}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    touched = table.months(table.merge(delivery))
    known = F.count("late")
    legs = table.read(touched)
    clean = clean_legs(legs.withColumn("date", flight_date("FL_DATE"))) if table.by_date else clean_flights(legs)
    new = late_flag(clean).groupBy(F.trunc("FL_DATE", "month").alias("month"), "AIRLINE_ID").agg(
        F.count(F.lit(1)).alias("legs"), known.alias("known"), F.when(known > 0, F.sum("late") / known).alias("late_rate")
    )
    if before is None:
        figures = new.withColumn("previous_rate", F.lit(None).cast("double"))
    else:
        last = spark.read.schema(PUBLISHED).parquet(published).where(F.col("delivery") == before)
        previous = last.select("month", "AIRLINE_ID", F.col("late_rate").alias("previous_rate"))
        kept = last.where(~F.date_format("month", "yyyy-MM").isin(touched)).withColumn("previous_rate", F.col("late_rate"))
        figures = new.join(previous, ["month", "AIRLINE_ID"], "left").unionByName(kept.drop("delivery"))
    figures.write.mode("overwrite").parquet(target)


def published_late_rates(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the late rates after each delivery and return everything published."""
    path = path or new_work_path(spark, "late-rates")
    rows, table, before = flights(spark, tables_dir), KeyedTable(spark, f"{path}/flights", by_date=True), None
    for name, _ in deliveries(rows):
        publish_late_rates(spark, of_delivery(rows, name), name, before, table, f"{path}/published")
        before = name
    return spark.read.schema(PUBLISHED).parquet(f"{path}/published").select("delivery", "month", "AIRLINE_ID", "legs", "known", "late_rate", "previous_rate")
