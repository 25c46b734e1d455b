"""States of the past, published figures that stay, and forecasts that beat last week."""

import datetime as dt

import frames
from contrail.operators.history import as_of, leg_history
from contrail.operators.punctuality import late_arrivals_forecast
from contrail.operators.quality import latest_per_key
from contrail.plans import deliveries
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.keyed_table import KeyedTable
from contrail.sources.tables import flights
from pyspark.sql import functions as F


def test_history_gives_the_table_of_any_day(spark):
    rows = flights(spark, frames.odd_dir())
    history = leg_history(rows).persist()
    for time in (dt.datetime(2015, 4, 1), dt.datetime(2015, 5, 2), dt.datetime(2015, 6, 2, 12), dt.datetime(2016, 1, 1)):
        want = latest_per_key(rows.where(F.col("loaded_at") <= time)).select(*FLIGHT_COLUMNS)
        frames.assert_same_rows(as_of(history, time).select(*FLIGHT_COLUMNS), frames.spark_rows(want))


def test_published_figures_stay(spark, tmp_path, sf0001):
    rows = flights(spark, sf0001)
    names = [name for name, _ in deliveries.deliveries(rows)]
    table, folder, state = KeyedTable(spark, str(tmp_path / "t")), str(tmp_path / "rates"), []
    for name, before in ((names[0], None), (names[1], names[0]), (names[1], names[0])):
        deliveries.publish_late_rates(spark, deliveries.of_delivery(rows, name), name, before, table, folder)
        state.append(frames.normalise(frames.spark_rows(spark.read.schema(deliveries.PUBLISHED).parquet(folder))))
    assert not state[0] - state[1] and state[1] == state[2]


def test_the_rows_of_a_leg_move_once_for_its_history(spark, sf0001):
    plan = leg_history(flights(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
