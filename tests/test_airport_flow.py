"""Queues, connections and turns on small made-up schedules, against plain loops."""

import random

import frames
from contrail.operators import punctuality
from contrail.schemas import FLIGHT_TABLE_COLUMNS, FLIGHT_TABLE_SCHEMA
from contrail.sources.tables import flights

import datetime as dt


def leg(number, date="2015-04-01", **values):
    base = dict.fromkeys(FLIGHT_TABLE_COLUMNS) | {
        "src_file": "2015-04-b000.csv", "loaded_at": dt.datetime(2015, 5, 1), "FL_DATE": date, "AIRLINE_ID": 1, "FL_NUM": number,
        "ORIGIN_AIRPORT_ID": 10, "DEST_AIRPORT_ID": 20, "CRS_DEP_TIME": 900, "CRS_ARR_TIME": 1100,
    }
    return tuple((base | values).values())


def minutes(t):
    return t // 100 * 60 + t % 100


def test_rates_ignore_the_legs_own_day_and_later(spark):
    late, on_time = {"ARR_TIME": 1200}, {"ARR_TIME": 1100}
    rows = [leg(1, "2015-04-01", **late), leg(1, "2015-04-02", **on_time), leg(2, "2015-04-02", **late), leg(1, "2015-04-29", **late), leg(1, "2015-04-30"), leg(1, "2015-05-30")]
    found = {(r.FL_DATE, r.FL_NUM): tuple(r)[-4:] for r in punctuality.leg_recent_punctuality(spark.createDataFrame(rows, FLIGHT_TABLE_SCHEMA)).collect()}
    assert found == {
        ("2015-04-01", 1): (0, None, 0, None),
        ("2015-04-02", 1): (1, 1.0, 1, 1.0),
        ("2015-04-02", 2): (1, 1.0, 0, None),
        ("2015-04-29", 1): (3, 2 / 3, 2, 0.5),
        ("2015-04-30", 1): (3, 2 / 3, 2, 0.5),
        ("2015-05-30", 1): (0, None, 0, None),
    }
