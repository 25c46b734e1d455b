"""Clock-to-hours conversion, durations and flags, value by value."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.functions.clock import clock_hours, clock_minutes, wrap_day_minutes, wrap_signed_minutes
from contrail.operators.features import FEATURE_COLUMNS, flight_features


def float32_hours(t: int) -> np.float32:
    """Independent float32 evaluation of the conversion."""
    if t > 100:
        return np.float32(np.float32(t // 100) + np.float32((t % 100) / 60))
    return np.float32(t / 60)


def test_every_clock_value_matches_float32_formula(spark):
    df = spark.range(-5, 2500).select(F.col("id").cast("int").alias("t"))
    got = {r.t: r.h for r in df.select("t", clock_hours("t").alias("h")).collect()}
    for t, h in got.items():
        want = float32_hours(t)
        assert np.float32(h) == want, (t, h, want)


@pytest.mark.parametrize(
    "hhmm,hours",
    [
        (0, 0.0),
        (5, 0.083333336),
        (59, 0.98333335),
        (100, 1.6666666),
        (101, 1.0166667),
        (140, 1.6666667),
        (900, 9.0),
        (1230, 12.5),
        (1275, 13.25),
        (2359, 23.983334),
        (2400, 24.0),
        (-5, -0.083333336),
        (None, None),
    ],
)
def test_documented_values(spark, hhmm, hours):
    row = spark.createDataFrame([(hhmm,)], "t int").select(clock_hours("t").alias("h")).first()
    if hours is None:
        assert row.h is None
    else:
        assert np.float32(row.h) == np.float32(hours)


def test_result_type_is_float(spark):
    df = spark.createDataFrame([(900,)], "t int").select(clock_hours("t").alias("h"))
    assert df.schema["h"].dataType.simpleString() == "float"


CASES = [
    # name, CRS_DEP, DEP, CRS_ARR, ARR, CRS_Total, Actual_Total, late, longerTT
    ("on time", 900, 900, 1130, 1130, 2.5, 2.5, 0, 0),
    ("late and longer", 900, 900, 1130, 1200, 2.5, 3.0, 1, 1),
    ("late only", 900, 930, 1130, 1200, 2.5, 2.5, 1, 0),
    ("longer only", 900, 830, 1130, 1130, 2.5, 3.0, 0, 1),
    ("overnight", 2300, 2300, 130, 130, -21.5, -21.5, 0, 0),
    ("delayed past midnight", 2200, 2230, 2330, 30, 1.5, -22.0, 0, 0),
    ("early before midnight", 2200, 2200, 30, 2330, -21.5, 1.5, 1, 1),
    ("equal durations", 300, 305, 400, 405, 1.0, 1.0000002, 1, 1),
    ("cancelled", 900, None, 1130, None, 2.5, None, None, None),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_durations_and_flags(spark, case):
    _, crs_dep, dep, crs_arr, arr, crs_total, actual_total, late, longer = case
    df = spark.createDataFrame(
        [(crs_dep, dep, crs_arr, arr)], "CRS_DEP_TIME int, DEP_TIME int, CRS_ARR_TIME int, ARR_TIME int"
    )
    r = flight_features(df).first()
    assert np.float32(r.CRS_Total_Time) == np.float32(crs_total)
    if actual_total is None:
        assert r.Actual_Total_Time is None
    else:
        assert np.float32(r.Actual_Total_Time) == np.float32(actual_total)
    assert r.late == late
    assert r.longerTT == longer


def test_features_append_columns_in_order(spark, sf0001):
    from contrail.sources.tables import flights

    fl = flights(spark, sf0001)
    f = flight_features(fl)
    assert f.columns == fl.columns + FEATURE_COLUMNS
    assert f.count() == fl.count()


def test_minutes_and_wraps(spark):
    df = spark.createDataFrame([(905, 30, -700), (2400, -1500, 800), (None, None, None)], "t int, d int, s int")
    r = df.select(
        clock_minutes("t").alias("m"), wrap_day_minutes("d").alias("w"), wrap_signed_minutes("s").alias("s")
    ).collect()
    assert (r[0].m, r[0].w, r[0].s) == (545, 30, -700)
    assert (r[1].m, r[1].w, r[1].s) == (1440, -60, -640)
    assert (r[2].m, r[2].w, r[2].s) == (None, None, None)


def test_preview_shows_five_real_legs(spark, sf0001):
    from contrail.plans import reports
    from contrail.sources.tables import flights

    shown = reports.preview_rows(spark, sf0001).collect()
    assert len(shown) == 5
    deps = {r.CRS_DEP_TIME for r in flights(spark, sf0001).select("CRS_DEP_TIME").collect()}
    for r in shown:
        assert r.CRS_DEP_TIME in deps
        assert np.float32(r.CRS_Dep_Time_f) == float32_hours(r.CRS_DEP_TIME)
