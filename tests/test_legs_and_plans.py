"""Leg pairing on a hand-made table, and the shape of the physical plans."""

import numpy as np

import pytest
from pyspark.sql import functions as F

from contrail.operators import legs, lookups, summaries
from contrail.operators.features import flight_features
from contrail.sources.tables import flights, lookup

# Legs made up for the test: each of rows 6-12 differs from a pairing leg in one key.
COLS = "id int, FL_DATE string, DAY_OF_WEEK int, AIRLINE_ID int, TAIL_NUM string, FL_NUM int, ORIGIN_AIRPORT_ID int, DEST_AIRPORT_ID int, CRS_DEP_TIME int, CRS_ARR_TIME int"
ROWS = [
    (1, "2015-04-06", 1, 10, "N1", 7, 1, 2, 800, 1000),
    (2, "2015-04-06", 1, 10, "N1", 7, 2, 3, 1100, 1300),
    (3, "2015-04-13", 1, 10, "N1", 7, 2, 3, 1100, 1300),
    (4, "2015-04-06", 1, 10, "N1", 7, 5, 6, 1300, 1500),
    (5, "2015-04-06", 1, 10, "N2", 8, 1, 2, 2300, 130),
    (6, "2015-04-06", 1, 10, None, 7, 1, 2, 2300, 130),
    (7, "2015-04-07", 2, 10, "N1", 7, 2, 3, 1100, 1300),
    (8, "2015-04-06", 1, 11, "N1", 7, 2, 3, 1100, 1300),
    (9, "2015-04-06", 1, 10, "N3", 7, 2, 3, 1100, 1300),
    (10, "2015-04-06", 1, 10, "N1", 9, 2, 3, 1100, 1300),
    (11, "2015-04-06", 1, 10, "", 7, 1, 2, 2300, 130),
    (12, "2015-04-06", 1, 10, "", 7, 1, 2, 2300, 130),
]
EXPECTED = sorted(
    [
        (10, 7, "N1", 2, 10.0, 2, 11.0),
        (10, 7, "N1", 2, 10.0, 2, 11.0),
        (10, 7, "N1", 2, 10.0, 5, 13.0),
        (10, 8, "N2", 2, 1.5, 1, 23.0),
    ]
)


def test_pairs_of_the_hand_made_table(spark):
    df = spark.createDataFrame(ROWS, COLS)
    got = sorted(tuple(r) for r in legs.leg_pairs(df).collect())
    assert got == EXPECTED
    assert sorted(tuple(r) for r in legs.leg_pairs_rowwise(df).collect()) == EXPECTED


def test_repeated_rows_repeat_pairs(spark):
    df = spark.createDataFrame(ROWS + [ROWS[0], ROWS[0], ROWS[1]], COLS)
    got = legs.leg_pairs(df)
    want = legs.leg_pairs_rowwise(df)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    counts = {r.AIRLINE_ID: (r.pairs, r.distinct_pairs) for r in legs.leg_pair_counts_by_airline(df).collect()}
    # legs 1 (x3) before legs 2 (x2) and 3: 3*2 + 3 + 3 (to leg 4), plus the overnight self pair
    assert counts[10] == (13, 3)


def test_collapsed_pairs_equal_rowwise_on_real_rows(spark, sf001):
    fl = flights(spark, sf001)
    a = legs.leg_pairs(fl).groupBy(*legs.PAIR_COLUMNS).count()
    b = legs.leg_pairs_rowwise(fl).groupBy(*legs.PAIR_COLUMNS).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_plan_is_an_equi_join_on_pruned_scans(spark, sf001):
    plan = physical(legs.leg_pairs(flights(spark, sf001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<DAY_OF_WEEK:int,AIRLINE_ID:int,TAIL_NUM:string,FL_NUM:int" in plan and "TAXI_OUT" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_features_stay_in_the_jvm(spark, sf001):
    plan = physical(flight_features(flights(spark, sf001)))
    assert "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_lookup_join_is_broadcast(spark, sf001):
    df = lookups.label_weekday(flights(spark, sf001), lookup(spark, sf001, "weekday_codes"))
    assert "BroadcastHashJoin" in physical(df)
    assert df.count() == flights(spark, sf001).count()


def test_labels_keep_unknown_codes(spark):
    fl = spark.createDataFrame([(1,), (7,), (8,), (9,), (None,)], "DAY_OF_WEEK int")
    codes = spark.createDataFrame([(1, "Monday"), (7, "Sunday"), (9, "Unknown")], "Code int, Description string")
    got = sorted(lookups.label_weekday(fl, codes).collect(), key=lambda r: (r[0] is None, r[0] or 0))
    assert [tuple(r) for r in got] == [(1, "Monday"), (7, "Sunday"), (8, None), (9, "Unknown"), (None, None)]


def test_keyed_counts_agree(spark):
    fl = spark.createDataFrame([(10,), (10,), (11,), (None,)], "AIRLINE_ID int")
    counts = {r[0]: r[1] for r in summaries.count_by_key(fl).collect()}
    totals = {r[0]: r[1] for r in summaries.sum_by_key(summaries.key_value_pairs(fl)).collect()}
    assert counts == totals == {10: 2, 11: 1, None: 1}


def test_describe_statistics(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.5,), (None,)], "x double")
    r = summaries.describe(df, ["x"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (3, 2.5, 1.0, 4.5)
    assert np.isclose(r["stddev"], 1.802776, atol=1e-6)
    one = summaries.describe(spark.createDataFrame([(1.0,)], "x double"), ["x"]).first()
    assert one["count"] == 1 and one["stddev"] is None
    none = summaries.describe(spark.createDataFrame([(None,)], "x double"), ["x"]).first()
    assert none["count"] == 0 and none["mean"] is None and none["min"] is None


def test_pairs_pre_aggregate_before_shuffling(spark, sf001):
    plan = physical(legs.leg_pairs(flights(spark, sf001)))
    assert "partial_count(1)" in plan
    assert "PushedFilters: [Not(EqualTo(TAIL_NUM,))" in plan


def test_keyed_counts_read_one_column_and_combine_map_side(spark, sf001):
    from contrail.plans import reports

    plan = physical(reports.count_by_key(spark, sf001))
    assert "ReadSchema: struct<AIRLINE_ID:int>" in plan
    assert "partial_count" in plan


def test_hub_heavy_report_combines_map_side(spark, sf001):
    from contrail.plans import reports

    plan = physical(reports.late_rate_by_origin(spark, sf001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<ORIGIN_AIRPORT_ID:int,CRS_ARR_TIME:int,ARR_TIME:int>" in plan


def test_no_report_plans_a_cartesian_product(spark, sf001):
    from contrail.plans import reports

    for name in [
        "leg_connections", "aircraft_rotations", "busiest_airports", "month_over_month_by_airline",
        "block_speed_outliers", "unknown_code_report", "distance_histogram", "duplicate_key_report",
    ]:
        plan = physical(getattr(reports, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_latest_per_key_limits_each_key_before_the_shuffle(spark, sf001):
    from contrail.operators.quality import latest_per_key

    plan = physical(latest_per_key(flights(spark, sf001)))
    assert plan.count("WindowGroupLimit") >= 1


def overnight_copies(spark, sf001, n):
    """One made-up leg, due in before it is due out, ``n`` times: each copy pairs with every copy."""
    leg = flights(spark, sf001).where("TAIL_NUM is not null and TAIL_NUM != ''").limit(1)
    leg = leg.withColumns({"CRS_DEP_TIME": F.lit(2300), "CRS_ARR_TIME": F.lit(500)})
    return leg.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_n")


def test_many_copies_of_one_leg(spark, sf001):
    assert len(legs.leg_pairs(overnight_copies(spark, sf001, 50_000)).take(5)) == 5
    few = overnight_copies(spark, sf001, 37)
    assert legs.leg_pairs(few).count() == legs.leg_pairs_rowwise(few).count() == 37 * 37


def flight_row_shuffles(df) -> int:
    """How often the plan moves whole flight rows, once it has run; a shuffle used twice counts once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return plan.count("ReadSchema: struct<src_file:string")


def test_rows_are_made_distinct_after_they_moved(spark, sf001):
    from contrail.operators import quality

    fl = flights(spark, sf001)
    for report in [quality.dedupe_flights, quality.duplicate_key_report, legs.aircraft_rotations, legs.delay_propagation_by_airport, legs.turnaround_by_airport, legs.aircraft_utilization]:
        moved_from = physical(report(fl)).split("REPARTITION_BY_COL")
        assert len(moved_from) == 2 and "Aggregate" not in moved_from[1], report.__name__
    assert physical(legs.aircraft_rotations(fl)).count("Exchange") == 1


def test_one_task_reads_each_distinct_pair_once_to_write_all_copies(spark, sf001):
    few = overnight_copies(spark, sf001, 37)
    assert legs.leg_pairs(few, parts=1).rdd.glom().map(len).collect() == [37 * 37]
    after_the_move, before = physical(legs.leg_pairs(few, parts=1)).split("REPARTITION_BY_NUM")
    assert "Generate explode(sequence(1" in after_the_move and "Generate explode(sequence(1" not in before


@pytest.mark.parametrize("report", [legs.aircraft_rotations, legs.delay_propagation_by_airport, legs.turnaround_by_airport, legs.aircraft_utilization])
def test_a_task_holds_its_rows_once(spark, sf001, report):
    """Copies go in the sort that orders an aircraft's day, not in hash tables of whole rows beside it."""
    plan = physical(report(flights(spark, sf001)))
    assert plan.count("Sort [") == 1 and "keys=[src_file" not in plan


def test_utilization_builds_no_table_of_aircraft_days(spark, sf001):
    """The sorted rows of an aircraft-day are summed up where they lie, without hash tables beside the sort."""
    assert "Aggregate" not in physical(legs.aircraft_utilization(flights(spark, sf001)))


def test_utilization_of_copies_and_missing_times(spark, sf001):
    """Flight rows altered for the test: two airlines fly one aircraft, a row is delivered twice, a time is missing."""
    leg = flights(spark, sf001).where("TAIL_NUM is not null and TAIL_NUM != ''").limit(1).drop("FL_DATE", "TAIL_NUM", "AIRLINE_ID", "CRS_DEP_TIME", "CRS_ARR_TIME")
    rows = [("2015-04-06", "N1", 10, 800, 930), ("2015-04-06", "N1", 10, 800, 930), ("4/6/2015", " n1", 11, 2330, 30), ("2015-04-06", "N1", 11, None, 30), ("2015-04-07", "N1", 11, None, 30)]
    made = leg.crossJoin(spark.createDataFrame(rows, "FL_DATE string, TAIL_NUM string, AIRLINE_ID int, CRS_DEP_TIME int, CRS_ARR_TIME int"))
    got = sorted((r.TAIL_NUM, str(r.FL_DATE), r.legs, r.block_minutes, r.airlines) for r in legs.aircraft_utilization(made).collect())
    assert got == [("N1", "2015-04-06", 3, 150, 2), ("N1", "2015-04-07", 1, None, 1)]


def test_cached_legs_pair_where_they_lie(spark, sf001):
    """Both sides and their join need no further shuffle once the collapsed legs are cached."""
    fl = flights(spark, sf001)
    copies = fl.unionByName(fl.limit(500))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    collapsed = legs.collapsed_legs(copies).persist()
    try:
        pairs = legs.join_pair_sides(*legs.pair_sides(collapsed))
        want = legs.pair_groups(copies)
        assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, want.collect()))
        above_the_cache = physical(pairs).split("== Initial Plan ==")[0].split("InMemoryRelation")[0]
        assert "SortMergeJoin" in above_the_cache and "Exchange" not in above_the_cache
    finally:
        collapsed.unpersist()
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
