"""Stored loads of flight file lines: every line is accounted for, once."""

import pytest

import frames
from contrail.plans import clean_table, loading, prepare
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_HEADER_LINE
from contrail.sources.flight_csv import number_lines, read_flight_files, recover_clock
from contrail.sources.tables import flight_lines, flights
from pyspark.sql import functions as F
from test_lines_and_csv import BAD_TIME, CANCELLED, CUT_SHORT, GOOD, JUNK, write_file


def test_counts_rows_and_bad_lines_agree(spark, tmp_path):
    april = [GOOD, GOOD, CANCELLED, "", FLIGHT_HEADER_LINE, BAD_TIME, GOOD + "\r"]
    june = [GOOD, CUT_SHORT, GOOD + "\r", FLIGHT_HEADER_LINE, CUT_SHORT]
    rows = [(name, i + 1, t) for name, texts in (("2015-04-a.csv", april), ("2015-06-a.csv", june)) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    loaded = loading.load_lines(lines, str(tmp_path / "load"), F.col("file_name").rlike(loading.APRIL_FILES))
    # The April file's line 1 is its header whatever it holds, and a later line with the same text repeats it.
    assert {tuple(r) for r in loaded.report().collect()} == {("2015-04-a.csv", 7, 1, 3, 2, 3), ("2015-06-a.csv", 5, 0, 2, 1, 3)}
    assert {(r.file_name, r.line_no, r.line) for r in loaded.bad_lines().collect()} == {
        ("2015-04-a.csv", 4, ""), ("2015-04-a.csv", 5, FLIGHT_HEADER_LINE), ("2015-04-a.csv", 6, BAD_TIME),
        ("2015-06-a.csv", 2, CUT_SHORT), ("2015-06-a.csv", 4, FLIGHT_HEADER_LINE), ("2015-06-a.csv", 5, CUT_SHORT),
    }
    assert loaded.flights().columns == FLIGHT_COLUMNS and loaded.flights().count() == 5
    assert loaded.flights(with_file=True).groupBy("src_file").count().count() == 2


def test_bad_lines_are_those_that_the_report_counts(spark, tmp_path, sf001):
    lines = flight_lines(spark, sf001)
    loaded = loading.load_lines(lines, str(tmp_path / "load"), F.col("file_name").rlike(loading.APRIL_FILES))
    rejected = {r.file_name: r["count"] for r in loaded.bad_lines().groupBy("file_name").count().collect()}
    report = loaded.report().collect()
    assert {r.file_name: r.rejected for r in report if r.rejected} == rejected
    assert all(r.lines == r.header_lines + r.loaded + r.rejected for r in report)
    assert loaded.bad_lines().join(lines, ["file_name", "line_no", "line"], "left_anti").isEmpty()


def test_files_load_as_the_csv_reader_reads_them(spark, tmp_path, scratch_dir):
    april = write_file(scratch_dir, "2015-04-b000.csv", [FLIGHT_HEADER_LINE, GOOD, BAD_TIME, CANCELLED, "", CUT_SHORT])
    june = write_file(scratch_dir, "2015-06-b000.csv", [GOOD, FLIGHT_HEADER_LINE, CANCELLED, JUNK], newline="\r\n")
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    loaded = loading.load_flight_files(spark, [april], [june], str(tmp_path / "load"))
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == before
    frames.assert_same_rows(loaded.flights(), frames.spark_rows(read_flight_files(spark, [april], [june])))
    assert loaded.bad_lines().count() == 5 and number_lines(spark, june).count() == 4
    with pytest.raises(ValueError):
        loading.load_flight_files(spark, [], [], str(tmp_path / "none"))


def test_preparation_writes_pairs_and_bad_lines(spark, tmp_path, scratch_dir):
    june = write_file(scratch_dir, "2015-06-b000.csv", [GOOD, GOOD.replace('"0905"', '"1600"'), JUNK])
    done = prepare.prepare_flights(spark, [], [june], str(tmp_path / "pairs"), str(tmp_path / "bad"))
    assert [r.CRS_Dep_Time_f for r in prepare.read_pairs(spark, done.pairs_path).collect()] == [16.0, 16.0]
    assert [(r.line_no, r.line) for r in prepare.read_quarantine(spark, done.quarantine_path).collect()] == [(3, JUNK)]


def test_clean_table_by_month_and_undated_rows(spark, tmp_path, sf0001):
    rows = flights(spark, sf0001)
    odd = rows.limit(3).withColumn("FL_DATE", F.lit("some day"))
    clean_table.write_clean_table(rows.union(odd), str(tmp_path / "clean"), str(tmp_path / "undated"))
    months = {p.name for p in (tmp_path / "clean").glob("flight_month=*")}
    assert months == {"flight_month=2015-04", "flight_month=2015-05", "flight_month=2015-06"}
    frames.assert_same_rows(spark.read.parquet(str(tmp_path / "undated")), frames.spark_rows(odd))


def test_unreadable_times_follow_from_the_others(spark):
    night = GOOD.replace('"1034",14.00,"1048"', '"2350",10.00,"2400"')
    cases = [
        (GOOD.replace('"1034"', '"abc"'), "DEP_TIME", 1034), (GOOD.replace("14.00", "x"), "TAXI_OUT", 14.0), (GOOD.replace('"1048"', '"?"'), "WHEELS_OFF", 1048),
        (GOOD.replace('"1420"', "abc") + "\r", "WHEELS_ON", 1420), (GOOD.replace(",5.00,", ",five,"), "TAXI_IN", 5.0), (GOOD.replace('"1425"', '"abc"'), "ARR_TIME", 1425),
        (night.replace('"2400"', '"abc"'), "WHEELS_OFF", 2400), (night.replace("10.00", "abc"), "TAXI_OUT", 10.0), (night.replace('"2350"', '"abc"'), "DEP_TIME", 2350),
        # The lines below are made up for the test and cannot be restored.
        (GOOD.replace('"1034",14.00', '"abc",xyz'), None, None), (GOOD.replace('"1034",14.00', '"abc",'), None, None), (GOOD.replace('"1034",14.00', '"abc",1.5'), None, None),
        (GOOD.replace('"1034",14.00,"1048"', '"abc",14.00,"1099"'), None, None), (GOOD.replace('"0905"', '"abc"'), None, None), (CUT_SHORT, None, None), (JUNK, None, None), ("", None, None),
    ]
    df = spark.createDataFrame([("f.csv", i, line) for i, (line, _, _) in enumerate(cases)], "file_name string, line_no long, line string")
    found = recover_clock(df).orderBy("line_no").collect()
    assert [(r.repaired, r[r.repaired] if r.repaired else None) for r in found] == [(name, value) for _, name, value in cases]
    assert found[0].CRS_DEP_TIME == 905 and found[0].line == cases[0][0] and found[-1].CRS_DEP_TIME is None
