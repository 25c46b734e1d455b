"""Raw lines, CSV files and CSV output: validity rules, exact line numbers, round trips."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_HEADER_LINE
from contrail.sources import flight_csv, sinks

# Flight lines made up for the test.
GOOD = '2,4,3,"2015-04-01",19310,"JM","N100AA",8002,10871,"EZN",13720,"TGP","0905","1034",14.00,"1048","1420",5.00,"1435","1425",1620.00,'
CANCELLED = '2,4,2,"2015-04-14",20222,"F7","",8004,10354,"TBM",11842,"LAY","1625","",,"","",,"1845","",858.00,'
# The lines below are made up for the test: each breaks one rule of the format.
BAD_TIME = GOOD.replace('"1034"', '"abc"')
CUT_SHORT = '2,4,4,"2015-04-16",20308,"UF",'
EXTRA_FIELD = GOOD + "7"
JUNK = 'x9,"unbalanced, quote;\\ and, more,,,'


def classify(spark, texts):
    rows = [("f.csv", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return [r.status for r in flight_csv.classify_lines(df).orderBy("line_no").collect()]


def test_line_classes(spark):
    texts = [FLIGHT_HEADER_LINE, GOOD, GOOD + "\r", CANCELLED, "", "\r", BAD_TIME, CUT_SHORT, EXTRA_FIELD, JUNK]
    assert classify(spark, texts) == [
        "header", "valid", "valid", "valid", "empty", "empty", "bad", "bad", "bad", "bad",
    ]


def test_parsed_values(spark):
    df = spark.createDataFrame([("f.csv", 1, GOOD), ("f.csv", 2, CANCELLED)], "file_name string, line_no long, line string")
    rows = flight_csv.lines_to_rows(df).collect()
    assert rows[0].CRS_DEP_TIME == 905 and rows[0].TAXI_OUT == 14.0 and rows[0].FL_DATE == "2015-04-01"
    assert rows[1].TAIL_NUM is None and rows[1].DEP_TIME is None and rows[1].TAXI_OUT is None
    assert flight_csv.lines_to_rows(df).columns == FLIGHT_COLUMNS


def write_file(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        for line in lines:
            fh.write(line + newline)
    return path


def test_header_and_headerless_files(spark, scratch_dir):
    april = write_file(scratch_dir, "2015-04-b000.csv", [FLIGHT_HEADER_LINE, GOOD, BAD_TIME, CANCELLED, "", CUT_SHORT])
    june = write_file(scratch_dir, "2015-06-b000.csv", [GOOD, FLIGHT_HEADER_LINE, CANCELLED, JUNK], newline="\r\n")
    assert flight_csv.read_flight_csv(spark, [april], header=True).count() == 2
    assert flight_csv.read_flight_csv(spark, [june], header=False).count() == 2
    both = flight_csv.read_flight_files(spark, [april], [june])
    assert both.count() == 4
    # A narrow projection must not let a malformed value in another column through.
    assert both.select("CRS_DEP_TIME").count() == 4
    assert both.columns == FLIGHT_COLUMNS


def test_line_numbers_are_exact_across_file_splits(spark, scratch_dir):
    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 5001)] + [""] * 3 + ["last"]
    path = write_file(scratch_dir, "big.csv", lines)
    small = write_file(scratch_dir, "small.csv", ["a", "", "c"], newline="\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = flight_csv.number_lines(spark, [path, small])
        assert numbered.select(F.countDistinct("line_no")).first()[0] == len(lines)
        got = {(r.file_name, r.line_no): r.line for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i + 1): t for i, t in enumerate(lines)}
    # The text reader ends lines at LF, CR LF or CR, so CRLF files lose their CRs.
    want.update({("small.csv", 1): "a", ("small.csv", 2): "", ("small.csv", 3): "c"})
    assert got == want


def test_schema_inference_ignores_malformed_lines(spark):
    header = "A,B,C,D,E,"
    texts = ["1,2015-04-01,1.5,x,3000000000,", "2,2015-04-02,2,y,,", "short,", "", '"3","2015-04-03","7","z","4",']
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [(r.position, r.name, r.type) for r in flight_csv.infer_line_schema(df, header).orderBy("position").collect()]
    assert got == [(0, "A", "int"), (1, "B", "date"), (2, "C", "double"), (3, "D", "string"), (4, "E", "bigint"), (5, "_c5", "string")]


def test_lookup_csv_with_quotes_and_crlf(spark, scratch_dir):
    path = write_file(scratch_dir, "dow.csv", ["Code,Description", '"1","Monday"', '"9","Unknown"'], newline="\r\n")
    rows = flight_csv.read_lookup_csv(spark, path).orderBy("Code").collect()
    assert [(r.Code, r.Description) for r in rows] == [(1, "Monday"), (9, "Unknown")]


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    from pyspark.sql import types as T
    import datetime as dt

    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("d", T.DoubleType()),
            T.StructField("t", T.TimestampType()),
            T.StructField("f", T.FloatType()),
        ]
    )
    ts = dt.datetime(2015, 5, 1, 0, 0, 5, 900994)
    rows = [
        ("plain", 1.5, ts, 1.6666666),
        ("", None, None, None),
        (None, 0.1, ts, -21.5),
        ('comma, "quote" and Zürich', 1e-7, ts, 24.0),
        ("  padded  ", 2.0, ts, 0.083333336),
    ]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(scratch_dir, "out")
    sinks.write_csv(df, out)
    with pytest.raises(Exception):
        sinks.write_csv(df, out)
    back = sinks.read_csv(spark, out, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_single_file_output_with_header(spark, scratch_dir):
    from contrail.plans.saved import describe_csv_folder

    df = spark.range(100).select(F.col("id").alias("a"), (F.col("id") * 2).alias("b"))
    out = os.path.join(scratch_dir, "one")
    sinks.write_csv(df, out, files=1)
    r = describe_csv_folder(spark, out).first()
    assert (r.files, r.lines, r.header) == (1, 101, "a,b")
    empty = os.path.join(scratch_dir, "empty")
    sinks.write_csv(df.where("a < 0"), empty, files=1)
    r = describe_csv_folder(spark, empty).first()
    assert (r.files, r.lines, r.header) == (1, 1, "a,b")


def test_changed_splits_between_passes_fail_loudly(spark, scratch_dir):
    lines = [f"row {i}" for i in range(3000)]
    path = write_file(scratch_dir, "many.csv", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered = flight_csv.number_lines(spark, [path])
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        with pytest.raises(Exception, match="file splits differ"):
            numbered.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_numbering_never_shuffles_the_lines(spark, scratch_dir):
    path = write_file(scratch_dir, "plain.csv", [f"line {i}" for i in range(50)])
    numbered = flight_csv.number_lines(spark, [path])
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_subfolders_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting), []
    writer = type(spark.range(0).write)
    write = writer.csv
    monkeypatch.setattr(writer, "csv", lambda self, *a, **k: (seen.append(int(spark.conf.get(setting))), write(self, *a, **k)))
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "cast(id % 13 as int) as month")
    sinks.write_csv(df, str(tmp_path / "out"), partition_by=["month"])
    assert seen == [sinks.OPEN_FILES] and spark.conf.get(setting) == before
    assert len(sinks.data_files(spark, str(tmp_path / "out"))) == 13
    back = sinks.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect())) == [(i, i % 13) for i in range(1000)]
