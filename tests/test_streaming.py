"""Streaming jobs: deliveries arrive in two goes with a stop in between; the end state equals the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import legs, quality
from contrail.operators.features import flight_features
from contrail.schemas import FLIGHT_TABLE_COLUMNS
from contrail.sources.keyed_table import KeyedTable
from contrail.sources.tables import flights
from contrail.streaming import jobs
from contrail.streaming.jobs import StreamPaths, run_available


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """The sf0.001 flights split into one Parquet folder per delivered file, in load order."""
    from frames import tables_dir

    fl = flights(spark, tables_dir("sf0.001"))
    root = str(tmp_path_factory.mktemp("deliveries"))
    order = [r[0] for r in fl.groupBy("src_file").agg(F.min("loaded_at").alias("t")).orderBy("t").collect()]
    folders = []
    for i, name in enumerate(order):
        folder = os.path.join(root, f"{i:03d}")
        fl.where(F.col("src_file") == name).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return fl, folders


def deliver(folder, landing, tag):
    os.makedirs(landing, exist_ok=True)
    for p in sorted(os.listdir(folder)):
        if p.endswith(".parquet"):
            data = open(os.path.join(folder, p), "rb").read()
            tmp = os.path.join(landing, f".{tag}.tmp")
            with open(tmp, "wb") as fh:
                fh.write(data)
            os.replace(tmp, os.path.join(landing, f"{tag}-{p}"))


def run_twice(spark, folders, tmp_path, start):
    paths = StreamPaths(str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    half = max(1, len(folders) // 2)
    for i, f in enumerate(folders[:half]):
        deliver(f, paths.source, f"{i:03d}")
    run_available(start(spark, paths))
    for i, f in enumerate(folders[half:], start=half):
        deliver(f, paths.source, f"{i:03d}")
    run_available(start(spark, paths))
    run_available(start(spark, paths))
    return paths


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_features(spark, deliveries, tmp_path):
    fl, folders = deliveries
    paths = run_twice(spark, folders, tmp_path, jobs.stream_flight_features)
    out = spark.read.parquet(paths.output)
    want = flight_features(fl)
    assert same(out.select(*want.columns), want)


def test_stream_late_counts(spark, deliveries, tmp_path):
    fl, folders = deliveries
    paths = run_twice(spark, folders, tmp_path, jobs.stream_late_counts_by_airline)
    from contrail.operators.rates import late_rate_by_airline

    want = late_rate_by_airline(fl).select("AIRLINE_ID", "flights", "known", "late_flights")
    assert same(jobs.read_latest_counts(spark, paths.output).select(*want.columns), want)


def test_stream_dedupe(spark, deliveries, tmp_path):
    fl, folders = deliveries
    paths = run_twice(spark, folders, tmp_path, jobs.stream_dedupe_flights)
    assert same(jobs.read_distinct_flights(spark, paths.output), fl.distinct())


def test_stream_dedupe_keeps_months_that_arrive_late(spark, deliveries, tmp_path):
    fl, folders = deliveries
    paths = run_twice(spark, folders[::-1], tmp_path, jobs.stream_dedupe_flights)
    assert same(jobs.read_distinct_flights(spark, paths.output), fl.distinct())


def test_stream_leg_pairs(spark, deliveries, tmp_path):
    fl, folders = deliveries
    legs_table = str(tmp_path / "legs")
    paths = run_twice(spark, folders, tmp_path, lambda s, p: jobs.stream_leg_pairs(s, p, legs_table))
    got = spark.read.parquet(paths.output).select(*legs.PAIR_COLUMNS)
    assert same(got, legs.leg_pairs_rowwise(fl))


def test_stream_upserts(spark, deliveries, tmp_path):
    fl, folders = deliveries
    paths = run_twice(spark, folders, tmp_path, jobs.stream_upsert_corrections)
    got = KeyedTable(spark, paths.output).read().select(*FLIGHT_TABLE_COLUMNS)
    assert same(got, quality.latest_per_key(fl))


def test_stream_quarantine(spark, tmp_path):
    from frames import tables_dir
    from contrail.sources.flight_csv import quarantine_lines
    from contrail.sources.tables import flight_lines

    lines = flight_lines(spark, tables_dir("sf0.001"))
    root = tmp_path / "linefiles"
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    folders = []
    for i, n in enumerate(names):
        folder = str(root / f"{i:03d}")
        lines.where(F.col("file_name") == n).coalesce(1).write.parquet(folder)
        folders.append(folder)
    paths = run_twice(spark, folders, tmp_path, jobs.stream_quarantine_lines)
    assert same(spark.read.parquet(paths.output), quarantine_lines(lines))


def test_paths_without_a_scheme_belong_to_the_default_file_system(spark, deliveries, tmp_path):
    """On a cluster /shared/out lies in the shared store, not on the machine: history there must be found."""
    fl, folders = deliveries
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    (tmp_path / "store").mkdir()
    conf.set("fs.viewfs.mounttable.shared.link./shared", f"file://{tmp_path}/store")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        def start(name, job, half):
            for i, folder in half:
                deliver(folder, str(tmp_path / "store" / name), f"{i:03d}")
            paths = StreamPaths(f"/shared/{name}", f"/shared/{name}-out", f"/shared/{name}-ckpt")
            run_available(job(spark, paths))
            return paths

        numbered, middle = list(enumerate(folders)), len(folders) // 2
        pairs = lambda s, p: jobs.stream_leg_pairs(s, p, "/shared/legs")
        for half in (numbered[:middle], numbered[middle:]):
            upserts = start("upserts", jobs.stream_upsert_corrections, half)
            paired = start("pairs", pairs, half)
        assert same(KeyedTable(spark, upserts.output).read(), quality.latest_per_key(fl).select(*FLIGHT_TABLE_COLUMNS))
        assert same(spark.read.parquet(paired.output).select(*legs.PAIR_COLUMNS), legs.leg_pairs_rowwise(fl))
    finally:
        conf.set("fs.defaultFS", before)


def test_pairs_start_with_legs_that_cannot_pair(spark, deliveries, tmp_path):
    fl, folders = deliveries
    lone = str(tmp_path / "lone")
    fl.withColumn("TAIL_NUM", F.lit(None).cast("string")).limit(20).coalesce(1).write.parquet(lone)
    job = lambda s, p: jobs.stream_leg_pairs(s, p, str(tmp_path / "legs"))
    paths = StreamPaths(str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"), batch_bytes=1)
    deliver(lone, paths.source, "000")
    run_available(job(spark, paths))
    for i, folder in enumerate(folders[:3]):
        deliver(folder, paths.source, f"1{i:02d}")
    run_available(job(spark, paths))
    want = legs.leg_pairs_rowwise(spark.read.parquet(*folders[:3]))
    assert same(spark.read.parquet(paths.output).select(*legs.PAIR_COLUMNS), want)


@pytest.mark.parametrize("job", [jobs.stream_dedupe_flights, jobs.stream_upsert_corrections])
def test_batch_that_fails_after_its_first_write_is_replayed(spark, deliveries, tmp_path, monkeypatch, job):
    fl, folders = deliveries
    paths = StreamPaths(str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    for i, folder in enumerate(folders):
        deliver(folder, paths.source, f"{i:03d}")
    writer = type(fl.write)
    write = writer.parquet

    def write_then_fail(self, *args, **kwargs):
        write(self, *args, **kwargs)
        raise OSError("stopped after the write")

    monkeypatch.setattr(writer, "parquet", write_then_fail)
    with pytest.raises(Exception, match="stopped after the write"):
        run_available(job(spark, paths))
    monkeypatch.undo()
    run_available(job(spark, paths))
    if job is jobs.stream_dedupe_flights:
        assert same(jobs.read_distinct_flights(spark, paths.output), fl.distinct())
    else:
        assert same(KeyedTable(spark, paths.output).read(), quality.latest_per_key(fl).select(*FLIGHT_TABLE_COLUMNS))
