"""The stored flight table: any order of deliveries, repeated merges, stops half-way, old versions."""

import os

import pytest

import frames
from contrail.operators.quality import latest_per_key
from contrail.plans.deliveries import deliveries, merge_deliveries, of_delivery
from contrail.sources.keyed_table import KeyedTable
from contrail.sources.tables import flights


def rows_of(df):
    return frames.normalise(frames.spark_rows(df))


def test_order_and_repeats_do_not_matter(spark, tmp_path):
    rows = flights(spark, frames.odd_dir())
    want = rows_of(latest_per_key(rows).select(*rows.columns))
    names = [name for name, _ in deliveries(rows)]
    for tag, order in (("up", names), ("down", names[::-1] + names)):
        table = KeyedTable(spark, str(tmp_path / tag))
        for name in order:
            table.merge(of_delivery(rows, name))
        assert rows_of(table.read()) == want
        again = merge_deliveries(spark, rows, table).collect()
        assert [(r.inserted, r.replaced) for r in again] == [(0, 0)] * len(names)
        assert rows_of(table.read()) == want


def test_merge_that_stops_half_way_changes_nothing(spark, tmp_path, sf0001, monkeypatch):
    rows = flights(spark, sf0001)
    first, second = (of_delivery(rows, name) for name, _ in deliveries(rows)[:2])
    table = KeyedTable(spark, str(tmp_path / "t"))
    table.merge(first)
    before = rows_of(table.read())
    version = table.merge(second)
    os.remove(tmp_path / "t" / f"version={version}" / "_SUCCESS")
    assert rows_of(table.read()) == before
    table.merge(second)
    assert rows_of(table.read()) == rows_of(latest_per_key(first.union(second)).select(*rows.columns))


def test_old_versions_go_and_other_files_stay(spark, tmp_path, sf0001):
    rows = flights(spark, sf0001)
    earlier = KeyedTable(spark, str(tmp_path / "t"))
    earlier.merge(rows)
    table = KeyedTable(spark, str(tmp_path / "t"))
    for _ in range(4):
        table.merge(rows)
    held = sorted(int(p.parent.name.removeprefix("version=")) for p in (tmp_path / "t").glob("version=*/part=2015-04"))
    # The earlier object's version is not this one's to delete; of its own, the newest and the one before it stay.
    assert held == [0, 3, 4]
    assert table.read().count() == latest_per_key(rows).count()


def test_table_before_its_first_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "none"))
    assert table.read().isEmpty() and table.read().columns[:2] == ["src_file", "loaded_at"]


def test_streams_number_their_versions(spark, tmp_path, sf0001):
    rows = flights(spark, sf0001)
    names = [name for name, _ in deliveries(rows)]
    table = KeyedTable(spark, str(tmp_path / "t"))
    for number, name in enumerate(names):
        for _ in range(2):
            assert table.merge(of_delivery(rows, name), version=number) == number
    assert rows_of(table.read()) == rows_of(latest_per_key(rows).select(*rows.columns))


def test_a_merge_moves_rows_once(spark, tmp_path, sf0001, monkeypatch):
    rows = flights(spark, sf0001)
    table, plans = KeyedTable(spark, str(tmp_path / "t")), []
    writer = type(rows.write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, *a, **k: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, *a, **k)))
    for name, _ in deliveries(rows):
        table.merge(of_delivery(rows, name))
    assert [plan.count("Exchange") for plan in plans] == [1] * len(plans) and len(plans) > 1
