"""Helpers to compare a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parent.parent / "contrail"
SQL_DIRS = [LIBRARY / "operators" / "sql", LIBRARY / "sources" / "sql", LIBRARY / "plans" / "sql"]
SQL_DIR = SQL_DIRS[0]

TABLES = [
    "flights",
    "flight_lines",
    "weekday_codes",
    "month_codes",
    "quarter_codes",
    "airport_codes",
    "airline_codes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_names() -> list[str]:
    return sorted({p.stem for d in SQL_DIRS for p in d.glob("*.sql")})


def oracle_sql(name: str) -> str:
    for d in SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, digits: int = 6, columns=None) -> None:
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(duck_rows, digits)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} unexpected\n"
            f"missing e.g. {list(missing)[:5]}\nunexpected e.g. {list(extra)[:5]}"
        )
