"""CSV output that reads back unchanged.

Spark's CSV writer is configured so a round trip keeps every value: NULL is
written as ``\\N`` (so it stays apart from the empty string), timestamps keep
microseconds, quotes are escaped by doubling, and leading or trailing spaces
are kept (the writer trims them by default).  Output folders must not exist:
writes use ``errorifexists`` so a job never mixes its files with another run's.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.session import file_system

WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


#: A task keeps a file open in each subfolder it writes to, up to this many; beyond that it sorts its rows by subfolder.
OPEN_FILES = 64


@contextmanager
def unsorted_subfolders(spark: SparkSession) -> Iterator[None]:
    """Writes split into few subfolders, such as months, go out as rows come, without a sort of all rows of a task."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, files: int | None = None) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``.

    ``files`` fixes the number of output files with a final repartition; the
    work before it keeps its own parallelism (unlike ``coalesce``, which
    would pull the whole upstream plan into that many tasks).  The default
    writes one file per task.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_subfolders(df.sparkSession):
        writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema, columns in schema order.

    Partition columns (``col=value`` folders) are recovered from the paths.
    """
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[f.name for f in schema.fields])


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of an output folder (bookkeeping files such as ``_SUCCESS`` left out)."""
    fs, hpath = file_system(spark, path)
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith("_") and not name.startswith("."):
            found.append(p.toString())
    return found
