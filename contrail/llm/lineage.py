"""Cut a DataFrame's lineage on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contrail.session import new_work_path


def cut(df: DataFrame) -> DataFrame:
    """``df``, computed once and stored as a table in the session's checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation
    of earlier steps.  A table rather than ``checkpoint()``: that one carries
    the plan's constraints along, and in a loop of joins they multiply until
    planning takes longer than the work.  The tables go with the folder.
    """
    path = new_work_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
