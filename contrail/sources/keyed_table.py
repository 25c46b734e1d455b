"""A stored flight table with one row a leg, into which deliveries are merged.

The table is split by month of flight, and each month is kept as versions:
``version=<number>/part=<month>``.  A merge reads the newest version of the
months that the delivery touches and writes a new one of just those; Spark's
``_SUCCESS`` marker makes it count.  So a merge that stops half-way leaves the table
as it was, readers never see half a merge, and a delivery costs its own months,
not the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from contrail.functions.text import flight_date
from contrail.schemas import FLIGHT_TABLE_SCHEMA, LEG_KEY
from contrail.session import file_system, path_exists

#: What a merge did to a leg.  Legs that the delivery does not hold have none.
INSERTED, REPLACED, UNCHANGED = "inserted", "replaced", "unchanged"


def flight_month() -> Column:
    """Month of FL_DATE as ``yyyy-MM``; ``unknown`` for unreadable dates.  All rows of a leg share it."""
    return F.coalesce(F.date_format(flight_date("FL_DATE"), "yyyy-MM"), F.lit("unknown"))


class KeyedTable:
    """The table in folder ``path``; the folder need not exist yet.

    Of two rows of a leg the one with the later ``loaded_at`` stays, and where
    they agree in that, the one that is greatest in the remaining columns.  So
    the table does not depend on the order of deliveries, and merging one again
    changes nothing.

    A leg's date counts as it is written.  With ``by_date`` the day it means
    counts, and rows with an unreadable date are left out.
    """

    def __init__(self, spark: SparkSession, path: str, by_date: bool = False) -> None:
        self.spark, self.path, self.by_date = spark, path.rstrip("/"), by_date
        self._own: set[tuple[int, str]] = set()

    def merge(self, delivery: DataFrame, version: int | None = None) -> int:
        """Merge the rows of ``delivery`` (flight table columns) and return the version written.

        A caller that may have to repeat a merge, such as a stream, numbers the
        versions itself: a repeated merge starts from older ones and overwrites its own.
        """
        versions = self._versions()
        if version is None:
            version = 1 + max((v for kept in versions.values() for v in kept), default=-1)
        columns = [f.name for f in FLIGHT_TABLE_SCHEMA.fields]
        rows = delivery.select(*columns)
        if self.by_date:
            rows = rows.where(flight_date("FL_DATE").isNotNull())
        touched = [r[0] for r in rows.select(flight_month().alias("part")).distinct().collect()]
        stored = self._read({part: max((v for v in versions.get(part, []) if v < version), default=None) for part in touched})
        rows = rows.withColumn("delivered", F.lit(True))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("delivered", F.lit(False)))
        rows = rows.withColumn("date", flight_date("FL_DATE") if self.by_date else F.col("FL_DATE"))
        key = ["date", *[k for k in LEG_KEY if k != "FL_DATE"]]
        # Ranked as by latest_per_key; a stored row stays before an equal one.  Both sides move once, together.
        rank = ["loaded_at", *[c for c in columns if c not in key and c != "loaded_at"]]
        leg = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in rank], "delivered")
        whole = leg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        change = (
            F.when(~F.max("delivered").over(whole), F.lit(None))
            .when(~F.col("delivered"), UNCHANGED)
            .when(F.min("delivered").over(whole), INSERTED)
            .otherwise(REPLACED)
        )
        ranked = rows.repartition(*key).withColumns({"place": F.row_number().over(leg), "change": change})
        merged = ranked.where("place = 1").select(*columns, "change")
        merged.withColumn("part", flight_month()).write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/version={version}")
        self._drop_superseded(versions, version)
        self._own |= {(version, part) for part in touched}
        return version

    def changes(self, version: int) -> dict[str, int]:
        """How many legs the merge that wrote ``version`` inserted, replaced and left alone."""
        counted = self._open([f"{self.path}/version={version}"]).where("change is not null").groupBy("change").count().collect()
        return {INSERTED: 0, REPLACED: 0, UNCHANGED: 0} | {r["change"]: r["count"] for r in counted}

    def months(self, version: int) -> list[str]:
        """The months that the merge that wrote ``version`` touched."""
        return sorted(part for part, versions in self._versions().items() if version in versions)

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The current rows, of all months or some: each from its newest complete version; empty before the first merge."""
        current = self._read({part: max(versions) for part, versions in self._versions().items() if months is None or part in months})
        return self.spark.createDataFrame([], FLIGHT_TABLE_SCHEMA) if current is None else current

    def _read(self, chosen: dict[str, int | None]) -> DataFrame | None:
        folders = [f"{self.path}/version={version}/part={part}" for part, version in chosen.items() if version is not None]
        return self._open(folders).select(*[f.name for f in FLIGHT_TABLE_SCHEMA.fields]) if folders else None

    def _open(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(T.StructType([*FLIGHT_TABLE_SCHEMA.fields, T.StructField("change", T.StringType())])).parquet(*folders)

    def _versions(self) -> dict[str, list[int]]:
        """For each month, the complete versions that hold it."""
        if not path_exists(self.spark, self.path):
            return {}
        fs, folder = file_system(self.spark, self.path)
        found: dict[str, list[int]] = {}
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("version=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                for part in fs.listStatus(status.getPath()):
                    if part.getPath().getName().startswith("part="):
                        found.setdefault(part.getPath().getName().removeprefix("part="), []).append(int(name.removeprefix("version=")))
        return found

    def _drop_superseded(self, versions: dict[str, list[int]], version: int) -> None:
        """Delete what this object wrote and nobody needs: of each month, versions older than the last one before ``version``.

        That last one stays, in case the merge of ``version`` has to be repeated.
        Versions that other runs wrote are left to whoever keeps the folder.
        """
        for part, kept in versions.items():
            for old in sorted(v for v in kept if v < version)[:-1]:
                if (old, part) in self._own:
                    fs, folder = file_system(self.spark, f"{self.path}/version={old}/part={part}")
                    fs.delete(folder, True)
                    self._own.discard((old, part))
