"""The leg-pair query written in SQL over a registered view of the feature table.

Registering a view under a name that exists replaces it
(``createOrReplaceTempView``), so the job can be rerun in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators.features import flight_features
from contrail.sources.tables import flights

VIEW_NAME = "comboSQL"

# The pairing statement: same weekday, airline, aircraft and flight number, the
# first leg due in before the second is due out.
LEG_PAIRS_SQL = f"""
SELECT t1.AIRLINE_ID, t1.FL_NUM, t1.TAIL_NUM, t1.DEST_AIRPORT_ID, t1.CRS_Arr_Time_f,
       t2.ORIGIN_AIRPORT_ID, t2.CRS_Dep_Time_f
FROM {VIEW_NAME} t1
JOIN {VIEW_NAME} t2
  ON t1.DAY_OF_WEEK = t2.DAY_OF_WEEK AND t1.AIRLINE_ID = t2.AIRLINE_ID
 AND t1.TAIL_NUM = t2.TAIL_NUM AND t1.FL_NUM = t2.FL_NUM
WHERE t1.CRS_Arr_Time_f < t2.CRS_Dep_Time_f
"""


def register(df: DataFrame, name: str = VIEW_NAME) -> None:
    df.createOrReplaceTempView(name)


def leg_pairs_sql(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Register ``features`` (twice, the second replacing the first) and run the pairing SQL."""
    register(features)
    register(features)
    return spark.sql(LEG_PAIRS_SQL)


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leg_pairs_sql(spark, flight_features(flights(spark, tables_dir)))
