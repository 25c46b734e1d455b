"""Schemas and column lists of the flight records and their code lookups."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of a monthly flight file, in file order.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("QUARTER", T.IntegerType()),
    ("MONTH", T.IntegerType()),
    ("DAY_OF_WEEK", T.IntegerType()),
    ("FL_DATE", T.StringType()),
    ("AIRLINE_ID", T.IntegerType()),
    ("CARRIER", T.StringType()),
    ("TAIL_NUM", T.StringType()),
    ("FL_NUM", T.IntegerType()),
    ("ORIGIN_AIRPORT_ID", T.IntegerType()),
    ("ORIGIN", T.StringType()),
    ("DEST_AIRPORT_ID", T.IntegerType()),
    ("DEST", T.StringType()),
    ("CRS_DEP_TIME", T.IntegerType()),
    ("DEP_TIME", T.IntegerType()),
    ("TAXI_OUT", T.DoubleType()),
    ("WHEELS_OFF", T.IntegerType()),
    ("WHEELS_ON", T.IntegerType()),
    ("TAXI_IN", T.DoubleType()),
    ("CRS_ARR_TIME", T.IntegerType()),
    ("ARR_TIME", T.IntegerType()),
    ("DISTANCE", T.DoubleType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]

# Every line of a monthly file ends with a comma, so it carries an empty 22nd field.
TRAILING_FIELD = "_trailing"
CORRUPT_FIELD = "_corrupt_record"

FLIGHT_FILE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in FLIGHT_FIELDS]
    + [T.StructField(TRAILING_FIELD, T.StringType(), True)]
)

# A flight table as delivered: the file it came from and when, then the 21 fields.
FLIGHT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
    + [T.StructField(name, dtype, True) for name, dtype in FLIGHT_FIELDS]
)

FLIGHT_TABLE_COLUMNS: list[str] = [f.name for f in FLIGHT_TABLE_SCHEMA.fields]

# The header line of a monthly file: the 21 names, each followed by a comma.
FLIGHT_HEADER_LINE = "".join(name + "," for name in FLIGHT_COLUMNS)

# HHMM clock columns, scheduled ones prefixed with CRS_.
CLOCK_COLUMNS = ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME"]

# Natural key of a flight leg as delivered.
LEG_KEY = ["FL_DATE", "AIRLINE_ID", "FL_NUM", "ORIGIN_AIRPORT_ID", "CRS_DEP_TIME"]
