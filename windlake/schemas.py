"""Schemas of the inputs and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one telemetry message, as the devices send them. ``timestamp`` is
# read as text first because it arrives in two layouts (see
# windlake.functions.telemetry.parse_event_time).
TELEMETRY_JSON = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.StringType()),
        T.StructField("rpm", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
    ]
)

READING_FIELDS = [f.name for f in TELEMETRY_JSON.fields]

HUB_MESSAGES = T.StructType(
    [
        T.StructField("sequence_no", T.LongType()),
        T.StructField("partition_no", T.IntegerType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("device_key", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

MAINTENANCE_DAYS = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("maintenance", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("maintenance_reason", T.StringType()),
    ]
)

POWER_READINGS = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("window", T.TimestampType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

ETL_LOAD_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_etl_run_time", T.TimestampType()),
    ]
)

SOURCE_CATALOG = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("column_default", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("character_maximum_length", T.IntegerType()),
        T.StructField("table_type", T.StringType()),
    ]
)

# Column lists of the derived tables, in the order the jobs write them.
TURBINE_COLUMNS = ["date", "timestamp", "deviceId", "rpm", "angle"]
WEATHER_COLUMNS = [
    "date",
    "deviceId",
    "timestamp",
    "temperature",
    "humidity",
    "windspeed",
    "winddirection",
]
KEY = ["date", "window", "deviceId"]
GOLD_COLUMNS = [
    "date",
    "window",
    "deviceId",
    "rpm",
    "angle",
    "temperature",
    "humidity",
    "windspeed",
    "winddirection",
    "maintenance",
    "power",
]
