"""The hourly variant: telemetry to bronze, hourly silver upserts, and a
streaming gold table upserted by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windlake.functions.time import hour_label
from windlake.operators.rollups import turbine_hourly, weather_hourly
from windlake.operators.routing import route_turbine, route_weather
from windlake.plans.bronze import BRONZE_SENSOR, LANDED, land_bronze
from windlake.plans.layout import Layout
from windlake.schemas import GOLD_COLUMNS, KEY
from windlake.sources.tables import read_back, register_external_table, register_tables
from windlake.streaming.joins import stream_static_join, stream_stream_join
from windlake.streaming.scans import changed_rows_stream, table_stream_scan
from windlake.streaming.sinks import drain_all, stream_fanout
from windlake.streaming.stateful import stream_hourly_update
from windlake.streaming.upsert import BATCH_COL, stream_upsert, upsert_writer

TURBINE_RAW = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("rpm", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)
WEATHER_RAW = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
TURBINE_AGG = T.StructType(
    [
        T.StructField("window", T.TimestampType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("rpm", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
        T.StructField(BATCH_COL, T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
SOURCE_BATCH = "source_batch"

TABLES = ("turbine_sensor_raw", "weather_raw", "turbine_sensor_agg", "weather_agg")


def bronze_fanout(messages: DataFrame, layout: Layout) -> None:
    """Land the decoded messages once and split them into the date-partitioned
    bronze turbine and weather tables.

    Each table is filled by its own query from the landed readings, so it can
    be restarted or rebuilt without decoding a message again.
    """
    land_bronze(messages, layout)
    parsed = table_stream_scan(messages.sparkSession, layout.bronze(LANDED), BRONZE_SENSOR)
    routes = {
        name: (route, layout.bronze(name), layout.bronze_checkpoint(name))
        for name, route in (("turbine_sensor_raw", route_turbine), ("weather_raw", route_weather))
    }
    stream_fanout(parsed, routes, files=None)


def hourly_silver(spark: SparkSession, layout: Layout) -> None:
    """Hourly aggregates of bronze, without watermark, upserted into silver by
    (date, window, deviceId); each batch's changed rows go to a change log."""
    writers = []
    for raw, schema, agg, rollup in (
        ("turbine_sensor_raw", TURBINE_RAW, "turbine_sensor_agg", turbine_hourly),
        ("weather_raw", WEATHER_RAW, "weather_agg", weather_hourly),
    ):
        stream = table_stream_scan(spark, layout.bronze(raw), schema)
        writer = upsert_writer(
            stream_hourly_update(stream, rollup),
            layout.derived(agg),
            KEY,
            layout.checkpoint(agg),
            changes_path=layout.changes(agg),
            output_mode="update",
        )
        writers.append((writer, None))
    drain_all(writers)


def register_hourly_tables(spark: SparkSession, layout: Layout) -> None:
    paths = [(name, layout.bronze(name) if name.endswith("raw") else layout.derived(name), "date") for name in TABLES]
    register_tables(spark, layout.namespace, paths)


def hourly_silver_stream(spark: SparkSession, messages: Callable[[], DataFrame], layout: Layout) -> DataFrame:
    """Messages to bronze, then hourly silver; returns silver turbine hourly."""
    bronze_fanout(messages(), layout)
    hourly_silver(spark, layout)
    register_hourly_tables(spark, layout)
    return spark.table(f"`{layout.namespace}`.`turbine_sensor_agg`").select(*KEY, "rpm", "angle")


def hourly_gold_stream(
    spark: SparkSession, layout: Layout, maintenance: DataFrame, power: DataFrame
) -> DataFrame:
    """Stream-join silver turbine changes with the weather table, maintenance
    and power streams, and upsert one gold row per (date, window, deviceId).

    The turbine side is silver's change log; a key's latest silver version
    (highest upstream batch id) wins over stale ones, also across gold
    batches. The weather table must be complete before this runs.
    """
    changes = changed_rows_stream(spark, layout.changes("turbine_sensor_agg"), TURBINE_AGG).withColumnRenamed(
        BATCH_COL, SOURCE_BATCH
    )
    weather = spark.read.parquet(layout.derived("weather_agg"))
    sensor = stream_static_join(changes, weather, carry=[SOURCE_BATCH])
    joined = stream_stream_join(sensor, maintenance, power).withColumn("hour", hour_label(F.col("window")))
    gold_path = layout.derived("turbine_gold")
    stream_upsert(
        joined.select(*GOLD_COLUMNS, "hour", SOURCE_BATCH),
        gold_path,
        KEY,
        layout.checkpoint("turbine_gold"),
        output_mode="append",
        sequence_by=[SOURCE_BATCH],
    )
    register_external_table(spark, layout.namespace, "turbine_gold", gold_path)
    gold = read_back(spark, gold_path, joined.select(*GOLD_COLUMNS, "hour", SOURCE_BATCH).schema)
    return gold.select(*GOLD_COLUMNS, "hour")
