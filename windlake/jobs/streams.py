"""Streaming jobs: each reads the source tables of ``data_dir`` as streams,
runs until the available input is drained, writes its tables under a fresh
folder in the shared root and returns the result read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.functions.telemetry import parse_telemetry
from windlake.jobs import common
from windlake.operators.rollups import keep_greatest, turbine_ten_minute
from windlake.operators.routing import route_turbine as turbine_branch
from windlake.plans import hourly, ten_minute
from windlake.plans.layout import Layout
from windlake.schemas import HUB_MESSAGES, KEY, MAINTENANCE_DAYS, POWER_READINGS
from windlake.sources.landing import copy_to_landing
from windlake.sources.staging import discard_folder
from windlake.sources.tables import read_table
from windlake.sources.tables import register_external_table as register
from windlake.streaming import scans, sinks, stateful
from windlake.streaming.joins import stream_static_join as static_join
from windlake.streaming.joins import stream_stream_join as stream_join
from windlake.streaming.upsert import BATCH_COL, log_changes
from windlake.streaming.upsert import stream_upsert as upsert_stream


def _source_path(data_dir: str, name: str) -> str:
    """A source table for a stream. As a pattern, it may be one file, which a
    plain path to stream from may not, or a folder of files."""
    return f"{data_dir}/{name}.parque[t]"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hub_messages`` as the telemetry topic: one payload column per message."""
    return scans.message_stream_scan(
        spark,
        "parquet",
        {},
        "body",
        HUB_MESSAGES,
        _source_path(data_dir, "hub_messages"),
    )


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return scans.file_stream(spark, _source_path(data_dir, name), schema)


def _turbine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return turbine_branch(parse_telemetry(_messages(spark, data_dir), payload_col="value"))


def message_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's payload from the start of the topic."""
    lay = common.layout(spark, "messages")
    sinks.stream_drain_resume(_messages(spark, data_dir), lay.bronze("messages"), lay.bronze_checkpoint("messages"))
    return spark.read.parquet(lay.bronze("messages"))


def _turbine_bronze(spark: SparkSession, data_dir: str, lay: Layout) -> str:
    path = lay.bronze("turbine_sensor_raw")
    sinks.partitioned_stream_sink(_turbine_stream(spark, data_dir), path, lay.bronze_checkpoint("turbine_sensor_raw"))
    return path


def partitioned_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine rows appended to a date-partitioned folder, read back."""
    lay = common.layout(spark, "sink")
    path = _turbine_bronze(spark, data_dir, lay)
    return spark.read.schema(hourly.TURBINE_RAW).parquet(path).select(*hourly.TURBINE_RAW.fieldNames())


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream sink's table read again as a stream, into a copy."""
    lay = common.layout(spark, "scan")
    path = _turbine_bronze(spark, data_dir, lay)
    stream = scans.table_stream_scan(spark, path, hourly.TURBINE_RAW)
    sinks.stream_drain_resume(stream, lay.derived("copy"), lay.checkpoint("copy"))
    return spark.read.parquet(lay.derived("copy")).select("date", "timestamp", "deviceId", "rpm", "angle")


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream sink's folder registered as a partitioned table and scanned by name."""
    lay = common.layout(spark, "register")
    path = _turbine_bronze(spark, data_dir, lay)
    register(spark, lay.namespace, "turbine_sensor_raw", path)
    return register(spark, lay.namespace, "turbine_sensor_raw", path).select(*hourly.TURBINE_RAW.fieldNames())


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both bronze tables of the fan-out, marked by route."""
    lay = common.layout(spark, "fanout")
    hourly.bronze_fanout(_messages(spark, data_dir), lay)
    cols = ["date", "timestamp", "deviceId", "rpm", "angle", "temperature", "humidity", "windspeed", "winddirection"]
    t = spark.read.schema(hourly.TURBINE_RAW).parquet(lay.bronze("turbine_sensor_raw"))
    w = spark.read.schema(hourly.WEATHER_RAW).parquet(lay.bronze("weather_raw"))
    both = t.withColumn("route", F.lit("turbine")).unionByName(
        w.withColumn("route", F.lit("weather")), allowMissingColumns=True
    )
    return both.select("route", *cols)


def stream_hourly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly turbine means in update mode; the last version emitted per key."""
    lay = common.layout(spark, "hourly-update")
    versions = lay.changes("turbine_hourly")
    writer = (
        stateful.stream_hourly_update(_turbine_stream(spark, data_dir))
        .writeStream.outputMode("update")
        .option("checkpointLocation", lay.checkpoint("turbine_hourly"))
        .foreachBatch(lambda batch, batch_id: log_changes(batch, versions, batch_id))
    )
    sinks.drain(writer)
    latest = keep_greatest(spark.read.parquet(versions), KEY, [BATCH_COL])
    return latest.select(*KEY, "rpm", "angle")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly turbine versions upserted per micro-batch into a keyed table."""
    lay = common.layout(spark, "upsert")
    upsert_stream(
        stateful.stream_hourly_update(_turbine_stream(spark, data_dir)),
        lay.derived("turbine_sensor_agg"),
        KEY,
        lay.checkpoint("turbine_sensor_agg"),
        changes_path=lay.changes("turbine_sensor_agg"),
    )
    return spark.read.schema(hourly.TURBINE_AGG).parquet(lay.derived("turbine_sensor_agg")).select(*KEY, "rpm", "angle")


def stream_watermarked_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute turbine buckets closed by a 10-minute watermark, in one run."""
    lay = common.layout(spark, "watermark")
    buckets = stateful.stream_watermarked_window(_turbine_stream(spark, data_dir), turbine_ten_minute)
    sinks.stream_drain_resume(buckets, lay.derived("buckets"), lay.checkpoint("buckets"))
    return spark.read.parquet(lay.derived("buckets")).select(
        "date", "bucket_start", "window", "deviceId", "rpm", "angle"
    )


def silence_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms for devices that have sent nothing for ten minutes."""
    lay = common.layout(spark, "alarms")
    messages = _table_stream(spark, data_dir, "hub_messages", HUB_MESSAGES)
    sinks.stream_drain_resume(stateful.silence_alarms(messages), lay.derived("alarms"), lay.checkpoint("alarms"))
    return spark.read.parquet(lay.derived("alarms"))


def _hourly_silver(spark: SparkSession, data_dir: str, name: str) -> Layout:
    lay = common.layout(spark, name)
    hourly.bronze_fanout(_messages(spark, data_dir), lay)
    hourly.hourly_silver(spark, lay)
    return lay


def _sensor_stream(spark: SparkSession, lay: Layout) -> DataFrame:
    changes = scans.changed_rows_stream(spark, lay.changes("turbine_sensor_agg"), hourly.TURBINE_AGG)
    return static_join(changes, spark.read.parquet(lay.derived("weather_agg")))


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly turbine rows streamed against the finished hourly weather table."""
    lay = _hourly_silver(spark, data_dir, "static-join")
    sinks.stream_drain_resume(_sensor_stream(spark, lay), lay.derived("sensor"), lay.checkpoint("sensor"))
    return spark.read.parquet(lay.derived("sensor"))


def stream_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine-weather rows joined with maintenance and power streams."""
    lay = _hourly_silver(spark, data_dir, "stream-join")
    joined = stream_join(
        _sensor_stream(spark, lay),
        _table_stream(spark, data_dir, "maintenance_days", MAINTENANCE_DAYS),
        _table_stream(spark, data_dir, "power_readings", POWER_READINGS),
    )
    sinks.stream_drain_resume(joined, lay.derived("joined"), lay.checkpoint("joined"))
    out = spark.read.parquet(lay.derived("joined"))
    return out.select(
        "date", "window", "deviceId", "rpm", "angle", "temperature", "humidity", "windspeed", "winddirection",
        "maintenance", "power",
    )


def hourly_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly variant up to silver: bronze fan-out and hourly upserts."""
    lay = common.layout(spark, "hourly-silver")
    return hourly.hourly_silver_stream(spark, lambda: _messages(spark, data_dir), lay)


def _hourly_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lay = common.layout(spark, name)
    hourly.hourly_silver_stream(spark, lambda: _messages(spark, data_dir), lay)
    return hourly.hourly_gold_stream(
        spark,
        lay,
        _table_stream(spark, data_dir, "maintenance_days", MAINTENANCE_DAYS),
        _table_stream(spark, data_dir, "power_readings", POWER_READINGS),
    )


def hourly_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gold upserted by key from the silver change streams."""
    return _hourly_gold(spark, data_dir, "hourly-gold")


def hourly_gold_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hourly variant: messages to bronze, silver and keyed gold."""
    return _hourly_gold(spark, data_dir, "hourly-flow")


def _land_database_tables(spark: SparkSession, data_dir: str, lay: Layout) -> tuple[str, str]:
    m = lay.landing("dbo", "maintenance_days")
    p = lay.landing("dbo", "power_readings")
    copy_to_landing(common.maintenance(spark, data_dir), m, {f.name: f.dataType.simpleString() for f in MAINTENANCE_DAYS})
    copy_to_landing(common.power(spark, data_dir), p, {f.name: f.dataType.simpleString() for f in POWER_READINGS})
    return m, p


def _ten_minute(spark: SparkSession, data_dir: str, lay: Layout, as_of: str):
    m, p = _land_database_tables(spark, data_dir, lay)
    gold = ten_minute.ten_minute_gold_flow(spark, lambda: _messages(spark, data_dir), lay, m, p, as_of)
    return m, p, gold


def ten_minute_gold_flow(
    spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF, root: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Whole ten-minute variant in one run; the gold table.

    Under a ``root`` that earlier runs have used, only new messages are taken.
    """
    return _ten_minute(spark, data_dir, common.layout(spark, "ten-minute", root, namespace), as_of)[2]


def full_refresh(
    spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF, root: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Run the ten-minute variant, then rebuild silver and gold from landing
    and bronze; the rebuilt gold table.

    The tables that the rebuild replaces are removed if this run made them.
    """
    lay = common.layout(spark, "refresh", root, namespace)
    made_here = read_table(spark, lay.derived("gold_turbine_data")) is None
    m, p, _ = _ten_minute(spark, data_dir, lay, as_of)
    gold = ten_minute.full_refresh(spark, lay, m, p, as_of)[1]
    if made_here:
        discard_folder(spark, lay.generation_root)
    return gold
