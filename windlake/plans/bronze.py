"""The bronze layer that both variants start from: every message decoded once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from windlake.functions.telemetry import parse_telemetry
from windlake.plans.layout import Layout
from windlake.schemas import TELEMETRY_JSON
from windlake.streaming.sinks import partitioned_stream_sink

LANDED = "bronze_sensor_data"
BRONZE_SENSOR = T.StructType(
    [T.StructField("timestamp", T.TimestampType())]
    + [f for f in TELEMETRY_JSON.fields if f.name != "timestamp"]
    + [T.StructField("date", T.DateType())]
)


def land_bronze(messages: DataFrame, layout: Layout) -> None:
    """Decode the message stream once into the date-partitioned bronze table."""
    parsed = parse_telemetry(messages, payload_col="value")
    partitioned_stream_sink(parsed, layout.bronze(LANDED), layout.bronze_checkpoint(LANDED))
