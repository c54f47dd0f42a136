"""The ten-minute variant: messages and landing files to bronze, routed
silver, watermarked ten-minute aggregates applied as type 1 changes, and a
gold table recomputed in batch on every run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from windlake.functions.time import stamp_update_time
from windlake.operators.gold import gold_ten_minute
from windlake.operators.rollups import turbine_ten_minute, weather_ten_minute
from windlake.operators.routing import route_turbine, route_weather
from windlake.plans.bronze import BRONZE_SENSOR, LANDED, land_bronze
from windlake.plans.layout import Layout, log_generation
from windlake.schemas import KEY, MAINTENANCE_DAYS, POWER_READINGS
from windlake.session import finer_tasks
from windlake.sources.tables import register_external_table, register_tables, replace_table
from windlake.streaming.scans import incremental_file_scan, table_stream_scan
from windlake.streaming.sinks import drain_all, partitioned_writer
from windlake.streaming.stateful import stream_watermarked_window
from windlake.streaming.upsert import upsert_writer

SILVER_SEQUENCE = ["last_update_at", "bucket_start"]


def _fields(schema: T.StructType, names) -> T.StructType:
    return T.StructType([schema[n] for n in names])


TURBINE_SILVER = _fields(BRONZE_SENSOR, ["date", "timestamp", "deviceId", "rpm", "angle"])
WEATHER_SILVER = _fields(
    BRONZE_SENSOR, ["date", "deviceId", "timestamp", "temperature", "humidity", "windspeed", "winddirection"]
)


def build_silver_and_gold(
    spark: SparkSession, layout: Layout, maintenance_landing: str, power_landing: str, as_of=None
) -> DataFrame:
    """Silver and gold of one generation, from bronze and the landing files.

    Each stream keeps its own checkpoint under the generation, so a rerun
    takes only new bronze rows and landing files. Returns gold read back.
    """
    bronze = table_stream_scan(spark, layout.bronze(LANDED), BRONZE_SENSOR)
    copies = [
        (partitioned_writer(route(bronze), layout.checkpoint(name), files=None), layout.derived(name))
        for name, route in (("silver_turbine_data", route_turbine), ("silver_weather_data", route_weather))
    ]
    for name, landing, schema in (
        ("silver_maintenance_data", maintenance_landing, MAINTENANCE_DAYS),
        ("silver_poweroutput_data", power_landing, POWER_READINGS),
    ):
        rows = stamp_update_time(incremental_file_scan(spark, landing, schema), as_of)
        copies.append((partitioned_writer(rows, layout.checkpoint(name)), layout.derived(name)))
    with finer_tasks(spark):
        drain_all(copies)

    upserts = []
    for src, schema, rollup, name in (
        ("silver_turbine_data", TURBINE_SILVER, turbine_ten_minute, "silver_agg_turbine_data"),
        ("silver_weather_data", WEATHER_SILVER, weather_ten_minute, "silver_agg_weather_data"),
    ):
        buckets = stream_watermarked_window(table_stream_scan(spark, layout.derived(src), schema), rollup)
        writer = upsert_writer(
            stamp_update_time(buckets, as_of),
            layout.derived(name),
            KEY,
            layout.checkpoint(name),
            output_mode="append",
            sequence_by=SILVER_SEQUENCE,
            drop=["bucket_start"],
        )
        upserts.append((writer, None))
    drain_all(upserts)

    read = spark.read.parquet
    gold = gold_ten_minute(
        read(layout.derived("silver_agg_turbine_data")),
        read(layout.derived("silver_agg_weather_data")),
        read(layout.derived("silver_maintenance_data")),
        read(layout.derived("silver_poweroutput_data")),
        as_of,
    )
    path = layout.derived("gold_turbine_data")
    out = replace_table(gold, path, "date")
    silver = (
        "silver_turbine_data",
        "silver_weather_data",
        "silver_maintenance_data",
        "silver_poweroutput_data",
        "silver_agg_turbine_data",
        "silver_agg_weather_data",
    )
    tables = [(name, layout.derived(name), "date") for name in silver] + [("gold_turbine_data", path, "date")]
    register_tables(spark, layout.namespace, tables)
    return out


def ten_minute_gold_flow(
    spark: SparkSession,
    messages: Callable[[], DataFrame],
    layout: Layout,
    maintenance_landing: str,
    power_landing: str,
    as_of=None,
) -> DataFrame:
    """Whole ten-minute variant for one run; returns the gold table."""
    land_bronze(messages(), layout)
    register_external_table(spark, layout.namespace, LANDED, layout.bronze(LANDED))
    return build_silver_and_gold(spark, layout, maintenance_landing, power_landing, as_of)


def full_refresh(
    spark: SparkSession, layout: Layout, maintenance_landing: str, power_landing: str, as_of=None
) -> tuple[Layout, DataFrame]:
    """Rebuild the derived layers from landing and bronze, from the start.

    The silver and gold tables, their checkpoints and saved schemas belong to
    a generation. The refresh builds the next one beside it, and the tables'
    names stand for the old generation until the new one is complete. Bronze
    and its source checkpoints are kept, so no telemetry is lost. Returns the
    new layout and its gold table; the old generation's folder is left to
    whoever made it (``layout.generation_root``).
    """
    fresh = layout.next_generation()
    gold = build_silver_and_gold(spark, fresh, maintenance_landing, power_landing, as_of)
    log_generation(spark, fresh)
    return fresh, gold
