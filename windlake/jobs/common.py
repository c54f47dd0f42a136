"""Shared pieces of the packaged jobs: where the source tables are, the report
settings, and the batch chain from raw messages to the ten-minute silver
tables and gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from windlake.functions.telemetry import parse_telemetry
from windlake.functions.time import stamp_update_time
from windlake.operators.gold import gold_ten_minute
from windlake.operators.merge import latest_changes
from windlake.operators.rollups import turbine_ten_minute, weather_ten_minute
from windlake.operators.routing import route_turbine, route_weather
from windlake.plans.layout import Layout, current_layout
from windlake.schemas import KEY
from windlake.session import new_run_dir, use_utc
from windlake.sources.tables import read_source

# The instant the packaged report jobs are computed for. Every report takes
# an ``as_of`` argument; this default makes their results reproducible.
REPORT_AS_OF = "2024-03-22 12:00:00"

# The seed jobs cover 60 days before the as-of day up to 7 days after it.
SEED_DAYS_BACK = 60
SEED_DAYS_AHEAD = 7

# Type 1 change order of the ten-minute silver tables: the change's update
# time, then the later bucket when two buckets share a label.
SILVER_SEQUENCE = ["last_update_at", "bucket_start"]


def as_of_day(as_of: str) -> dt.date:
    return dt.datetime.fromisoformat(as_of).date()


def layout(spark: SparkSession, name: str, root: str | None = None, namespace: str | None = None) -> Layout:
    """Where a job keeps its tables: under ``root``, where the next run finds
    them again, or without it in a new folder with a namespace of its own."""
    use_utc(spark)
    if root:
        return current_layout(spark, root, namespace or "windlake")
    folder = new_run_dir(spark, name)
    return Layout(folder, namespace=namespace or f"windlake_{folder.rsplit('-', 1)[-1]}")


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, data_dir, name)


def parsed(spark: SparkSession, data_dir: str, keep: tuple = ()) -> DataFrame:
    """Decoded telemetry of ``hub_messages``."""
    messages = source(spark, data_dir, "hub_messages").select("body", *keep)
    return parse_telemetry(messages, "body", keep)


def turbine_rows(spark, data_dir) -> DataFrame:
    return route_turbine(parsed(spark, data_dir))


def weather_rows(spark, data_dir) -> DataFrame:
    return route_weather(parsed(spark, data_dir))


def silver_changes(buckets: DataFrame, as_of: str) -> DataFrame:
    """Reduce labelled buckets to one row per (date, window, deviceId)."""
    changes = stamp_update_time(buckets, as_of)
    return latest_changes(changes, KEY, SILVER_SEQUENCE, drop=["bucket_start"])


def turbine_silver(spark, data_dir, as_of: str = REPORT_AS_OF) -> DataFrame:
    return silver_changes(turbine_ten_minute(turbine_rows(spark, data_dir)), as_of)


def weather_silver(spark, data_dir, as_of: str = REPORT_AS_OF) -> DataFrame:
    return silver_changes(weather_ten_minute(weather_rows(spark, data_dir)), as_of)


def maintenance(spark, data_dir) -> DataFrame:
    return source(spark, data_dir, "maintenance_days")


def power(spark, data_dir) -> DataFrame:
    return source(spark, data_dir, "power_readings")


def gold(spark, data_dir, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Ten-minute gold computed in batch from the raw tables, without writing."""
    return gold_ten_minute(
        turbine_silver(spark, data_dir, as_of),
        weather_silver(spark, data_dir, as_of),
        maintenance(spark, data_dir),
        power(spark, data_dir),
        as_of,
    )
