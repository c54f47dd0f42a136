"""Jobs over the raw telemetry messages: decoding, routing, labels, audit and
the time-bucket rollups, each reading ``hub_messages`` from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.functions.time import hour_label as hour_text
from windlake.functions.time import nearest_slot_label as slot_label
from windlake.functions.time import stamp_update_time as stamp
from windlake.jobs import common
from windlake.operators import rollups, routing
from windlake.operators.admission import judge_messages
from windlake.schemas import KEY, READING_FIELDS
from windlake.session import new_run_dir
from windlake.sources.staging import stage
from windlake.sources.tables import apply_changes_scd1 as apply_changes
from windlake.sources.tables import overwrite


def parse_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the eight reading fields and its UTC date."""
    return common.parsed(spark, data_dir)


def route_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turbine branch: decoded rows without a temperature."""
    return common.turbine_rows(spark, data_dir)


def route_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather branch: decoded rows with a temperature."""
    return common.weather_rows(spark, data_dir)


def _reading_times(spark, data_dir) -> DataFrame:
    ts = common.parsed(spark, data_dir).select(F.col("timestamp").alias("ts"))
    return ts.where(F.col("ts").isNotNull()).distinct()


def nearest_slot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading time with its nearest 10-minute mark."""
    return _reading_times(spark, data_dir).select("ts", slot_label(F.col("ts")).alias("label"))


def hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct reading time with its 'H:mm' clock text."""
    return _reading_times(spark, data_dir).select("ts", hour_text(F.col("ts")).alias("hour"))


def stamp_update_time(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Turbine rows with the audit column ``last_update_at`` set to ``as_of``."""
    return stamp(common.turbine_rows(spark, data_dir), as_of)


def weather_alert_flag(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Weather rows flagged when the temperature is strictly above ``threshold``."""
    return routing.weather_alert_flag(common.weather_rows(spark, data_dir), threshold)


def telemetry_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily validation counts of the messages, by UTC arrival day."""
    return routing.telemetry_parse_audit(common.parsed(spark, data_dir, keep=("enqueued_at",)))


def telemetry_quality_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable messages, decoded, to a clean telemetry table and all others
    to a quarantine table with the reason; returns the quarantine."""
    judged = stage(judge_messages(common.source(spark, data_dir, "hub_messages")))
    folder = new_run_dir(spark, "admission")
    clean = judged.rows.where("reason is null").select("sequence_no", *READING_FIELDS, "date")
    overwrite(clean, f"{folder}/telemetry", "date")
    rejected = judged.rows.where("reason is not null").select("sequence_no", "enqueued_at", "body", "reason")
    quarantine = overwrite(rejected, f"{folder}/quarantine")
    judged.discard()
    return quarantine


def turbine_ten_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute turbine means, labelled by the rounded earliest reading."""
    return rollups.turbine_ten_minute(common.turbine_rows(spark, data_dir))


def weather_ten_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute weather means and latest wind direction per station."""
    return rollups.weather_ten_minute(common.weather_rows(spark, data_dir))


def turbine_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly turbine means."""
    return rollups.turbine_hourly(common.turbine_rows(spark, data_dir))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather means and latest wind direction per station."""
    return rollups.weather_hourly(common.weather_rows(spark, data_dir))


def _write_silver(spark, buckets: DataFrame, name: str, as_of: str) -> DataFrame:
    changes = stamp(buckets, as_of)
    path = f"{new_run_dir(spark, name)}/{name}"
    return apply_changes(spark, changes, path, KEY, common.SILVER_SEQUENCE, drop=["bucket_start"])


def apply_changes_scd1(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Write the keyed ten-minute turbine silver table and read it back."""
    buckets = rollups.turbine_ten_minute(common.turbine_rows(spark, data_dir))
    out = _write_silver(spark, buckets, "silver_agg_turbine_data", as_of)
    return out.select("date", "window", "deviceId", "rpm", "angle", "last_update_at")


def weather_silver_ten_minute(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Write the keyed ten-minute weather silver table and read it back."""
    buckets = rollups.weather_ten_minute(common.weather_rows(spark, data_dir))
    out = _write_silver(spark, buckets, "silver_agg_weather_data", as_of)
    return out.select(
        "date", "window", "deviceId", "temperature", "humidity", "windspeed", "winddirection", "last_update_at"
    )
