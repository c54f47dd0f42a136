"""Routing of parsed telemetry into the turbine and weather branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlake.schemas import READING_FIELDS, TURBINE_COLUMNS, WEATHER_COLUMNS


def is_weather() -> F.Column:
    """Routing rule: a reading is weather exactly when it has a temperature."""
    return F.col("temperature").isNotNull()


def route_turbine(parsed: DataFrame) -> DataFrame:
    """Rows without a temperature, with the turbine columns.

    Routing looks at ``temperature`` only, so unreadable payloads and weather
    readings whose temperature did not decode land here as well.
    """
    return parsed.where(~is_weather()).select(*TURBINE_COLUMNS)


def route_weather(parsed: DataFrame) -> DataFrame:
    """Rows with a temperature, with the weather columns, whatever the device."""
    return parsed.where(is_weather()).select(*WEATHER_COLUMNS)


def weather_alert_flag(weather: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Add ``weatherAlert``: true when the temperature is strictly above ``threshold``."""
    return weather.withColumn("weatherAlert", F.col("temperature") > F.lit(float(threshold)))


def telemetry_parse_audit(parsed: DataFrame, arrival_col: str = "enqueued_at") -> DataFrame:
    """Daily validation counts of incoming messages, by UTC arrival day.

    ``parsed`` is the output of ``parse_telemetry`` that kept the arrival time.
    Counts every message, the unreadable ones (all eight fields null), those
    without time or device, and how many each routing branch receives.
    """
    unreadable = F.lit(True)
    for name in READING_FIELDS:
        unreadable = unreadable & F.col(name).isNull()

    def count_if(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return (
        parsed.groupBy(F.to_date(arrival_col).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            count_if(unreadable).alias("unreadable"),
            count_if(F.col("timestamp").isNull()).alias("no_timestamp"),
            count_if(F.col("deviceId").isNull()).alias("no_device"),
            count_if(~is_weather()).alias("turbine_rows"),
            count_if(is_weather()).alias("weather_rows"),
        )
    )
