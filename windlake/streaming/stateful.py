"""Stateful streaming aggregates: hourly updates without a watermark, and
watermarked ten-minute buckets that are emitted once closed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlake.functions.telemetry import parse_telemetry
from windlake.operators.rollups import turbine_hourly


def stream_hourly_update(turbine: DataFrame, rollup: Callable[[DataFrame], DataFrame] = turbine_hourly) -> DataFrame:
    """Hourly means over a stream, with no watermark.

    Written in ``update`` output mode, each micro-batch emits the new full
    value of every hour it touched; a late row revises its hour whenever it
    arrives. State is never evicted, as every hour stays open.
    """
    return rollup(turbine)


def stream_watermarked_window(
    sdf: DataFrame, rollup: Callable[[DataFrame], DataFrame], delay: str = "10 minutes"
) -> DataFrame:
    """A ten-minute rollup with an event-time watermark of ``delay``.

    Written in ``append`` mode, a bucket is emitted once, when the watermark
    (latest reading time seen in earlier batches minus ``delay``) passes its
    end; rows arriving for a closed bucket are dropped and its state evicted.
    """
    return rollup(sdf.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay))


def silence_alarms(messages: DataFrame, payload_col: str = "body", arrived: str = "enqueued_at", after: int = 10) -> DataFrame:
    """An alarm for each time a device has sent nothing for over ``after`` minutes.

    Written in ``append`` mode, a device's alarm is given once, as soon as the
    messages of others show that the time has passed; its next message, if
    any, comes too late to withdraw it. Only arrival times count. A session of
    messages ends ``after`` minutes behind its last, which is the alarm.
    """
    # Watermarks count whole milliseconds, so microseconds are taken for these:
    # exactly ``after`` minutes raise no alarm.
    clock = F.timestamp_micros(F.unix_micros(arrived) * 1000).alias("_clock")
    ticking = messages.select(payload_col, clock).withWatermark("_clock", "1 millisecond")
    # Decoding comes after the watermark, so messages without a device move the clock too.
    sent = parse_telemetry(ticking, payload_col, keep=("_clock",)).where(F.col("deviceId").isNotNull())
    sessions = sent.groupBy("deviceId", F.session_window("_clock", f"{after * 1000} minutes").alias("session")).agg(F.count("*"))
    alarm = F.timestamp_micros(F.expr("unix_micros(session.end) DIV 1000"))
    return sessions.select("deviceId", (alarm - F.expr(f"INTERVAL {after} MINUTES")).alias("last_seen"), alarm.alias("alarm_at"))
