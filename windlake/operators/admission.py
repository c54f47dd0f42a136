"""Admission of device messages: which are usable, and why the others are not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlake.functions.telemetry import parse_telemetry
from windlake.schemas import READING_FIELDS


def judge_messages(messages: DataFrame) -> DataFrame:
    """Decode each message once and give the ``reason`` to reject it, null if none.

    Rows with equal ``sequence_no`` are copies of one message. Of messages with
    the same body, the one with the lowest ``sequence_no`` counts and the others
    were redelivered. That number is found by a plain minimum and joined back on
    ``sequence_no``, so a body sent a million times never meets in one task.
    """
    once = messages.select("sequence_no", "enqueued_at", "body").dropDuplicates(["sequence_no"])
    first = messages.groupBy("body").agg(F.min("sequence_no").alias("sequence_no")).select("sequence_no", F.lit(True).alias("is_first"))
    parsed = parse_telemetry(once, "body", keep=("sequence_no", "enqueued_at", "body")).join(first, "sequence_no", "left")
    unreadable = reduce(lambda a, b: a & b, (F.col(c).isNull() for c in READING_FIELDS))
    weather = F.coalesce("humidity", "windspeed").isNotNull() | F.col("winddirection").isNotNull()
    reason = (
        F.when(unreadable, "unreadable")
        .when(F.col("timestamp").isNull(), "no_timestamp")
        .when(F.col("deviceId").isNull(), "no_device")
        .when(F.col("temperature").isNull() & weather, "no_temperature")
        .when(F.col("is_first").isNull(), "redelivered")
    )
    return parsed.withColumn("reason", reason).drop("is_first")
