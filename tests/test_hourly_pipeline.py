"""The hourly pipeline over two runs: a late reading revises its hour in
silver, and gold ends with the latest silver version, not a stale one."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import types as T

from windlake.plans import hourly
from windlake.plans.layout import Layout
from windlake.schemas import MAINTENANCE_DAYS, POWER_READINGS
from windlake.streaming.scans import file_stream, message_stream_scan

BODY = T.StructType([T.StructField("body", T.BinaryType())])


def land_messages(spark, folder, readings):
    # Made-up device messages for one turbine and the site station.
    rows = [(bytearray(json.dumps(r).encode("utf-8")),) for r in readings]
    spark.createDataFrame(rows, BODY).coalesce(1).write.mode("append").parquet(folder)


def test_late_reading_reaches_gold_with_its_latest_version(spark, tmp_root):
    root = os.path.join(tmp_root, f"hourly-{uuid.uuid4().hex[:8]}")
    lay = Layout(f"{root}/lake", namespace=f"hourly_{uuid.uuid4().hex[:8]}")
    messages_dir, maint_dir, power_dir = f"{root}/messages", f"{root}/maintenance", f"{root}/power"
    day = dt.date(2024, 1, 1)
    spark.createDataFrame(
        [("WindTurbine-1", day, 0, dt.datetime(2024, 1, 2), None)], MAINTENANCE_DAYS
    ).write.parquet(maint_dir)
    spark.createDataFrame(
        [("WindTurbine-1", day, dt.datetime(2024, 1, 1, 10), 50.0, dt.datetime(2024, 1, 2))], POWER_READINGS
    ).write.parquet(power_dir)

    def turbine(ts, rpm):
        return {"timestamp": ts, "deviceId": "WindTurbine-1", "rpm": rpm, "angle": 1.0}

    weather = {"timestamp": "2024-01-01 10:10:00", "deviceId": "WeatherCapture", "temperature": 5.0,
               "humidity": 80.0, "windspeed": 8.0, "winddirection": "W"}

    def messages():
        return message_stream_scan(spark, "parquet", {}, "body", BODY, messages_dir)

    def run():
        hourly.hourly_silver_stream(spark, messages, lay)
        return hourly.hourly_gold_stream(
            spark, lay, file_stream(spark, maint_dir, MAINTENANCE_DAYS), file_stream(spark, power_dir, POWER_READINGS)
        )

    land_messages(spark, messages_dir, [turbine("2024-01-01 10:05:00", 2.0), turbine("2024-01-01 10:20:00", 4.0), weather])
    first = run().collect()
    assert [(r["rpm"], r["power"], r["maintenance"], r["hour"]) for r in first] == [(3.0, 50.0, 0, "10:00")]

    land_messages(spark, messages_dir, [turbine("2024-01-01 10:50:00", 12.0)])
    second = run().collect()
    assert [(r["rpm"], r["power"], r["temperature"]) for r in second] == [(6.0, 50.0, 5.0)]
