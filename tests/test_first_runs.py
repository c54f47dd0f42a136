"""The ten-minute pipeline starts on a handful of readings: gold is empty until
a bucket closes, and later runs fill it."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from test_hourly_pipeline import BODY, land_messages
from windlake.plans.layout import Layout
from windlake.plans.ten_minute import ten_minute_gold_flow
from windlake.schemas import GOLD_COLUMNS, MAINTENANCE_DAYS, POWER_READINGS
from windlake.streaming.scans import message_stream_scan


def test_gold_is_empty_until_a_bucket_closes(spark, tmp_root):
    root = os.path.join(tmp_root, f"first-{uuid.uuid4().hex[:8]}")
    lay = Layout(f"{root}/lake", namespace=f"first_{uuid.uuid4().hex[:8]}")
    day, extract = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    spark.createDataFrame([("T1", day, 0, extract, None)], MAINTENANCE_DAYS).write.parquet(f"{root}/maintenance")
    spark.createDataFrame([("T1", day, dt.datetime(2024, 1, 1, 10), 50.0, extract)], POWER_READINGS).write.parquet(f"{root}/power")

    def readings(clock):
        # Made-up readings of one turbine and the site station.
        stamp = f"2024-01-01 {clock}"
        return [
            {"timestamp": stamp, "deviceId": "T1", "rpm": 2.0, "angle": 1.0},
            {"timestamp": stamp, "deviceId": "W", "temperature": 5.0, "humidity": 80.0, "windspeed": 8.0, "winddirection": "W"},
        ]

    def run():
        return ten_minute_gold_flow(
            spark, lambda: message_stream_scan(spark, "parquet", {}, "body", BODY, f"{root}/messages"),
            lay, f"{root}/maintenance", f"{root}/power", "2024-01-03 00:00:00",
        )

    land_messages(spark, f"{root}/messages", readings("10:01:00"))
    first = run()
    assert first.count() == 0 and set(GOLD_COLUMNS) <= set(first.columns)
    land_messages(spark, f"{root}/messages", readings("11:30:00"))
    assert [(r.rpm, r.power, r.temperature) for r in run().collect()] == [(2.0, 50.0, 5.0)]
