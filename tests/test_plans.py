"""Physical-plan properties: cut-offs reach the Parquet scan, date partitions
are pruned, the JSON payload is decoded once per row, and no job runs Python
code per row."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from windlake.functions.telemetry import _only_text
from windlake.jobs import fleet, gold, reports, sources, telemetry
from windlake.operators import reports as R
from windlake.streaming.scans import table_stream_scan
from windlake.streaming.sinks import stream_fanout

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_date_cutoff_is_pushed_into_the_scan(spark, sf_small):
    power = spark.read.parquet(f"{sf_small}/power_readings.parquet")
    maint = spark.read.parquet(f"{sf_small}/maintenance_days.parquet")
    text = plan_text(R.power_loss_daily(power, maint, "2024-03-22 12:00:00"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    assert all("LessThanOrEqual(date,2024-03-22)" in line for line in scans)


def test_recent_window_prunes_date_partitions(spark, tmp_root):
    path = os.path.join(tmp_root, f"parts-{uuid.uuid4().hex[:8]}")
    rows = [(dt.date(2024, 3, d), dt.datetime(2024, 3, d, 12), "t") for d in range(1, 29)]
    spark.createDataFrame(rows, "date date, window timestamp, deviceId string").write.partitionBy("date").parquet(path)
    recent = R.recent(spark.read.parquet(path), "2024-03-22 12:00:00")
    text = plan_text(recent)
    assert "PartitionFilters: [isnotnull(date" in text and "2024-03-14" in text
    assert recent.count() == 8


def test_payload_decoded_once_per_branch(spark, sf_small):
    text = plan_text(telemetry.route_turbine(spark, sf_small))
    assert text.count("from_json(") == 1


def test_payload_is_not_parsed_again_for_an_absent_field(spark):
    row = spark.createDataFrame([("T", None)], "deviceId string, winddirection string")
    unread = row.withColumn("_payload", F.raise_error(F.lit("parsed again")).cast("string"))
    assert unread.select(_only_text("winddirection")).first()[0] is None


def test_nearest_weather_reads_staged_readings_in_linear_time(spark, sf_small):
    text = plan_text(fleet.nearest_weather_join(spark, sf_small))
    assert "from_json(" not in text and "unboundedfollowing" not in text.lower()


def test_copies_of_a_partitioned_table_are_not_shuffled(spark, tmp_path):
    rows = spark.range(90).selectExpr("id", "date_add(date'2024-03-01', int(id % 3)) AS date")
    rows.repartition(2).write.partitionBy("date").parquet(f"{tmp_path}/table")
    stream = table_stream_scan(spark, f"{tmp_path}/table", rows.schema)
    routes = {str(n): (lambda df, n=n: df.where(F.col("id") % 2 == n), f"{tmp_path}/{n}", f"{tmp_path}/c{n}") for n in (0, 1)}
    queries = stream_fanout(stream, routes, files=None)
    for name, query in queries.items():
        assert "Exchange" not in query._jsq.explainInternal(False)
        assert len(list((tmp_path / name).glob("date=*/*.parquet"))) <= 6
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == 45


JOBS = [
    telemetry.parse_telemetry,
    telemetry.telemetry_parse_audit,
    telemetry.turbine_ten_minute,
    telemetry.weather_ten_minute,
    telemetry.turbine_hourly,
    telemetry.weather_hourly,
    gold.join_weather,
    gold.join_maintenance,
    gold.join_power,
    gold.gold_hourly,
    gold.gold_check,
    gold.gold_check_diff,
    reports.daily_summary,
    reports.power_loss_daily,
    reports.power_loss_total,
    reports.zero_fill_series,
    reports.dedup_by_key,
    reports.maintenance_count_by_day,
    sources.jdbc_list_columns,
    sources.maintenance_calendar,
    sources.power_grid,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_bucket_means_combine_before_the_shuffle(spark, sf_small):
    text = plan_text(telemetry.turbine_ten_minute(spark, sf_small))
    lines = text.splitlines()
    partial = max(i for i, line in enumerate(lines) if "partial_avg" in line)
    shuffle = min(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert shuffle < partial


def test_hot_device_gives_exact_means(spark):
    # Made-up readings: one turbine sends a third of all rows.
    from windlake.operators.rollups import turbine_ten_minute

    base = dt.datetime(2024, 1, 1, 10)
    rows = [(base.date(), base + dt.timedelta(seconds=s), "hot", float(s % 7), 1.0) for s in range(3000)]
    rows += [(base.date(), base + dt.timedelta(seconds=s), f"t{s % 20}", 2.0, 1.0) for s in range(6000)]
    df = spark.createDataFrame(rows, "date date, timestamp timestamp, deviceId string, rpm double, angle double")
    got = {(r["bucket_start"], r["deviceId"]): r["rpm"] for r in turbine_ten_minute(df.repartition(16)).collect()}
    for minute in range(0, 50, 10):
        start = base + dt.timedelta(minutes=minute)
        vals = [float(s % 7) for s in range(3000) if minute * 60 <= s < (minute + 10) * 60]
        assert got[(start, "hot")] == sum(vals) / len(vals)
