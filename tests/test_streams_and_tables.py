"""Multi-run streams, restarts, upserts on storage, schema evolution and
exact landing copies, on small rows written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from windlake.operators.rollups import turbine_hourly, turbine_ten_minute
from windlake.plans.history import append_evolving_schema
from windlake.session import finer_tasks
from windlake.sources.landing import copy_to_landing
from windlake.sources.tables import apply_changes_scd1, register_external_table, upsert_by_key
from windlake.streaming.scans import file_stream
from windlake.streaming.sinks import stream_drain_resume, stream_fanout
from windlake.streaming.stateful import stream_watermarked_window
from windlake.streaming.upsert import stream_upsert

T = dt.datetime
D = dt.date
SCHEMA = "date date, timestamp timestamp, deviceId string, rpm double, angle double"


@pytest.fixture()
def root(tmp_root):
    path = os.path.join(tmp_root, uuid.uuid4().hex[:10])
    os.makedirs(path)
    return path


def land(spark, folder, rows):
    data = [(t.date(), t, "WindTurbine-1", v, 0.0) for t, v in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


RUNS = [
    [(T(2024, 1, 1, 10, 1), 1.0), (T(2024, 1, 1, 10, 9), 3.0), (T(2024, 1, 1, 10, 15), 5.0)],
    [(T(2024, 1, 1, 10, 2), 5.0), (T(2024, 1, 1, 10, 31), 7.0)],
    [(T(2024, 1, 1, 10, 3), 99.0), (T(2024, 1, 1, 11, 0), 0.0)],
]


def test_watermark_emits_closed_buckets_once_and_drops_late_rows(spark, root):
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ck"
    schema = spark.createDataFrame([], SCHEMA).schema
    seen = []
    for rows in RUNS:
        land(spark, landing, rows)
        buckets = stream_watermarked_window(file_stream(spark, landing, schema), turbine_ten_minute)
        stream_drain_resume(buckets, sink, ckpt)
        out = spark.read.parquet(sink) if os.path.exists(f"{sink}/_spark_metadata") else None
        seen.append({} if out is None else {r["bucket_start"]: r["rpm"] for r in out.collect()})
    assert seen[0] == {}
    assert seen[1] == {T(2024, 1, 1, 10): 3.0, T(2024, 1, 1, 10, 10): 5.0}
    assert seen[2] == {T(2024, 1, 1, 10): 3.0, T(2024, 1, 1, 10, 10): 5.0, T(2024, 1, 1, 10, 30): 7.0}


def test_hourly_update_revises_with_late_rows(spark, root):
    landing, target, ckpt = f"{root}/in", f"{root}/silver", f"{root}/ck"
    schema = spark.createDataFrame([], SCHEMA).schema
    means = []
    for rows in RUNS:
        land(spark, landing, rows)
        stream_upsert(turbine_hourly(file_stream(spark, landing, schema)), target, ["date", "window", "deviceId"], ckpt)
        hour10 = spark.read.parquet(target).where(F.col("window") == F.lit(T(2024, 1, 1, 10))).collect()
        means.append(round(hour10[0]["rpm"], 6))
    assert means == [3.0, 4.2, 20.0]
    assert spark.read.parquet(target).count() == 2


def test_drain_resume_reads_only_new_files(spark, root):
    landing, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ck"
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, RUNS[0])
    stream_drain_resume(file_stream(spark, landing, schema, max_files=1), sink, ckpt)
    assert spark.read.parquet(sink).count() == 3
    stream_drain_resume(file_stream(spark, landing, schema, max_files=1), sink, ckpt)
    assert spark.read.parquet(sink).count() == 3
    land(spark, landing, RUNS[1])
    stream_drain_resume(file_stream(spark, landing, schema, max_files=1), sink, ckpt)
    assert spark.read.parquet(sink).count() == 5


def test_upsert_by_key_rewrites_only_touched_partitions(spark, root):
    path = f"{root}/t"
    schema = "k string, date date, v int"
    target = spark.createDataFrame([("a", D(2024, 1, 1), 1), ("b", D(2024, 1, 2), 2)], schema)
    upsert_by_key(spark, target, path, ["k", "date"])
    untouched = sorted(os.listdir(f"{path}/date=2024-01-01"))
    updates = spark.createDataFrame([("b", D(2024, 1, 2), 3), ("c", D(2024, 1, 3), 4)], schema)
    upsert_by_key(spark, updates, path, ["k", "date"])
    out = upsert_by_key(spark, updates, path, ["k", "date"])
    assert sorted(map(tuple, out.collect())) == [("a", D(2024, 1, 1), 1), ("b", D(2024, 1, 2), 3), ("c", D(2024, 1, 3), 4)]
    assert sorted(os.listdir(f"{path}/date=2024-01-01")) == untouched


def test_scd1_on_storage_ignores_arrival_order(spark, root):
    schema = "k string, date date, seq int, v string"
    newer = spark.createDataFrame([("k", D(2024, 1, 1), 2, "new")], schema)
    older = spark.createDataFrame([("k", D(2024, 1, 1), 1, "old"), (None, D(2024, 1, 1), 1, "null key")], schema)
    a = apply_changes_scd1(spark, newer, f"{root}/a", ["k", "date"], ["seq"])
    a = apply_changes_scd1(spark, older, f"{root}/a", ["k", "date"], ["seq"])
    b = apply_changes_scd1(spark, older, f"{root}/b", ["k", "date"], ["seq"])
    b = apply_changes_scd1(spark, newer, f"{root}/b", ["k", "date"], ["seq"])
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert ("k", D(2024, 1, 1), 2, "new") in [tuple(r) for r in a.collect()]


def test_schema_evolution_accepts_added_and_rejects_changed_columns(spark, root):
    landing, target = f"{root}/in", f"{root}/out"
    args = (spark, landing, target, f"{root}/ck", f"{root}/schema")
    spark.createDataFrame([("d1", 0)], "deviceId string, maintenance int").write.mode("append").parquet(landing)
    append_evolving_schema(*args)
    spark.createDataFrame([("d2", 1, "note")], "deviceId string, maintenance int, reason string").write.mode(
        "append"
    ).parquet(landing)
    out = append_evolving_schema(*args)
    assert sorted(map(tuple, out.collect())) == [("d1", 0, None), ("d2", 1, "note")]
    spark.createDataFrame([("d3", "one")], "deviceId string, maintenance string").write.mode("append").parquet(landing)
    with pytest.raises(Exception):
        append_evolving_schema(*args)
    assert spark.read.parquet(target).count() == 2


def test_copy_to_landing_fails_without_output_on_bad_value(spark, root):
    # Made-up source rows: the second power value is not a number.
    src = spark.createDataFrame([("d", "1.5"), ("d", "lots")], "deviceId string, power string")
    with pytest.raises(Exception):
        copy_to_landing(src, f"{root}/bad", {"deviceId": "string", "power": "double"})
    assert not os.path.exists(f"{root}/bad/_SUCCESS")
    ok = spark.createDataFrame([("d", "1.5")], "deviceId string, power string")
    good = copy_to_landing(ok, f"{root}/good", {"deviceId": "string", "power": "double"})
    assert good.first()["power"] == 1.5
    assert all(f.endswith(".snappy.parquet") for f in os.listdir(f"{root}/good") if f.startswith("part-"))


def test_register_external_table_is_idempotent_and_sees_new_dates(spark, root):
    path = f"{root}/t"
    df = spark.createDataFrame([("a", D(2024, 1, 1))], "k string, date date")
    df.write.partitionBy("date").parquet(path)
    ns = f"ns_{uuid.uuid4().hex[:8]}"
    assert register_external_table(spark, ns, "t", path).count() == 1
    spark.createDataFrame([("b", D(2024, 1, 2))], "k string, date date").write.mode("append").partitionBy("date").parquet(path)
    assert register_external_table(spark, ns, "t", path).count() == 2


def test_streams_split_their_input_for_every_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 8 * cores, 1, 8 * cores).selectExpr("id", "date'2024-03-01' AS date")
    rows.write.parquet(f"{tmp_path}/readings")
    stream = file_stream(spark, f"{tmp_path}/readings", rows.schema)
    stream_fanout(stream, {"copy": (lambda r: r, f"{tmp_path}/copy", f"{tmp_path}/checkpoint")}, files=None)
    copy = spark.read.parquet(f"{tmp_path}/copy")
    assert copy.count() == 8 * cores
    assert len(copy.inputFiles()) >= 4 * cores  # each task leaves one file


def test_finer_tasks_leave_the_session_as_it_was(spark):
    least, most = "spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionBytes"
    spark.conf.set(most, "1m")
    try:
        with finer_tasks(spark):
            assert int(spark.conf.get(least)) > spark.sparkContext.defaultParallelism
            assert spark.conf.get(most) == "1m"
        assert spark.conf.get(least, None) is None
        assert spark.conf.get(most) == "1m"
    finally:
        spark.conf.unset(most)
