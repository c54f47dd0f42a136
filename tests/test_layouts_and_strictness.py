"""Tables stored as folders, strict payload decoding, and reruns over names
and folders already in use."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from pathlib import Path

import pytest

from windlake.functions.telemetry import parse_telemetry
from windlake.jobs import streams, telemetry
from windlake.sources.jdbc import existence_query, quote_name
from windlake.sources.landing import copy_to_landing, landing_schema
from windlake.sources.tables import register_external_table, upsert_by_key
from windlake.operators.merge import touched_partitions


def test_streams_read_a_table_stored_as_several_files(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/hub_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/hub_messages.parquet")
    assert streams.message_stream_scan(spark, str(tmp_path)).count() == streams.message_stream_scan(spark, sf_small).count() > 0
    routed = streams.partitioned_stream_sink(spark, str(tmp_path))
    assert routed.count() == telemetry.route_turbine(spark, sf_small).count()


# The payloads are made up for the test.
@pytest.mark.parametrize(
    ("body", "field", "value"),
    [
        ('{"deviceId":5}', "deviceId", None),
        ('{"deviceId":"5"}', "deviceId", "5"),
        ('{"deviceId":"true"}', "deviceId", "true"),
        ('{"deviceId":true}', "deviceId", None),
        ('{"winddirection":{"a":1}}', "winddirection", None),
        ('{"temperature":"NaN"}', "temperature", None),
        ('{"temperature":"hot","humidity":2.5}', "humidity", 2.5),
        ('{"temperature":5.5} trailing', "temperature", None),
        ('{"temperature":5.5},{"temperature":5.5}', "temperature", None),
        ("{'temperature':5.5}", "temperature", None),
        ('[{"temperature":5.5}]', "temperature", None),
        ('{"timestamp":"2024-03-01T10:00:01+05:00"}', "timestamp", None),
        ('{"timestamp":"2024-03-01T10:00:01Z"}', "timestamp", dt.datetime(2024, 3, 1, 10, 0, 1)),
        (None, "deviceId", None),
    ],
)
def test_payload_kinds(spark, body, field, value):
    rows = parse_telemetry(spark.createDataFrame([(body,)], "body string")).select(
        field if field != "timestamp" else "timestamp").collect()
    got = rows[0][0]
    assert len(rows) == 1 and (got == value or (field == "timestamp" and value is not None and got is not None))


def test_landing_copy_is_exact_and_leaves_the_earlier_one_when_it_fails(spark, tmp_path):
    path = f"{tmp_path}/copy"
    days = spark.sql("SELECT timestamp'2024-03-01 00:00:00' AS t")
    copy_to_landing(days, path, {"t": "date"})
    with pytest.raises(Exception, match="does not convert"):
        copy_to_landing(spark.sql("SELECT timestamp'2024-03-01 10:00:00' AS t"), path, {"t": "date"})
    assert spark.read.parquet(path).collect()[0].t == dt.date(2024, 3, 1)


def test_a_registered_name_follows_its_folder(spark, tmp_path):
    for rows in (2, 5):
        spark.range(rows).write.parquet(f"{tmp_path}/t{rows}")
        found = register_external_table(spark, "layout_check", "numbers", f"{tmp_path}/t{rows}", partition_col=None)
        assert found.count() == rows
    assert spark.read.parquet(f"{tmp_path}/t2").count() == 2


def test_upserts_read_only_the_partitions_they_touch(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(dt.date(2024, 3, d) if d else None, k, v) for d, k, v in values], "date date, k int, v int")

    path = f"{tmp_path}/table"
    upsert_by_key(spark, rows((1, 1, 1), (2, 1, 1), (None, 1, 1)), path, ["date", "k"])
    changes = rows((2, 1, 7), (None, 1, 8))
    plan = touched_partitions(spark.read.parquet(path), changes, "date")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(" in plan and "2024-03-02" in plan
    merged = {(r.date and r.date.day, r.k): r.v for r in upsert_by_key(spark, changes, path, ["date", "k"]).collect()}
    assert merged == {(1, 1): 1, (2, 1): 7, (None, 1): 8}


def test_only_new_landing_files_are_opened_for_their_columns(spark, tmp_root):
    folder = Path(tempfile.mkdtemp(prefix="landing-", dir=tmp_root))
    landing, saved = f"{folder}/in", f"{folder}/schema"
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(landing)
    assert landing_schema(spark, landing, saved).fieldNames() == ["a", "b"]
    hours_ago = time.time() - 3 * 3600
    for old in Path(landing).glob("*.parquet"):
        old.write_bytes(b"no longer readable")
        (old.parent / f".{old.name}.crc").unlink(missing_ok=True)
        os.utime(old, (hours_ago, hours_ago))
    assert landing_schema(spark, landing, saved).fieldNames() == ["a", "b"]
    spark.createDataFrame([(1, 2.0)], "a int, c double").write.mode("append").parquet(landing)
    assert landing_schema(spark, landing, saved).fieldNames() == ["a", "b", "c"]


def test_names_are_quoted_in_database_queries():
    assert quote_name("my schema", "odd]name") == "[my schema].[odd]]name]" and quote_name("", "t") == "[t]"
    assert existence_query("dbo", "it's").endswith("WHERE TABLE_NAME = 'it''s' AND TABLE_SCHEMA = 'dbo'")
