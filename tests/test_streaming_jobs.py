"""Streaming jobs, once drained, against reference SQL of the batch result."""

from __future__ import annotations

import pytest

from helpers import assert_same_bag, duck
from windlake.jobs import reference_sql as S
from windlake.jobs import streams

CASES = [
    ("message_stream_scan", streams.message_stream_scan, S.MESSAGE_STREAM_SCAN_SQL),
    ("partitioned_stream_sink", streams.partitioned_stream_sink, S.PARTITIONED_STREAM_SINK_SQL),
    ("table_stream_scan", streams.table_stream_scan, S.TABLE_STREAM_SCAN_SQL),
    ("register_external_table", streams.register_external_table, S.PARTITIONED_STREAM_SINK_SQL),
    ("stream_fanout", streams.stream_fanout, S.STREAM_FANOUT_SQL),
    ("stream_hourly_update", streams.stream_hourly_update, S.TURBINE_HOURLY_SQL),
    ("stream_upsert", streams.stream_upsert, S.TURBINE_HOURLY_SQL),
    ("hourly_silver_stream", streams.hourly_silver_stream, S.TURBINE_HOURLY_SQL),
    ("silence_alarms_stream", streams.silence_alarms_stream, S.SILENCE_ALARMS_SQL),
    ("stream_watermarked_window", streams.stream_watermarked_window, S.STREAM_WATERMARKED_WINDOW_SQL),
    ("stream_static_join", streams.stream_static_join, S.STREAM_STATIC_JOIN_SQL),
    ("stream_stream_join", streams.stream_stream_join, S.STREAM_STREAM_JOIN_SQL),
    ("ten_minute_gold_flow", streams.ten_minute_gold_flow, S.TEN_MINUTE_GOLD_FLOW_SQL),
    ("full_refresh", streams.full_refresh, S.TEN_MINUTE_GOLD_FLOW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_batch_sql(spark, sf_small, name, job, sql):
    assert_same_bag(job(spark, sf_small), duck(sf_small, sql))


@pytest.mark.parametrize("job", [streams.hourly_gold_stream, streams.hourly_gold_flow])
def test_hourly_gold_has_one_row_per_joined_key(spark, sf_small, job):
    gold = job(spark, sf_small)
    assert gold.groupBy("date", "window", "deviceId").count().where("count > 1").count() == 0
    keys = gold.select("date", "window", "deviceId", "rpm", "angle", "hour")
    assert_same_bag(keys, duck(sf_small, S.HOURLY_GOLD_KEYS_SQL))


ODD_CASES = [c for c in CASES if c[0] in ("stream_fanout", "ten_minute_gold_flow", "stream_stream_join")]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_stream_job_on_odd_rows(spark, data_root, name, job, sql):
    data_dir = data_root / "odd"
    if not data_dir.exists():
        data_dir = data_root.parent / "odd"
    if not data_dir.exists():
        pytest.skip("no odd data set")
    assert_same_bag(job(spark, str(data_dir)), duck(str(data_dir), sql))
