"""Hand-worked cases for the operators, on small rows built here, including
odd rows: nulls, repeats, malformed payloads, ties and late arrivals."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from windlake.functions.telemetry import parse_telemetry
from windlake.functions.time import hour_label, nearest_slot_label
from windlake.operators import gold as G
from windlake.operators import reports as R
from windlake.operators.merge import latest_changes, record_load_times, upsert_rows
from windlake.operators.rollups import dedup_by_key, turbine_hourly, turbine_ten_minute, weather_ten_minute
from windlake.operators.routing import route_turbine, route_weather, weather_alert_flag

T = dt.datetime
D = dt.date


def messages(spark, payloads):
    rows = [(bytearray(p.encode("utf-8")),) for p in payloads]
    return spark.createDataFrame(rows, "body binary")


def turbine(spark, rows):
    """rows: (timestamp, rpm) for WindTurbine-1."""
    data = [(t.date(), t, "WindTurbine-1", rpm, 0.0) for t, rpm in rows]
    return spark.createDataFrame(data, "date date, timestamp timestamp, deviceId string, rpm double, angle double")


def test_nearest_slot_label_rounds_half_up(spark):
    times = [T(2024, 1, 1, 10, 4, 59), T(2024, 1, 1, 10, 5), T(2024, 1, 1, 10, 25), T(2024, 1, 1, 10, 55), T(2024, 1, 1, 23, 57)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r[0] for r in df.select(nearest_slot_label(F.col("ts"))).collect()]
    assert got == [T(2024, 1, 1, 10), T(2024, 1, 1, 10, 10), T(2024, 1, 1, 10, 30), T(2024, 1, 1, 11), T(2024, 1, 2)]


def test_hour_label_has_no_leading_zero(spark):
    times = [T(2024, 1, 1, 9, 5, 30), T(2024, 1, 1, 0, 0), T(2024, 1, 1, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    assert [r[0] for r in df.select(hour_label(F.col("ts"))).collect()] == ["9:05", "0:00", "23:59"]


def test_parse_and_route_odd_payloads(spark):
    # Made-up payloads: malformed text, a truncated object, an unreadable
    # temperature, a misspelt key and an ISO time with a zone.
    payloads = [
        "oops",
        '{"timestamp":"2024-03-01 10:00:00","deviceId":"Wea',
        '{"timestamp":"2024-03-01 10:00:00","deviceId":"WeatherCapture","temperature":"hot","humidity":5.5}',
        '{"timestamp":"2024-03-01T10:00:01Z","deviceid":"WindTurbine-1","rpm":2.5}',
        '{"timestamp":"2024-03-01 23:59:59","deviceId":"WeatherCapture","temperature":30.0625,"winddirection":"sw"}',
    ]
    parsed = parse_telemetry(messages(spark, payloads))
    rows = parsed.collect()
    assert len(rows) == 5
    assert all(v is None for v in rows[0]) and all(v is None for v in rows[1])
    assert rows[2]["temperature"] is None and rows[2]["humidity"] == 5.5 and rows[2]["deviceId"] == "WeatherCapture"
    assert rows[3]["deviceId"] is None and rows[3]["timestamp"] == T(2024, 3, 1, 10, 0, 1) and rows[3]["rpm"] == 2.5
    assert rows[4]["date"] == D(2024, 3, 1) and rows[4]["winddirection"] == "sw"
    assert route_turbine(parsed).count() == 4
    weather = route_weather(parsed)
    assert weather.count() == 1
    assert weather_alert_flag(weather).first()["weatherAlert"] is True


def test_alert_threshold_is_strict(spark):
    df = spark.createDataFrame([(30.0,), (30.0625,)], "temperature double")
    assert [r[1] for r in weather_alert_flag(df).collect()] == [False, True]


def test_collision_keeps_later_bucket(spark):
    buckets = turbine_ten_minute(turbine(spark, [(T(2024, 1, 1, 10, 7), 2.0), (T(2024, 1, 1, 10, 12), 8.0)]))
    assert sorted(r["window"] for r in buckets.collect()) == [T(2024, 1, 1, 10, 10)] * 2
    changes = buckets.withColumn("last_update_at", F.lit(T(2024, 1, 2)))
    silver = latest_changes(changes, ["date", "window", "deviceId"], ["last_update_at", "bucket_start"], ["bucket_start"])
    assert [(r["rpm"]) for r in silver.collect()] == [8.0]
    assert "bucket_start" not in silver.columns


def test_midnight_label_keeps_date(spark):
    row = turbine_ten_minute(turbine(spark, [(T(2024, 1, 1, 23, 57), 1.0)])).first()
    assert row["date"] == D(2024, 1, 1) and row["window"] == T(2024, 1, 2)


def test_null_device_is_its_own_group_and_null_time_dropped(spark):
    data = [
        (D(2024, 1, 1), T(2024, 1, 1, 10, 1), None, 1.0, None),
        (D(2024, 1, 1), T(2024, 1, 1, 10, 2), None, 3.0, None),
        (None, None, "WindTurbine-1", 5.0, 1.0),
    ]
    df = spark.createDataFrame(data, "date date, timestamp timestamp, deviceId string, rpm double, angle double")
    rows = turbine_ten_minute(df).collect()
    assert len(rows) == 1 and rows[0]["deviceId"] is None and rows[0]["rpm"] == 2.0 and rows[0]["angle"] is None


def test_latest_direction_by_reading_time_not_arrival(spark):
    data = [
        (D(2024, 1, 1), "WeatherCapture", T(2024, 1, 1, 10, 8), 1.0, 1.0, 1.0, "SW"),
        (D(2024, 1, 1), "WeatherCapture", T(2024, 1, 1, 10, 2), 1.0, 1.0, 1.0, "W"),
        (D(2024, 1, 1), "WeatherCapture", T(2024, 1, 1, 10, 13), 1.0, 1.0, 1.0, None),
        (D(2024, 1, 1), "WeatherCapture", T(2024, 1, 1, 10, 13), 1.0, 1.0, 1.0, "NW"),
        (D(2024, 1, 1), "WeatherCapture", T(2024, 1, 1, 10, 13), 1.0, 1.0, 1.0, "W"),
    ]
    df = spark.createDataFrame(
        data,
        "date date, deviceId string, timestamp timestamp, temperature double, humidity double, windspeed double, winddirection string",
    )
    got = {r["bucket_start"]: r["winddirection"] for r in weather_ten_minute(df).collect()}
    assert got == {T(2024, 1, 1, 10): "SW", T(2024, 1, 1, 10, 10): "W"}


def test_hourly_gold_takes_the_hour_start_power_sample(spark):
    t = turbine_hourly(turbine(spark, [(T(2024, 1, 1, 10, 20), 4.0)]))
    w = spark.createDataFrame(
        [(D(2024, 1, 1), T(2024, 1, 1, 10), "WeatherCapture", 1.0, 2.0, 3.0, "W")],
        "date date, window timestamp, deviceId string, temperature double, humidity double, windspeed double, winddirection string",
    )
    m = spark.createDataFrame([("WindTurbine-1", D(2024, 1, 1), 0)], "deviceId string, date date, maintenance int")
    p = spark.createDataFrame(
        [("WindTurbine-1", D(2024, 1, 1), T(2024, 1, 1, 10, 10 * i), 10.0 * (i + 1)) for i in range(6)],
        "deviceId string, date date, window timestamp, power double",
    )
    rows = G.gold_hourly(t, w, m, p).collect()
    assert [(r["power"], r["hour"]) for r in rows] == [(10.0, "10:00")]


def test_two_stations_and_device_overlap(spark):
    t = spark.createDataFrame(
        [(D(2024, 1, 1), T(2024, 1, 1, 10), f"WindTurbine-{i}", 1.0, 1.0) for i in (0, 1)],
        "date date, window timestamp, deviceId string, rpm double, angle double",
    )
    w = spark.createDataFrame(
        [(D(2024, 1, 1), T(2024, 1, 1, 10), s, 1.0, 2.0, 3.0, "W") for s in ("WeatherCapture", "WeatherCapture-B")],
        "date date, window timestamp, deviceId string, temperature double, humidity double, windspeed double, winddirection string",
    )
    m = spark.createDataFrame([(f"WindTurbine-{i}", D(2024, 1, 1), 0) for i in (1, 10)], "deviceId string, date date, maintenance int")
    p = spark.createDataFrame(
        [(f"WindTurbine-{i}", D(2024, 1, 1), T(2024, 1, 1, 10), 5.0) for i in (1, 10)],
        "deviceId string, date date, window timestamp, power double",
    )
    gold = G.gold_ten_minute(t, w, m, p, "2024-01-02 00:00:00").collect()
    assert len(gold) == 2 and {r["deviceId"] for r in gold} == {"WindTurbine-1"}
    assert G.gold_check_diff(
        G.gold_ten_minute(t, w, m, p), G.gold_check(spark, t.withColumn("last_update_at", F.current_timestamp()), w, m, p)
    ).count() == 0


def test_gold_check_diff_names_planted_differences(spark):
    row = (D(2024, 1, 1), T(2024, 1, 1, 10), "T1", 1.0, 2.0, 3.0, 4.0, 5.0, "W", 0, 6.0)
    other = (*row[:2], "T2", *row[3:])
    null = (*row[:2], "T3", None, *row[4:8], None, *row[9:])
    third = (*row[:3], 1 / 3, *row[4:])
    close = (*row[:3], 1 / 3 + 1e-13, *row[4:])
    schema = "date date, window timestamp, deviceId string, rpm double, angle double, temperature double, humidity double, windspeed double, winddirection string, maintenance int, power double"
    gold = spark.createDataFrame([row, row, row, other, null, third], schema)
    check = spark.createDataFrame([row, null, null, null, close], schema)
    found = {(r.side, r.deviceId, r.rpm, r.copies) for r in G.gold_check_diff(gold, check).collect()}
    assert found == {("gold_only", "T1", 1.0, 2), ("gold_only", "T2", 1.0, 1), ("check_only", "T3", None, 2)}


def loss_inputs(spark, extra_power=(), extra_maint=()):
    power = [
        ("WindTurbine-1", D(2024, 1, 1), T(2024, 1, 1, 10), 10.0),
        ("WindTurbine-1", D(2024, 1, 1), T(2024, 1, 1, 10, 10), 20.0),
        ("WindTurbine-2", D(2024, 1, 1), T(2024, 1, 1, 10), 5.0),
        *extra_power,
    ]
    maint = [("WindTurbine-1", D(2024, 1, 1), 0), ("WindTurbine-2", D(2024, 1, 1), 1), *extra_maint]
    p = spark.createDataFrame(power, "deviceId string, date date, window timestamp, power double")
    m = spark.createDataFrame(maint, "deviceId string, date date, maintenance int")
    return p, m


def test_power_loss_daily_and_total(spark):
    p, m = loss_inputs(
        spark,
        extra_power=[("WindTurbine-1", D(2024, 2, 1), T(2024, 2, 1, 10), 7.0), ("WindTurbine-10", D(2024, 1, 1), None, 9.0)],
        extra_maint=[("WindTurbine-1", D(2024, 2, 1), 1), ("WindTurbine-10", D(2024, 1, 1), 0)],
    )
    daily = [tuple(r) for r in R.power_loss_daily(p, m, "2024-01-15 00:00:00").collect()]
    assert daily == [(D(2024, 1, 1), "WindTurbine-1", 30.0, 30.0, 0.0), (D(2024, 1, 1), "WindTurbine-2", 0.0, 5.0, 5.0)]
    assert tuple(R.power_loss_total(p, m).first()) == (30.0, 42.0, 12.0)


def test_duplicate_flag_doubles_the_sums(spark):
    p, m = loss_inputs(spark, extra_maint=[("WindTurbine-1", D(2024, 1, 1), 0)])
    row = R.power_loss_daily(p, m, "2024-01-15 00:00:00").where("deviceId = 'WindTurbine-1'").first()
    assert (row["daily_actual_power"], row["daily_theoretical_power"]) == (60.0, 60.0)


def test_power_loss_total_is_null_on_empty_input(spark):
    p, m = loss_inputs(spark)
    assert tuple(R.power_loss_total(p.limit(0), m).first()) == (None, None, None)


def test_healthy_day_counts_zero(spark):
    m = spark.createDataFrame(
        [("WindTurbine-1", D(2024, 1, 1), 0), ("WindTurbine-2", D(2024, 1, 1), 0)], "deviceId string, date date, maintenance int"
    )
    rows = R.maintenance_count_by_day(R.maintenance_status(m, "2024-01-02 00:00:00")).collect()
    assert [tuple(r) for r in rows] == [(D(2024, 1, 1), 0)]


def test_zero_fill_with_null_series(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 1, 10), "W", 1.0), (T(2024, 1, 1, 10, 10), None, 2.0), (T(2024, 1, 1, 10, 10), "sw", None)],
        "window timestamp, winddirection string, windspeed double",
    )
    rows = {(r[0], r[1]): r[2] for r in R.zero_fill_series(df, "window", "winddirection", "windspeed").collect()}
    assert len(rows) == 6
    assert rows[(T(2024, 1, 1, 10), None)] == 0.0 and rows[(T(2024, 1, 1, 10, 10), None)] == 2.0
    assert rows[(T(2024, 1, 1, 10, 10), "sw")] == 0.0


def test_latest_day_counters_on_empty_summary(spark):
    empty = spark.createDataFrame([], "date date, power_generated double, broken_turbines bigint")
    assert R.latest_day_power(empty).count() == 0 and R.latest_day_broken_turbines(empty).count() == 0


def test_upsert_rows_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 5)], "k string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4), (None, 6)], "k string, v int")
    once = upsert_rows(target, updates, ["k"])
    twice = upsert_rows(once, updates, ["k"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted([("a", 1), ("b", 3), ("c", 4), (None, 6)], key=str)


def test_stale_change_never_wins(spark):
    target = spark.createDataFrame([("k", 2, "new")], "key string, seq int, v string")
    changes = spark.createDataFrame([("k", 1, "old")], "key string, seq int, v string")
    rows = latest_changes(changes, ["key"], ["seq"], target=target).collect()
    assert [tuple(r) for r in rows] == [("k", 2, "new")]


def test_dedup_keeps_latest_extract_then_greatest_power(spark):
    df = spark.createDataFrame(
        [
            ("d", D(2024, 1, 1), None, 1.0, T(2024, 1, 1)),
            ("d", D(2024, 1, 1), None, 3.0, T(2024, 1, 2)),
            ("d", D(2024, 1, 1), None, 2.0, T(2024, 1, 2)),
            ("d", D(2024, 1, 1), None, 2.0, T(2024, 1, 2)),
        ],
        "deviceId string, date date, window timestamp, power double, extracted_at timestamp",
    )
    out = dedup_by_key(df, ["deviceId", "date", "window"], ["extracted_at"])
    assert [r["power"] for r in out.collect()] == [3.0]
    assert dedup_by_key(out, ["deviceId", "date", "window"], ["extracted_at"]).collect() == out.collect()


def test_record_load_times_keeps_null_and_recent(spark):
    log = spark.createDataFrame(
        [("dbo.a", T(2024, 1, 1)), (None, None), ("dbo.b", T(2024, 3, 23)), ("DBO.A ", T(2024, 1, 1))],
        "table_name string, last_etl_run_time timestamp",
    )
    rows = record_load_times(log, ["dbo.a"], "2024-03-22 12:00:00").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(None, None), ("dbo.b", T(2024, 3, 23)), ("dbo.a", T(2024, 3, 22, 12))], key=str
    )


def test_recent_window_and_date_bounds(spark):
    df = spark.createDataFrame(
        [
            (D(2024, 3, 15), T(2024, 3, 15, 12), "a"),
            (D(2024, 3, 15), T(2024, 3, 15, 11, 50), "b"),
            (D(2024, 3, 22), T(2024, 3, 23), "c"),
            (D(2024, 3, 23), T(2024, 3, 23, 0, 10), "d"),
        ],
        "date date, window timestamp, deviceId string",
    )
    assert sorted(r[2] for r in R.recent(df, "2024-03-22 12:00:00").collect()) == ["a", "c"]


def test_payload_json_roundtrip_of_every_field(spark):
    # Made-up reading with every field present.
    reading = {
        "timestamp": "2024-03-05 06:07:08",
        "deviceId": "WindTurbine-3",
        "temperature": 1.5,
        "humidity": 2.5,
        "windspeed": 3.5,
        "winddirection": "NW",
        "rpm": 4.5,
        "angle": -5.5,
    }
    row = parse_telemetry(messages(spark, [json.dumps(reading)])).first().asDict()
    assert row.pop("timestamp") == T(2024, 3, 5, 6, 7, 8) and row.pop("date") == D(2024, 3, 5)
    assert row == {k: v for k, v in reading.items() if k != "timestamp"}


@pytest.mark.parametrize("minutes,expected", [(10, T(2024, 1, 1, 10, 10)), (60, T(2024, 1, 1, 10))])
def test_label_width_parameter(spark, minutes, expected):
    df = spark.createDataFrame([(T(2024, 1, 1, 10, 5),)], "ts timestamp")
    assert df.select(nearest_slot_label(F.col("ts"), minutes)).first()[0] == expected
