"""Fleet reports and alarms on small made-up cases that the data sets don't hold."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from windlake.jobs import common, fleet
from windlake.operators.fleet import latest_power, nearest_weather, power_quantiles, power_sketches
from windlake.operators.periods import validity_periods
from windlake.operators.power_forecast import forecast, train, turbine_days
from windlake.plans.layout import Layout
from windlake.plans.maintenance_history import load_extract
from windlake.schemas import HUB_MESSAGES, MAINTENANCE_DAYS
from windlake.streaming.sinks import stream_drain_resume
from windlake.streaming.stateful import silence_alarms

START = dt.datetime(2024, 1, 1)


def test_alarms_are_strict_and_do_not_depend_on_batches_or_restarts(spark):
    # Made-up messages: seconds after the start, and the device, if any.
    sent = [(0, "A"), (600, "A"), (601, "B"), (1200.000001, "C"), (1201, None), (1201.000001, None), (1300, "A"), (1300, "A"), (1300.000001, "D"), (1900, None), (1900.000001, None)]
    expected = {("A", 600), ("B", 601), ("C", 1200.000001), ("A", 1300)}
    for per_batch in (2, 3, 11):
        folder = tempfile.mkdtemp(prefix="windlake-alarms-")
        for at in range(0, len(sent), per_batch):
            rows = [
                (i, 0, START + dt.timedelta(seconds=s), None, bytearray(json.dumps({"deviceId": d} if d else {}).encode()))
                for i, (s, d) in enumerate(sent[at : at + per_batch])
            ]
            spark.createDataFrame(rows, HUB_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            stream = spark.readStream.schema(HUB_MESSAGES).parquet(f"{folder}/in")
            stream_drain_resume(silence_alarms(stream), f"{folder}/out", f"{folder}/checkpoint")
        alarms = spark.read.parquet(f"{folder}/out").collect()
        assert len(alarms) == 4
        assert {(a.deviceId, (a.last_seen - START).total_seconds()) for a in alarms} == expected
        assert {a.alarm_at - a.last_seen for a in alarms} == {dt.timedelta(minutes=10)}


def test_later_extracts_split_and_join_periods(spark):
    def extract(number, flags):
        taken = START + dt.timedelta(days=number)
        return spark.createDataFrame([("T", dt.date(2024, 1, day), flag, taken, None) for day, flag in flags.items()], MAINTENANCE_DAYS)

    first = extract(10, {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 7: 0})
    second = extract(20, {2: 1, 4: 0, 8: 0})
    folder = tempfile.mkdtemp(prefix="windlake-periods-")
    for rows in (first, second, second, first):
        periods = load_extract(spark, rows, Layout(folder))
    day = lambda n: n and dt.date(2024, 1, n)
    expected = {("T", 0, day(1), day(2)), ("T", 1, day(2), day(3)), ("T", 0, day(3), day(6)), ("T", 0, day(7), None)}
    assert {tuple(r) for r in periods.collect()} == expected and periods.count() == 4
    assert load_extract(spark, first.union(second), Layout(f"{folder}/at-once")).exceptAll(periods).count() == 0
    assert validity_periods(first.limit(0)).count() == 0


def test_quantiles_of_any_period_stay_within_one_percent(spark, sf_small):
    power = latest_power(common.power(spark, sf_small))
    readings = power.withColumn("month", F.trunc("window", "month")).withColumn("week", F.to_date(F.date_trunc("week", "window")))
    sketches = power_sketches(power)
    for found, period in (
        (fleet.power_quantiles(spark, sf_small).withColumnRenamed("week_start", "week"), "week"),
        (power_quantiles(sketches, F.trunc("date", "month"), "month"), "month"),
    ):
        shares = [f(F.col("power") < F.col(p)) for p in ("p90", "p50", "p10") for f in (lambda c: F.avg(c.cast("int")),)]
        reached = [F.avg((F.col("power") <= F.col(p)).cast("int")) for p in ("p90", "p50", "p10")]
        rows = readings.join(found, ["deviceId", period]).groupBy("deviceId", period).agg(F.count("*"), F.first("readings"), *shares, *reached).collect()
        assert len(rows) == found.count() > 3
        for _, _, n, counted, *parts in rows:
            assert n == counted
            assert all(below <= f + 0.01 and upto >= f - 0.01 for f, below, upto in zip((0.1, 0.5, 0.9), parts[:3], parts[3:], strict=True))


def test_nearest_weather_at_the_limits(spark):
    at = lambda s: START + dt.timedelta(seconds=s)
    turbine = spark.createDataFrame([(at(s), "T", 1.0, None) for s in (0, 600, 900, 1000, 5000, 5000)] + [(None, "T", 1.0, 1.0)], "timestamp timestamp, deviceId string, rpm double, angle double")
    weather = spark.createDataFrame(
        [(at(s), t, None, 1.0, d) for s, t, d in ((600, 5.0, "W"), (600, 5.0, "a"), (1200, None, "W"), (5601, 1.0, "W"))],
        "timestamp timestamp, temperature double, humidity double, windspeed double, winddirection string",
    )
    found = {((r.timestamp - START).seconds, r.weather_at and (r.weather_at - START).seconds, r.winddirection) for r in nearest_weather(turbine, weather).collect()}
    assert found == {(0, 600, "a"), (600, 600, "a"), (900, 600, "a"), (1000, 1200, "W"), (5000, None, None)}
    assert nearest_weather(turbine, weather.limit(0)).count() == 6


def test_forecasts_use_earlier_days_only_and_beat_the_last_day(spark, data_root):
    folder, data_dir = tempfile.mkdtemp(prefix="windlake-forecast-"), str(data_root / "sf0.01")
    made = {(r.deviceId, r.date): r for r in fleet.power_forecast_daily(spark, data_dir, root=folder).collect()}
    errors = spark.read.parquet(f"{folder}/derived/g0/forecast_errors").first()
    assert errors.days >= 30 and errors.error <= 0.8 * errors.error_of_last_day
    power = latest_power(common.power(spark, data_dir))
    last = {r.deviceId: r.last for r in power.groupBy("deviceId").agg(F.to_date(F.max("window")).alias("last")).collect()}
    for device, day in last.items():
        own = sorted(d for t, d in made if t == device)
        assert own[0] == dt.date(2024, 3, 23) and own[-1] == day + dt.timedelta(days=1) and len(own) == (own[-1] - own[0]).days + 1
        assert made[device, own[-1]].actual is None and made[device, own[-1]].forecast is not None
    # without the later readings, and with the saved model, the forecast is the same
    cut = dt.date(2024, 3, 28)
    model = PipelineModel.load(f"{folder}/derived/g0/forecast_model")
    again = forecast(model, turbine_days(power.where(F.to_date("window") < F.lit(cut)))).where(F.col("date") == F.lit(cut)).collect()
    assert again and all(abs(r.forecast - made[r.deviceId, cut].forecast) < 1e-9 for r in again)
    assert forecast(train(turbine_days(power.limit(0)), cut), turbine_days(power.limit(0))).count() == 0
