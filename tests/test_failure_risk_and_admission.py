"""Maintenance forecasts, and the rules that admit or reject messages."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel

from windlake.jobs import reports
from windlake.operators import failure_risk
from windlake.operators.admission import judge_messages


def check_risks(rows):
    known = [r for r in rows if r.label is not None]
    assert known and all(0 <= r.risk <= 1 for r in rows)
    share = sum(r.label for r in known) / len(known)

    def loss(label, risk):
        return -math.log(max(risk if label else 1 - risk, 1e-15))

    assert abs(sum(r.risk for r in known) / len(known) - share) < 0.02
    assert sum(loss(r.label, r.risk) - loss(r.label, share) for r in known) / len(known) < 0.01
    if len(known) >= 50 and 0 < share < 1:
        down, up = ([r.risk for r in known if r.label == x] for x in (1, 0))
        assert sum(down) / len(down) > sum(up) / len(up)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_risks_are_probabilities(spark, data_root, folder):
    rows = reports.turbine_failure_risk(spark, str(data_root / folder)).collect()
    assert len({(r.date, r.deviceId) for r in rows}) == len(rows)
    check_risks(rows)


def made_up_days(spark, days, down):
    """Gold rows and flags of ten turbines; one loses power on the day before it is down."""
    start, gold, flags = dt.date(2024, 1, 1), [], []
    for day in range(days):
        for turbine in range(10):
            date = start + dt.timedelta(day)
            gold.append((date, f"t{turbine}", 40.0 if down(day + 1, turbine) else 100.0 + turbine, None, math.nan, int(down(day, turbine))))
            flags.append((date, f"t{turbine}", int(down(day, turbine))))
    gold = spark.createDataFrame(gold, "date date, deviceId string, power double, rpm double, windspeed double, maintenance int")
    flags = spark.createDataFrame(flags, "date date, deviceId string, maintenance int")
    return failure_risk.label_next_day(failure_risk.turbine_days(gold), flags, start + dt.timedelta(days - 1))


def test_model_learns_warning_signs_and_is_saved(spark, tmp_root):
    days = made_up_days(spark, 30, lambda day, turbine: (day * 7 + turbine) % 9 == 0).cache()
    labelled = days.where("label is not null")
    assert days.count() == 300 and labelled.count() == 290
    held_out = failure_risk.held_out_measures(labelled).first()
    assert held_out.days >= 50 and held_out.log_loss < 0.1
    path = os.path.join(tmp_root, "failure-risk-model")
    failure_risk.train(labelled).save(path)
    check_risks(failure_risk.score(PipelineModel.load(path), days).collect())


@pytest.mark.parametrize("always", [False, True])
def test_model_of_a_single_label(spark, always):
    days = made_up_days(spark, 3, lambda day, turbine: always)
    labelled = days.where("label is not null")
    assert {round(r.risk, 6) for r in failure_risk.score(failure_risk.train(labelled), days).collect()} == {float(always)}


def test_first_reason_counts(spark):
    # message bodies made up for the test
    weather = b'{"timestamp":"2024-03-01 10:00:00","deviceId":"w","temperature":"hot","humidity":3.0}'
    turbine = b'{"timestamp":"2024-03-01 10:00:00","deviceId":"t","rpm":3.0}'
    bodies = {1: turbine, 2: b"no json", 3: b'{"deviceId":"t"}', 4: b'{"timestamp":"2024-03-01 10:00:00"}', 5: weather, 6: weather, 7: turbine, 8: turbine + b" "}
    rows = [(n, dt.datetime(2024, 3, 1), body) for n, body in bodies.items()]
    messages = spark.createDataFrame([*rows, *rows[::-1]], "sequence_no long, enqueued_at timestamp, body binary")
    found = {r.sequence_no: r.reason for r in judge_messages(messages).collect()}
    assert found == {
        1: None, 2: "unreadable", 3: "no_timestamp", 4: "no_device",
        5: "no_temperature", 6: "no_temperature", 7: "redelivered", 8: None,
    }
    assert judge_messages(messages).count() == len(bodies) and judge_messages(messages.limit(0)).count() == 0
