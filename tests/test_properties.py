"""Laws the jobs must keep, checked on the given tables and on random rows
against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from windlake.functions.time import nearest_slot_label
from windlake.jobs import common
from windlake.operators.merge import latest_changes, upsert_rows
from windlake.operators.rollups import keep_greatest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routing_partitions_the_messages(spark, data_root, folder):
    data_dir = data_root / folder
    if not data_dir.exists():
        data_dir = data_root.parent / folder
    messages = spark.read.parquet(f"{data_dir}/hub_messages.parquet").count()
    turbine = common.turbine_rows(spark, str(data_dir)).count()
    weather = common.weather_rows(spark, str(data_dir)).count()
    assert turbine + weather == messages


def test_label_stays_within_five_minutes(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(seconds=rng.randrange(0, 60 * 86400)) for _ in range(5000)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    out = df.select("ts", nearest_slot_label(F.col("ts")).alias("label"))
    diff = F.unix_seconds("label") - F.unix_seconds("ts")
    bad = out.where((diff <= -300) | (diff > 300) | (F.minute("label") % 10 != 0) | (F.second("label") != 0))
    assert bad.count() == 0


def random_rows(seed: int, n: int):
    rng = random.Random(seed)
    keys = ["a", "b", None, "c"]
    return [
        (rng.choice(keys), rng.choice([1, 2, None]), rng.choice([1.0, 2.0, 3.0, None]), rng.choice(["x", "y", None]))
        for _ in range(n)
    ]


def brute_force_greatest(rows, key_len, order_len):
    """One row per key: the greatest by the order columns, then by the rest;
    None sorts lowest."""

    def rank(row):
        return tuple((v is not None, v if v is not None else 0) for v in row[key_len:])

    best = {}
    for row in rows:
        k = row[:key_len]
        if k not in best or rank(row) > rank(best[k]):
            best[k] = row
    return sorted(best.values(), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_keep_greatest_matches_brute_force(spark, seed):
    rows = random_rows(seed, 300)
    df = spark.createDataFrame(rows, "k string, seq int, v double, note string")
    got = sorted(map(tuple, keep_greatest(df, ["k"], ["seq"]).collect()), key=str)
    assert got == brute_force_greatest(rows, 1, 1)
    again = sorted(map(tuple, keep_greatest(keep_greatest(df, ["k"], ["seq"]), ["k"], ["seq"]).collect()), key=str)
    assert again == got


@pytest.mark.parametrize("seed", [4, 5])
def test_change_order_does_not_matter_for_distinct_sequences(spark, seed):
    rng = random.Random(seed)
    rows = [(k, s, float(rng.randrange(100))) for k in ("a", "b", None) for s in rng.sample(range(50), 10)]
    schema = "k string, seq int, v double"
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    forward = latest_changes(spark.createDataFrame(second, schema), ["k"], ["seq"], target=latest_changes(
        spark.createDataFrame(first, schema), ["k"], ["seq"]))
    backward = latest_changes(spark.createDataFrame(first, schema), ["k"], ["seq"], target=latest_changes(
        spark.createDataFrame(second, schema), ["k"], ["seq"]))
    assert sorted(map(tuple, forward.collect()), key=str) == sorted(map(tuple, backward.collect()), key=str)


@pytest.mark.parametrize("seed", [6, 7])
def test_upsert_matches_brute_force_and_is_idempotent(spark, seed):
    rng = random.Random(seed)
    target_rows = {(k,): (k, rng.randrange(10)) for k in ["a", "b", "c", None]}
    update_rows = {(k,): (k, 100 + rng.randrange(10)) for k in rng.sample(["b", "d", None, "e"], 3)}
    schema = "k string, v int"
    target = spark.createDataFrame(list(target_rows.values()), schema)
    updates = spark.createDataFrame(list(update_rows.values()), schema)
    expected = sorted({**target_rows, **update_rows}.values(), key=str)
    once = upsert_rows(target, updates, ["k"])
    assert sorted(map(tuple, once.collect()), key=str) == expected
    assert sorted(map(tuple, upsert_rows(once, updates, ["k"]).collect()), key=str) == expected
