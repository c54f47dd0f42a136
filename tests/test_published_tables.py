"""Tables that stay in one place while runs replace or refresh their contents."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from helpers import assert_same_bag, duck
from windlake.jobs import gold, reports, streams
from windlake.jobs import reference_sql as S
from windlake.plans import incremental
from windlake.session import shared_root
from windlake.sources.tables import replace_dates
from windlake.streaming import sinks


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="windlake-published-")


def written(folder) -> dict[str, int]:
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_refresh_recomputes_only_touched_dates(spark, data_root, root, folder, monkeypatch):
    data_dir = data_root / folder
    if not data_dir.exists():
        pytest.skip(f"no {folder} data set")
    first, second = gold.REFRESH_TIMES
    gold.incremental_refresh(spark, str(data_dir), [first], root)
    before = written(f"{root}/derived/g0/gold_turbine_data")

    def broken(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="lost"):
        m.setattr(incremental, "dashboard_refresh", broken)
        gold.incremental_refresh(spark, str(data_dir), ["2024-04-01 00:00:00"], root)
    expected = duck(str(data_dir), S.INCREMENTAL_GOLD_SQL)
    assert_same_bag(gold.incremental_refresh(spark, str(data_dir), [second], root), expected)

    after = written(f"{root}/derived/g0/gold_turbine_data")
    stamp = dict(zip(expected["date"].astype(str), expected["last_update_at"].astype(str), strict=True))
    kept = {f for f in before if stamp.get(f.split("date=")[1][:10], "").startswith(first[:10])}
    assert kept and all(after.get(f) == before[f] for f in kept)

    everything = written(root)
    assert_same_bag(gold.incremental_refresh(spark, str(data_dir), ["2024-04-06 00:00:00"], root), expected)
    assert written(root) == everything
    assert spark.table("windlake.gold_turbine_data").count() == len(expected)
    assert spark.table("windlake.report_daily_summary").count() > 0


def test_a_date_without_rows_becomes_empty(spark, root):
    table = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02"), (3, "2024-01-03")], "x int, date string").selectExpr("x", "date(date) date")
    days = [r.date for r in table.sort("date").collect()]
    replace_dates(table, f"{root}/t", days)
    left = replace_dates(table.where("x = 2").selectExpr("x * 10 AS x", "date"), f"{root}/t", days[:2])
    assert sorted(map(tuple, left.collect())) == [(3, days[2]), (20, days[1])]


def test_published_tables_are_replaced_where_they_are(spark, sf_small, root):
    for as_of in ("2024-03-20 00:00:00", "2024-03-22 12:00:00"):
        table = gold.gold_ten_minute(spark, sf_small, as_of, root)
        reports.dashboard_refresh(spark, sf_small, as_of, f"{root}/dashboard")
    expected = duck(sf_small, S.GOLD_TEN_MINUTE_SQL)
    assert_same_bag(table, expected)
    assert spark.read.parquet(f"{root}/gold_turbine_data").count() == len(expected)
    assert_same_bag(reports.dashboard_refresh(spark, sf_small, root=f"{root}/dashboard"), duck(sf_small, S.DASHBOARD_REFRESH_SQL))
    one_day = table.where("date = DATE'2024-03-05'")
    assert len(one_day.inputFiles()) > 0 and "PartitionFilters: [isnotnull(date" in one_day._jdf.queryExecution().toString()


def test_full_refresh_switches_names_to_the_new_tables(spark, sf_small, root):
    expected = duck(sf_small, S.TEN_MINUTE_GOLD_FLOW_SQL)
    for generation in (1, 2):
        assert_same_bag(streams.full_refresh(spark, sf_small, root=root, namespace="refreshed"), expected)
        place = spark.sql("DESCRIBE TABLE EXTENDED refreshed.gold_turbine_data").where("col_name = 'Location'").first()[1]
        assert place.endswith(f"derived/g{generation}/gold_turbine_data")
        assert spark.table("refreshed.gold_turbine_data").count() == len(expected)
    # the first generation was made and removed by the first run
    assert {d for d in os.listdir(f"{root}/derived") if d.startswith("g") and d != "generations"} == {"g1", "g2"}


def test_stream_sinks_leave_few_files_and_no_staged_batches(spark, sf_small, root):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "date_add(DATE'2024-01-01', int(id % 5)) AS date")
    rows.write.parquet(f"{root}/in")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 16).parquet(f"{root}/in")
    sinks.drain(sinks.partitioned_writer(stream, f"{root}/c", files=2), f"{root}/out")
    files = Counter(f.parent.name for f in Path(f"{root}/out").glob("date=*/*.parquet"))
    assert len(files) == 5 and max(files.values()) <= 2
    assert spark.read.parquet(f"{root}/out").count() == 4000

    staging = Path(shared_root(spark).removeprefix("file:")) / "staging"
    held = set(staging.glob("*"))
    streams.stream_upsert(spark, sf_small)
    assert set(staging.glob("*")) <= held
