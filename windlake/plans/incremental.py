"""Incremental refresh: published silver, gold and report tables follow late
data by recomputing only the dates that new rows touch."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windlake.functions.telemetry import parse_telemetry
from windlake.functions.time import as_timestamp, stamp_update_time
from windlake.operators.gold import gold_ten_minute
from windlake.operators.merge import latest_changes
from windlake.operators.rollups import turbine_ten_minute, weather_ten_minute
from windlake.operators.routing import route_turbine, route_weather
from windlake.plans.dashboard import dashboard_refresh, report_datasets
from windlake.plans.layout import Layout
from windlake.plans.ten_minute import BRONZE_SENSOR, SILVER_SEQUENCE
from windlake.schemas import GOLD_COLUMNS, KEY
from windlake.sources.tables import overwrite_table, read_table, register_tables, replace_dates

LOADED = T.StructType([*BRONZE_SENSOR.fields, T.StructField("load", T.StringType())])
#: Silver tables with their branch of the telemetry and their ten-minute means.
SILVER = {
    "silver_agg_turbine_data": (route_turbine, turbine_ten_minute),
    "silver_agg_weather_data": (route_weather, weather_ten_minute),
}
GOLD = "gold_turbine_data"


def _load_name(time: str) -> str:
    """A folder name for a load that sorts like its time."""
    return "t" + re.sub(r"\D", "", time)


def incremental_refresh(
    spark: SparkSession, messages: DataFrame, maintenance: DataFrame, power: DataFrame, layout: Layout, as_of: str
) -> DataFrame:
    """Bring the published tables up to date with all rows that arrived until ``as_of``.

    ``messages`` arrive at ``enqueued_at``, ``maintenance`` and ``power`` rows
    at ``extracted_at``. Each date carried by a row that arrived since the last
    refresh is computed anew from all its rows, so late readings count as if
    they had come in time; other dates keep their files and their
    ``last_update_at``. Without such rows nothing changes. The report tables
    are published again for ``as_of``. Returns the gold table.

    New messages are decoded once into bronze, one load folder for each
    refresh. The log of finished refreshes is written last, so a refresh that
    was broken off is repeated whole, and what it loaded is not read.
    Readings without a time belong to no date and reach no silver table.
    """
    now = str(dt.datetime.fromisoformat(as_of))
    log_path = layout.bronze("refreshes")
    log = read_table(spark, log_path)
    since = log.agg(F.max("seen_until")).first()[0] if log is not None else None

    def seen(rows: DataFrame, arrived: str) -> DataFrame:
        return rows.where(F.col(arrived) <= as_timestamp(now))

    def new(rows: DataFrame, arrived: str) -> DataFrame:
        return seen(rows, arrived) if since is None else seen(rows, arrived).where(F.col(arrived) > as_timestamp(since))

    paths = {name: layout.derived(name) for name in (*SILVER, GOLD)}
    published = read_table(spark, paths[GOLD])
    arrived = [new(messages, "enqueued_at"), new(maintenance, "extracted_at"), new(power, "extracted_at")]
    if published is not None and all(rows.isEmpty() for rows in arrived):
        return published.select(*GOLD_COLUMNS, "last_update_at")

    bronze = layout.bronze("telemetry_loads")
    load = _load_name(now)
    overwrite_table(parse_telemetry(arrived[0]), f"{bronze}/load={load}", "date")
    loads = spark.read.schema(LOADED).parquet(bronze)
    touched = [loads.where(F.col("load") == load), *arrived[1:]]
    dates = reduce(DataFrame.union, (rows.select("date") for rows in touched)).distinct().where("date is not null")
    dates = sorted(r.date for r in dates.collect())

    finished = F.col("load") == load
    if since is not None:
        finished |= F.col("load") <= _load_name(since)
    readings = loads.where(finished & F.col("date").isin(dates)).drop("load")
    silver = []
    for name, (route, rollup) in SILVER.items():
        changes = stamp_update_time(rollup(route(readings)), as_of)
        rows = latest_changes(changes, KEY, SILVER_SEQUENCE, drop=["bucket_start"])
        silver.append(replace_dates(rows, paths[name], dates))
    sources = [seen(maintenance, "extracted_at"), seen(power, "extracted_at")]
    parts = [table.where(F.col("date").isin(dates)) for table in (*silver, *sources)]
    gold = replace_dates(gold_ten_minute(*parts, as_of), paths[GOLD], dates)

    reports = report_datasets(spark, gold, *silver, *sources, as_of)
    dashboard_refresh(spark, reports, layout.report())
    tables = [(name, path, "date") for name, path in paths.items()]
    register_tables(spark, layout.namespace, tables + [(f"report_{name}", layout.report(name), None) for name in reports])
    spark.createDataFrame([(now,)], "seen_until string").write.mode("append").parquet(log_path)
    return gold
