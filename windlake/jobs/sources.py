"""Jobs over the database-side tables: catalog discovery, landing copies,
the load log, table round trips and the seed-table generators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from windlake.jobs import common
from windlake.operators import generate
from windlake.operators.merge import record_load_times as load_log_after
from windlake.session import new_run_dir
from windlake.sources import jdbc
from windlake.sources.landing import copy_to_landing as land_copy
from windlake.sources.tables import materialize, overwrite
from windlake.sources.tables import table_overwrite_roundtrip as roundtrip

POWER_TYPES = {
    "deviceId": "string",
    "date": "date",
    "window": "timestamp",
    "power": "double",
    "extracted_at": "timestamp",
}

# The tables a database load writes, as the load log names them.
LOADED_TABLES = ("dbo.maintenance_days", "dbo.power_readings")


def jdbc_list_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schemas of the source database that own at least one base table."""
    return jdbc.list_schemas(common.source(spark, data_dir, "source_catalog"))


def jdbc_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of every base table in the discovered schemas, in catalog order."""
    catalog = common.source(spark, data_dir, "source_catalog")
    return jdbc.list_columns(catalog, jdbc.list_schemas(catalog))


def copy_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the power table as Snappy Parquet with its declared column types."""
    path = f"{new_run_dir(spark, 'landing')}/dbo/power_readings"
    return land_copy(common.power(spark, data_dir), path, POWER_TYPES)


def record_load_times(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """The load log after loading the two database tables at ``as_of``,
    written back in place of the old log."""
    path = f"{new_run_dir(spark, 'etl')}/etl_load_log"
    overwrite(common.source(spark, data_dir, "etl_load_log"), path)
    updated = materialize(load_log_after(spark.read.parquet(path), LOADED_TABLES, as_of))
    return overwrite(updated, path)


def table_overwrite_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed load log over a fresh location twice and load it back."""
    log = common.source(spark, data_dir, "etl_load_log").selectExpr(
        "CAST(table_name AS STRING) AS table_name", "CAST(last_etl_run_time AS TIMESTAMP) AS last_etl_run_time"
    )
    path = f"{new_run_dir(spark, 'roundtrip')}/table"
    roundtrip(log, path)
    return roundtrip(log, path)


def _seed_range(as_of: str) -> tuple[dt.date, dt.date]:
    day = common.as_of_day(as_of)
    return day - dt.timedelta(days=common.SEED_DAYS_BACK), day + dt.timedelta(days=common.SEED_DAYS_AHEAD)


def maintenance_calendar(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """A maintenance calendar for the known turbines over the seed range."""
    start, end = _seed_range(as_of)
    return generate.maintenance_calendar(common.maintenance(spark, data_dir), start.isoformat(), end.isoformat())


def power_grid(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """A 10-minute power grid for the known turbines over the seed range."""
    start, end = _seed_range(as_of)
    return generate.power_grid(
        common.maintenance(spark, data_dir), f"{start.isoformat()} 00:00:00", f"{end.isoformat()} 00:00:00"
    )
