"""The history job: database snapshots in the landing zone, ingested
incrementally into the silver maintenance and power tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windlake.plans.layout import Layout
from windlake.sources.jdbc import snapshot_tables
from windlake.sources.landing import landing_schema
from windlake.sources.tables import register_external_table
from windlake.streaming.scans import incremental_file_scan
from windlake.streaming.sinks import stream_drain_resume
from windlake.streaming.upsert import stream_upsert

# Keys and change order of the silver tables in upsert mode: per key the row
# of the latest extract wins, then the greater value (null lowest).
MAINTENANCE_KEY = ["deviceId", "date"]
MAINTENANCE_ORDER = ["extracted_at", "maintenance", "maintenance_reason"]
POWER_KEY = ["deviceId", "date", "window"]
POWER_ORDER = ["extracted_at", "power"]


def append_evolving_schema(
    spark: SparkSession, landing: str, target: str, checkpoint: str, schema_path: str
) -> DataFrame:
    """Append new landing files to ``target`` while their schema grows.

    Before each run the landing schema is inferred, checked against the one
    remembered at ``schema_path`` (added columns are accepted, changed types
    fail the run before anything is appended) and remembered again. Rows of
    files without a new column read back null there; no file is read twice.
    """
    schema = landing_schema(spark, landing, schema_path)
    stream_drain_resume(incremental_file_scan(spark, landing, schema), target, checkpoint)
    return spark.read.option("mergeSchema", "true").parquet(target).select(*schema.fieldNames())


def _upsert_ingest(spark, layout: Layout, name: str, keys, order) -> DataFrame:
    landing = layout.landing("dbo", name)
    schema = landing_schema(spark, landing, layout.saved_schema(name))
    target = layout.derived(name)
    stream_upsert(
        incremental_file_scan(spark, landing, schema),
        target,
        keys,
        layout.checkpoint(name),
        output_mode="append",
        sequence_by=order,
    )
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def history_load(spark: SparkSession, layout: Layout, upsert: bool = False) -> dict[str, DataFrame]:
    """Ingest the landed ``dbo`` maintenance and power snapshots into silver.

    Each landing file is read once, tracked by the stream checkpoints. In the
    default append mode every landed row is appended, so landing the same
    snapshot again under new file names appends its rows again. In upsert
    mode the silver tables are keyed (maintenance by device and day, power by
    device, day and slot) and reloads and corrections leave one row per key;
    only the date partitions a load touches are rewritten. Both tables are
    registered by name.
    """
    if upsert:
        tables = {
            "maintenance_days": _upsert_ingest(spark, layout, "maintenance_days", MAINTENANCE_KEY, MAINTENANCE_ORDER),
            "power_readings": _upsert_ingest(spark, layout, "power_readings", POWER_KEY, POWER_ORDER),
        }
    else:
        tables = {
            name: append_evolving_schema(
                spark,
                layout.landing("dbo", name),
                layout.derived(name),
                layout.checkpoint(name),
                layout.saved_schema(name),
            )
            for name in ("maintenance_days", "power_readings")
        }
    for name in tables:
        partition_col = "date" if upsert else None
        register_external_table(spark, layout.namespace, f"silver_{name}", layout.derived(name), partition_col)
    return tables


def pipeline_history(
    spark: SparkSession,
    layout: Layout,
    read: Callable[[str, str], DataFrame],
    tables: list[tuple[str, str]] = (("dbo", "maintenance_days"), ("dbo", "power_readings")),
    upsert: bool = False,
) -> dict[str, DataFrame]:
    """Whole history job: snapshot the database tables into the landing zone,
    then ingest the new landing files into silver.

    ``read(schema, table)`` returns a source table (``jdbc.table_scan`` for
    the operations database). Each snapshot replaces the previous copy under
    new file names, so in append mode a repeated snapshot is appended again;
    upsert mode keeps one row per key.
    """
    snapshot_tables(list(tables), read, layout.landing())
    return history_load(spark, layout, upsert=upsert)
