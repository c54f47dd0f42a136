"""Parquet tables on shared storage: reads, overwrites, keyed upserts and
registration in the session catalog."""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.operators.merge import latest_changes, touched_partitions, upsert_rows
from windlake.sources.jdbc import guarded_append
from windlake.sources.staging import stage


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the source table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table folder, or ``None`` when it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by these helpers with the schema it was written
    with, so partition columns keep their types, in the written column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a staging table in the shared folder and read it back.

    For results that stay in use, such as a micro-batch that several tables
    take rows from; see :func:`windlake.sources.staging.stage`.
    """
    return stage(df).rows


def balanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Group rows by their table partition before a partitioned write.

    The rebalance hint lets adaptive execution split a large partition value
    over several tasks and merge small ones, so each folder gets a few
    well-sized files instead of one small file per task.
    """
    return df.hint("rebalance", partition_col)


def overwrite_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write ``df`` over the table at ``path``, which it must not read."""
    w = (balanced(df, partition_col) if partition_col else df).write.mode("overwrite")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)
    if partition_col == "date":
        create_if_missing(df, path)


def create_if_missing(rows: DataFrame, path: str) -> None:
    """Give a table partitioned by ``date`` its columns before its first row.

    Readers learn the columns from a file without rows, kept under a date
    before any reading.
    """
    if read_table(rows.sparkSession, path) is None:
        rows.limit(0).drop("date").write.mode("append").parquet(f"{path}/date=1970-01-01")


def rewrite_partitions(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        balanced(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite(df: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """Replace the whole table at ``path`` and return it read back."""
    overwrite_table(df, path, partition_col)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """Publish ``df`` as the whole contents of the table at ``path``.

    Readers keep the previous contents while the new ones are computed into
    a staging table; only then is the table overwritten with a plain copy.
    Returns the table read back with its columns in order.
    """
    spark = df.sparkSession
    if read_table(spark, path) is None:
        overwrite_table(df, path, partition_col)
    else:
        done = stage(df)
        overwrite_table(done.rows, path, partition_col)
        done.discard()
    return read_back(spark, path, df.schema)


def replace_dates(df: DataFrame, path: str, dates: Sequence[dt.date]) -> DataFrame:
    """Publish ``df`` as all rows of ``dates`` in a table partitioned by date.

    Other dates keep their files. A date that ``df`` has no rows for becomes
    empty. Returns the table read back.
    """
    spark = df.sparkSession
    target = read_table(spark, path)
    if target is None:
        rewrite_partitions(df, path)
        create_if_missing(df, path)
        return read_back(spark, path, df.schema)
    done = stage(df)
    rewrite_partitions(done.rows, path)
    filled = {r.date for r in done.rows.select("date").distinct().collect()}
    old = target.where(F.col("date").isin([d for d in dates if d not in filled])).select("date").distinct()
    for row in old.collect():
        done.rows.limit(0).drop("date").write.mode("overwrite").parquet(f"{path}/date={row.date}")
    done.discard()
    return read_back(spark, path, df.schema)


def table_overwrite_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write typed rows over a table location and load them back by path."""
    df.write.mode("overwrite").format("parquet").save(path)
    return df.sparkSession.read.format("parquet").load(path)


def upsert_by_key(
    spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], partition_col: str = "date"
) -> DataFrame:
    """Merge ``updates`` (one row per key) into the table at ``path``.

    Matched rows are replaced wholly, new keys inserted, other rows kept. A
    missing table is created, partitioned by ``partition_col``, which must be
    part of the key. Only the partitions the updates touch are rewritten; the
    rest keep their files. Applying the same updates twice changes nothing.
    The rewrite is not atomic, so one writer per table is assumed.
    """
    target = read_table(spark, path)
    if target is None:
        rewrite_partitions(updates, path, partition_col)
    else:
        current = touched_partitions(target, updates, partition_col)
        merged = stage(upsert_rows(current, updates.select(*target.columns), keys))
        rewrite_partitions(merged.rows, path, partition_col)
        merged.discard()
    return read_back(spark, path, updates.schema)


def apply_changes_scd1(
    spark: SparkSession,
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    drop: Sequence[str] = (),
    partition_col: str = "date",
) -> DataFrame:
    """Apply type 1 changes to the keyed table at ``path``: per key the row
    with the highest sequence survives, without history or deletes."""
    target = read_table(spark, path)
    reduced = latest_changes(changes, keys, sequence_by, drop)
    if target is None:
        rewrite_partitions(reduced, path, partition_col)
    else:
        current = touched_partitions(target, changes, partition_col)
        merged = stage(latest_changes(changes, keys, sequence_by, drop, target=current))
        rewrite_partitions(merged.rows.select(*target.columns), path, partition_col)
        merged.discard()
    return read_back(spark, path, reduced.schema)


def _plain(path: str) -> str:
    """A path as compared: local files go without their scheme."""
    return re.sub("^file:/*", "/", path).rstrip("/")


def register_external_table(
    spark: SparkSession, namespace: str, name: str, path: str, partition_col: str | None = "date"
) -> DataFrame:
    """Create the namespace and a table over existing files, both only if
    absent, register the partitions present on storage and scan the table.
    A name that stands for another folder is pointed to this one; the other
    folder's files stay.

    A folder written by a stream sink is listed through the sink's own log of
    committed files, so Spark registers it without catalog partitions and
    every committed date is visible after a refresh; other folders get their
    date partitions recovered on each call.
    """
    qualified = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    known = spark.catalog.tableExists(name, namespace)
    if known:
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
        if _plain(about["Location"]) != _plain(path):
            spark.sql(f"DROP TABLE {qualified}")
            known = False
    if not known:
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet {partitioned} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name, namespace)):
        spark.catalog.recoverPartitions(f"{namespace}.{name}")
    spark.catalog.refreshTable(f"{namespace}.{name}")
    return spark.table(qualified)


def guarded_parquet_append(df: DataFrame, path: str, below_rows: int = 1) -> bool:
    """Append ``df`` to the Parquet table at ``path`` only while it holds fewer
    than ``below_rows`` rows; a missing table is created with ``df``'s types."""
    spark = df.sparkSession

    def held_rows():
        table = read_table(spark, path)
        return None if table is None else table.count()

    return guarded_append(df, held_rows, lambda rows, create: rows.write.mode("append").parquet(path), below_rows)


def register_tables(spark: SparkSession, namespace: str, tables: Sequence[tuple[str, str, str | None]]) -> None:
    """Register several (name, path, partition column) tables side by side;
    the catalog calls are independent of each other."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        list(pool.map(lambda t: register_external_table(spark, namespace, *t), tables))
