"""Keyed merges of change rows into tables, as DataFrame algebra.

These functions compute the new contents of the partitions a batch touches;
:mod:`windlake.sources.tables` writes them back with dynamic partition
overwrite. Key comparisons are null-safe, so a null key value matches only a
null, and a second application of the same batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlake.functions.time import as_timestamp
from windlake.operators.rollups import keep_greatest


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def touched_partitions(target: DataFrame, changes: DataFrame, partition_col: str) -> DataFrame:
    """Target rows in the partitions that ``changes`` write to, null included.

    The partition values of the changes, one for each day, become a filter on
    the scan, so other partitions are not read.
    """
    values = [r[0] for r in changes.select(partition_col).distinct().collect()]
    touched = F.col(partition_col).isin([v for v in values if v is not None])
    return target.where(touched | F.col(partition_col).isNull() if None in values else touched)


def upsert_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge by key: matched target rows are replaced wholly by their update,
    new keys are inserted and other target rows are kept.

    ``updates`` must already hold one row per key (see ``dedup_by_key``).
    """
    ukeys = updates.select(*keys)
    kept = target.join(ukeys, _null_safe(target, ukeys, keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def latest_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    drop: Sequence[str] = (),
    target: DataFrame | None = None,
) -> DataFrame:
    """Type 1 change application: per key the row with the highest sequence.

    ``sequence_by`` lists the ordering columns, the first being the sequence
    and the rest tie-breakers; columns in ``drop`` (such as a tie-breaker that
    is not stored) are removed afterwards. When ``target`` is given, its rows
    compete with the changes, so an older change never overwrites a newer
    row and arrival order does not matter for distinct sequences. No history
    and no deletes are kept.
    """
    rows = changes
    if target is not None:
        rows = target.unionByName(changes, allowMissingColumns=True).select(*changes.columns)
    return keep_greatest(rows, keys, sequence_by).drop(*drop)


def record_load_times(log: DataFrame, tables: Sequence[str], as_of) -> DataFrame:
    """The load log after a load: entries older than ``as_of`` are removed
    (entries with no time stay) and one entry per loaded table is added."""
    spark = log.sparkSession
    t = F.col("last_etl_run_time")
    kept = log.where(t.isNull() | (t >= as_of_ts(as_of)))
    added = spark.createDataFrame([(name,) for name in tables], "table_name string").select(
        "table_name", as_of_ts(as_of).alias("last_etl_run_time")
    )
    return kept.select("table_name", "last_etl_run_time").unionByName(added)


def as_of_ts(as_of):
    return F.current_timestamp() if as_of is None else as_timestamp(as_of)
