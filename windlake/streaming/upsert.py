"""Keyed upserts of micro-batches and the change log that downstream streams
follow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlake.operators.rollups import dedup_by_key
from windlake.sources.staging import stage
from windlake.sources.tables import apply_changes_scd1, create_if_missing, upsert_by_key
from windlake.streaming.sinks import drain

BATCH_COL = "batch_id"


def log_changes(rows: DataFrame, changes_path: str, batch_id: int) -> None:
    """Record a batch's changed rows with its id.

    Each batch owns one ``batch_id`` partition, which a replay of the batch
    rewrites, so the log keeps one copy per batch.
    """
    (
        rows.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(changes_path)
    )


def upsert_writer(
    sdf: DataFrame,
    target: str,
    keys: Sequence[str],
    checkpoint: str,
    changes_path: str | None = None,
    output_mode: str = "update",
    sequence_by: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> StreamingQuery:
    """Writer that applies each micro-batch of ``sdf`` to the keyed table at ``target``.

    Without ``sequence_by`` a batch is reduced to one row per key and merged:
    matched rows are replaced wholly, new keys inserted. With it, type 1
    changes are applied: the highest sequence per key wins, also against the
    stored row, and ``drop`` columns are removed. The target is created,
    partitioned by ``date``, when missing, even if nothing has changed yet. Replaying a batch after a crash
    changes nothing. When ``changes_path`` is given, the batch's merged rows
    are also appended there with the batch id, for streams that follow the
    table.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice (merge and change log), so it is computed
        # once into the shared checkpoint folder.
        staged = stage(batch)
        merge(staged.rows, batch_id)
        staged.discard()

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            create_if_missing(batch.drop(*drop), target)
            return
        if sequence_by:
            written = apply_changes_scd1(batch.sparkSession, batch, target, keys, sequence_by, drop)
            changed = batch.drop(*drop)
        else:
            changed = dedup_by_key(batch, keys, order_by=[c for c in batch.columns if c not in keys])
            written = upsert_by_key(batch.sparkSession, changed, target, keys)
        if changes_path:
            log_changes(changed.select(*written.columns), changes_path, batch_id)

    return sdf.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(apply)


def stream_upsert(
    sdf: DataFrame,
    target: str,
    keys: Sequence[str],
    checkpoint: str,
    changes_path: str | None = None,
    output_mode: str = "update",
    sequence_by: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> StreamingQuery:
    """Run ``upsert_writer`` until the available input is drained."""
    return drain(upsert_writer(sdf, target, keys, checkpoint, changes_path, output_mode, sequence_by, drop))
