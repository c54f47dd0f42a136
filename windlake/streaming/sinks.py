"""Streaming sinks and the run-until-drained trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from windlake.session import finer_tasks

#: Files that a micro-batch adds to each date, at most.
FILES_PER_DATE = 8


def drain(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop.

    The checkpoint keeps the progress, so the next run on the same checkpoint
    sees only new input. Watermarked windows closed by the input are emitted
    before the run ends.
    """
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def drain_all(writers: list[tuple[DataStreamWriter, str | None]]) -> list[StreamingQuery]:
    """Run independent queries side by side until each has drained its input.

    All queries start before any is awaited, so their micro-batches share the
    cluster instead of queueing behind each other. If one fails, the others
    are stopped and the failure is raised.
    """
    started = []
    try:
        for writer, path in writers:
            w = writer.trigger(availableNow=True)
            started.append(w.start(path) if path else w.start())
        for q in started:
            q.awaitTermination()
    except Exception:
        for q in started:
            if q.isActive:
                q.stop()
        raise
    return started


def partitioned_writer(
    sdf: DataFrame, checkpoint: str, partition_col: str = "date", files: int | None = FILES_PER_DATE
) -> DataStreamWriter:
    """Append writer to Parquet partitioned by ``partition_col`` with a checkpoint.

    Rows are grouped by partition first, or every task would leave a file in
    every partition. Up to ``files`` tasks share one partition's rows; raise it
    where a micro-batch brings a single day more than so many tasks can write.
    With ``None``, rows stay where they were read. This suits a stream of a
    table with the same partitions: its files hold one partition each, and the
    copy gets no more files than these.
    """
    if files:
        sdf = sdf.repartition(partition_col, F.pmod(F.xxhash64(*sdf.columns), F.lit(files)))
    return (
        sdf.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_col)
        .outputMode("append")
    )


def stream_drain_resume(sdf: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Append what ``sdf`` has available to ``sink`` and stop."""
    return drain(sdf.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append"), sink)


def partitioned_stream_sink(
    sdf: DataFrame, path: str, checkpoint: str, partition_col: str = "date"
) -> StreamingQuery:
    """Append a stream to Parquet partitioned by ``partition_col``.

    The sink's commit log and the checkpoint make a restart neither lose nor
    repeat rows; a null partition value lands in the default null partition.
    """
    with finer_tasks(sdf.sparkSession):
        return drain(partitioned_writer(sdf, checkpoint, partition_col), path)


def stream_fanout(
    sdf: DataFrame,
    routes: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str]],
    files: int | None = FILES_PER_DATE,
) -> dict[str, StreamingQuery]:
    """Split one stream into several date-partitioned tables.

    ``routes`` maps a name to (transform, table path, checkpoint). Each route
    is its own query with its own checkpoint, so each table can be restarted
    or rebuilt on its own; the queries run side by side. For ``files`` see
    :func:`partitioned_writer`.
    """
    names = list(routes)
    writers = [(partitioned_writer(routes[n][0](sdf), routes[n][2], files=files), routes[n][1]) for n in names]
    with finer_tasks(sdf.sparkSession):
        return dict(zip(names, drain_all(writers)))
