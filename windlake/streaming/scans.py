"""Streaming sources: the telemetry topic, landing folders and tables written
by stream sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream each new file of ``folder`` once, with a fixed schema.

    The checkpoint of the query that consumes it records which files were
    read, so a restart reads only files that arrived since. ``max_files``
    caps the files taken per trigger; ``file_glob`` selects file names.
    """
    r = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(int(max_files)))
    return r.load(folder)


def incremental_file_scan(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Landing files of one table as a stream, each file read once."""
    return file_stream(spark, path, schema, max_files=max_files)


def message_stream_scan(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str],
    payload_col: str = "value",
    schema: StructType | None = None,
    path: str | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the telemetry topic from its earliest position and yield
    one ``value`` column holding each message's payload bytes.

    ``fmt="kafka"`` reads a Kafka-protocol topic (``options`` carry the
    servers and topic); any file format reads messages landed as files, in
    which case ``schema`` and ``path`` describe them and ``payload_col`` names
    the payload column. Envelope columns are dropped. ``min_partitions`` has
    Kafka split its offset ranges into at least that many tasks, so decoding
    is parallel even when the topic has few partitions.
    """
    r = spark.readStream.format(fmt)
    if fmt == "kafka":
        r = r.option("startingOffsets", "earliest")
        if min_partitions:
            r = r.option("minPartitions", str(int(min_partitions)))
    elif schema is not None:
        r = r.schema(schema)
    for k, v in options.items():
        r = r.option(k, v)
    return (r.load(path) if path else r.load()).select(F.col(payload_col).cast("binary").alias("value"))


def table_stream_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of an append-only table written by a stream sink, as a stream.

    Only files the sink committed are read, and partition values (``date``)
    come from the folder names.
    """
    return spark.readStream.schema(schema).parquet(path)


def changed_rows_stream(spark: SparkSession, changes_path: str, schema: StructType) -> DataFrame:
    """Follow a table that is updated in place, through its change log.

    ``stream_upsert`` appends every micro-batch's merged rows, with the batch
    id, to ``changes_path``; this streams those rows. A key updated again
    arrives again with a higher batch id, and a replayed batch rewrites its
    own log partition, so readers keep the highest batch id per key.
    """
    return file_stream(spark, changes_path, schema)
