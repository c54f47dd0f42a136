"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Message times are UTC text without a zone, dates are UTC calendar days and
    the report cut-offs are UTC instants, so every job runs in a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Tasks for each core, at least, in work that takes long for the bytes it reads.
TASKS_PER_CORE = 4
#: Bytes that one such task reads, at most: about a million telemetry readings.
TASK_BYTES = "16m"


@contextmanager
def finer_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams started inside this block cut scans and shuffles into small tasks.

    Telemetry is small on disk for the work it takes. Spark's usual tasks hold
    many millions of readings, which sort slowly, and often there are a few
    more tasks than cores, which then run alone while most cores wait. A stream
    keeps the settings it was started with; those that the session already has
    are left as they are.
    """
    least = str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    wanted = {
        "spark.sql.files.minPartitionNum": least,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": least,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    ours = {name: value for name, value in wanted.items() if spark.conf.get(name, None) is None}
    for name, value in ours.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in ours:
            spark.conf.unset(name)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write.

    This is the folder the cluster names in ``spark.checkpoint.dir``. On a
    local master with no such setting (tests, a laptop) a fresh folder is made
    and set as the checkpoint folder; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="windlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
