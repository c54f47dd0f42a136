"""Staged tables: results written once to the shared folder and read back."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from windlake.session import shared_root


class Staged(NamedTuple):
    """A table computed once into a folder of its own."""

    rows: DataFrame
    path: str

    def discard(self) -> None:
        """Remove the folder, once nothing reads ``rows`` any more."""
        discard_folder(self.rows.sparkSession, self.path)


def discard_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder on shared storage that the same run has made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame) -> Staged:
    """Compute ``df`` once into a fresh folder under the shared root.

    This cuts the lineage. Unlike an eager RDD checkpoint, which counts and
    then recomputes to save, the plan runs exactly once, and the files survive
    the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/staging/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return Staged(spark.read.schema(df.schema).parquet(path), path)
