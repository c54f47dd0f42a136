"""Where a pipeline keeps its tables, checkpoints and saved schemas.

Landing files and bronze tables, with the checkpoints of the streams that
fill them, live under the root and are kept for good. Derived tables (silver
and gold) and their checkpoints and saved schemas live under a numbered
generation, so a full refresh rebuilds into a new generation and never has
to delete the old one in place.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from windlake.sources.tables import read_table


@dataclass(frozen=True)
class Layout:
    root: str
    generation: int = 0
    namespace: str = "windlake"

    def landing(self, *parts: str) -> str:
        return "/".join([self.root, "landing", *parts])

    def bronze(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def bronze_checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/bronze/{name}"

    @property
    def generation_root(self) -> str:
        return f"{self.root}/derived/g{self.generation}"

    def derived(self, name: str) -> str:
        return f"{self.generation_root}/{name}"

    def report(self, name: str = "") -> str:
        return f"{self.root}/reports/{name}".rstrip("/")

    def checkpoint(self, name: str) -> str:
        return f"{self.generation_root}/_checkpoints/{name}"

    def changes(self, name: str) -> str:
        return f"{self.generation_root}/_changes/{name}"

    def saved_schema(self, name: str) -> str:
        return f"{self.generation_root}/_schemas/{name}"

    def next_generation(self) -> "Layout":
        return replace(self, generation=self.generation + 1)


def log_generation(spark: SparkSession, layout: Layout) -> None:
    """Record that a generation is complete, for later runs under the same root."""
    made = spark.createDataFrame([(layout.generation,)], "generation int")
    made.write.mode("append").parquet(f"{layout.root}/derived/generations")


def current_layout(spark: SparkSession, root: str, namespace: str) -> Layout:
    """The latest complete generation under ``root``, the first if there is none."""
    log = read_table(spark, f"{root}/derived/generations")
    latest = log.agg(F.max("generation")).first()[0] if log is not None else 0
    return Layout(root, latest, namespace)
