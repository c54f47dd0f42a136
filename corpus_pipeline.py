"""Corpus preparation, from raw documents to packed training sequences.

Each stage works on what its predecessor kept, written as a table. All stages
but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.llm.decontaminate import benchmark_leaks
from windlake.llm.line_dedup import dedup_lines
from windlake.llm.near_dedup import near_duplicates
from windlake.llm.packing import pack_sequences
from windlake.llm.quality_rules import filter_quality
from windlake.sources.staging import stage
from windlake.sources.tables import read_source


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; null and empty texts are rejected."""
    return filter_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that another document keeps for them.

    Null texts stay null.
    """
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Documents without an id belong to no group and stay.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of an item of ``<sf_dir>/benchmark.parquet``.

    Documents without an id can't be told apart and stay, as do null texts.
    """
    leaks = benchmark_leaks(docs, read_source(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences.

    A null text is packed as its end token.
    """
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``.

    Only the texts that are packed at last stay under the shared folder.
    """
    docs, before = read_source(spark, sf_dir, "documents"), None
    for _, step in STAGES[:-1]:
        kept = stage(step(spark, docs, sf_dir))
        if before is not None:
            before.discard()
        docs, before = kept.rows, kept
    return STAGES[-1][1](spark, docs, sf_dir)
