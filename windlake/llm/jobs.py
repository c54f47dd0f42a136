"""Packaged corpus jobs: each applies an operator to a whole source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.llm.decontaminate import benchmark_leaks
from windlake.llm.license_scan import scan_licenses
from windlake.llm.line_dedup import dedup_lines
from windlake.llm.near_dedup import near_duplicates
from windlake.llm.packing import pack_sequences
from windlake.llm.passage_dedup import repeated_passages
from windlake.llm.quality_rules import judge_quality
from windlake.llm.sharding import assign_shards
from windlake.llm.simhash import similar_fingerprints
from windlake.llm.token_counts import count_tokens
from windlake.llm.url_filter import UrlRule, judge_urls
from windlake.sources.tables import read_source

#: Phrases that legal review wants reported wherever they stand.
REPORTED_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Places whose pages are always taken or always left out.
URL_RULES = (
    UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"), UrlRule("block", "com/de/"),
)
SHARDS = 40
TOKEN_LIMIT = 4096


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of each document: reported phrases, labels and the
    confidence of the surest statement."""
    found = scan_licenses(read_source(spark, data_dir, "documents"), REPORTED_PHRASES)
    both = F.concat("phrases", "statements")

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["start"]).alias("first_word"),
        F.array_max(F.col("phrases")["start"]).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(both).alias("labels"),
        F.coalesce(F.array_max(both["score"]), F.lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document and a digest of what is left of it."""
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document; its first one is kept."""
    found = near_duplicates(read_source(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fingerprint_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and its group of similar ones."""
    return similar_fingerprints(read_source(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that leak benchmark items, with the items and their scores."""
    return benchmark_leaks(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages, and which document keeps each."""
    return repeated_passages(read_source(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_source(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text"),
    )
    return assign_shards(rows, SHARDS, F.col("size"), F.col("same_text"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds the context limit."""
    docs = read_source(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = count_tokens(docs)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict of the rules."""
    judged = judge_quality(read_source(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL.

    The last number in a page's path names the document made from it, whose
    label says whether the page was wanted.
    """
    pages = read_source(spark, data_dir, "pages").select("page_id", "url")
    labels = read_source(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    made = F.regexp_extract("url", r"^[^?#]*?://[^?#]*/(\d{1,18})(?:\.\w+)?/?(?:[?#]|$)", 1)
    labelled = pages.withColumn("doc_id", F.when(made != "", made).cast("long")).join(labels, "doc_id").select("url", "unwanted")
    return judge_urls(pages, URL_RULES, labelled)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in the training sequences."""
    return pack_sequences(read_source(spark, data_dir, "documents"))
