"""Passages that several documents share, down to a few sentences.

Passages begin where the hash of a word shingle is the least of its
surroundings. The words alone decide that, so a run that documents share has
the same passages in each of them, whatever its punctuation and wherever it
stands. There are short ones, which find shared runs word for word, and
paragraphs, long enough to stay similar when some words are changed.

Equal passages are one node. MinHash bands tuned for high recall bring similar
paragraphs together, the exact Jaccard similarity of their word shingles decides
on links, and each connected component keeps its passage in one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlake.llm.arrow import texts_as_bytes
from windlake.llm.components import link_in_buckets
from windlake.llm.words import grouped, hash_runs, hash_words, mix, words_by_text
from windlake.sources.staging import stage

SHINGLE_WORDS = 5
#: A paragraph has so many times the words of a short passage.
PARAGRAPH = 4
#: Two paragraphs of similarity s meet with probability 1 - (1 - s**2)**8: 99.9 % at 0.75.
BANDS, ROWS_PER_BAND = 8, 2
#: Any run that is so many words longer than a short passage holds a whole one.
SPARE_WORDS = 30


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Where the first least value of each ``width`` consecutive ones is."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        here, there = at[:-step], at[step:]
        at = np.where(values[there] < values[here], there, here)
        done += step
    return at


def anchored(words: np.ndarray, bounds: np.ndarray, length: int, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end words of the passages of ``length`` words in several texts.

    Any run that is ``spare`` words longer holds a whole one, and the same one
    in every text.
    """
    run = np.arange(max(0, len(words) - length - spare + 1))
    run = run[run + length + spare <= bounds[np.searchsorted(bounds, run, "right")]]
    opens = np.unique(least_ahead(hash_runs(words, SHINGLE_WORDS), spare + 1)[run]) if len(run) else run
    return opens, opens + length


def paragraphs(words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end words of long passages; a text too short for these is one."""
    length = PARAGRAPH * least
    sizes = np.diff(bounds)
    whole = np.flatnonzero((sizes >= least) & (sizes < 2 * length))
    opens, until = anchored(words, bounds, length, length)
    return np.concatenate((opens, bounds[whole])), np.concatenate((until, bounds[whole + 1]))


def _passage_rows(docs: DataFrame, least: int) -> DataFrame:
    """One row for each passage: where it is, its digest and, for paragraphs,
    band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for first, texts in grouped(column[i].as_py() for i in range(len(column))):
                words, bounds = words_by_text(texts)
                short, long = anchored(words, bounds, least, SPARE_WORDS), paragraphs(words, bounds, least)
                opens, until = (np.concatenate(x) for x in zip(short, long, strict=True))
                if not len(opens):
                    continue
                text = np.searchsorted(bounds, opens, "right") - 1
                runs = np.append(hash_runs(words, SHINGLE_WORDS), np.uint64(0))
                spans = np.stack([opens, until - SHINGLE_WORDS + 1], 1).ravel()
                digest = np.add.reduceat(mix(runs), spans)[::2]
                bands, none = np.zeros((len(long[0]), BANDS), np.uint64), len(short[0])
                for band in range(BANDS if len(long[0]) else 0):
                    total = np.full(len(long[0]), band, np.uint64)
                    for row in range(ROWS_PER_BAND):
                        seed = np.uint64((band * ROWS_PER_BAND + row + 1) * 0x9E3779B97F4A7C15 % 2**64)
                        total = mix(total * np.uint64(31) + np.minimum.reduceat(mix(runs ^ seed), spans[2 * none :])[::2])
                    bands[:, band] = total
                ends = np.concatenate((np.zeros(none), np.arange(len(long[0]) + 1) * BANDS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(first + text)), pa.array((opens - bounds[text]).astype(np.int32)),
                        pa.array((until - bounds[text]).astype(np.int32)), pa.array(digest.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["id", "start", "end", "node", "bands"],
                )

    return docs.mapInArrow(run, "id long, start int, end int, node long, bands array<long>")


def repeated_passages(
    docs: DataFrame, least: int = 20, percent: int = 75, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents that share passages of ``least`` or more words with others.

    Documents with ``least`` + 30 words in common are always found. Longer
    passages with changed words are linked if the Jaccard similarity of their
    5-word shingles is ``percent`` or more. Returns a row for each document
    that holds such a passage: its ``key`` (a whole number) and ``passages``, a
    list of first word, end word and ``keeper``, the smallest key among the
    documents of the passage's component; passages may overlap. All others than
    the keeper can drop the passage. Passages repeated only within one
    document, null texts, texts of fewer words and rows without a key yield
    nothing. Rows that share a key count as one document, and where a passage
    of theirs stands at different places, all of these are listed.
    """
    rows = texts_as_bytes(docs, F.col(key).cast("long").alias("id"), text=text).withColumnRenamed(text, "text").where("id is not null")
    found = stage(_passage_rows(rows, least))
    # copies are one node already
    paragraphs = stage(
        found.rows.where(F.size("bands") > 0).groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.first("bands").alias("bands"))
    )
    members = paragraphs.rows.select("first", "last", "node", F.explode("bands").alias("bucket"))
    # overlapping paragraphs of one document are no repeats
    mixed = (
        members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        .where("n > 1 and first < last").select("bucket")
    )
    members = stage(members.join(mixed, "bucket").select("node", "bucket"))
    paragraphs.discard()

    def payloads(nodes: DataFrame) -> DataFrame:
        spots = found.rows.join(nodes, "node").groupBy("node").agg(F.min(F.struct("id", "start", "end")).alias("at"))
        wanted = spots.groupBy("at.id").agg(F.collect_list(F.struct("node", "at.start", "at.end")).alias("cuts"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes, payload = [], []
                for i, cuts in enumerate(batch.column("cuts").to_pylist()):
                    runs = hash_runs(hash_words(batch.column("text")[i].as_py() or b"")[0], SHINGLE_WORDS)
                    nodes += (c["node"] for c in cuts)
                    payload += (np.unique(runs[c["start"] : c["end"] - SHINGLE_WORDS + 1]).tobytes() for c in cuts)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(payload, pa.binary())], ["node", "payload"])

        # texts under one key are cut alike, so keep one payload for each node
        return rows.join(wanted, "id").mapInArrow(cut, "node long, payload binary").dropDuplicates(["node"])

    joined = link_in_buckets(members.rows, payloads, lambda held: np.frombuffer(held, np.uint64), percent)
    members.discard()
    placed = found.rows.select("id", "start", "end", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    shared = placed.groupBy("component").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper < last")
    return (
        placed.join(shared, "component")
        .groupBy(F.col("id").alias(key)).agg(F.array_sort(F.collect_list(F.struct("start", "end", "keeper"))).alias("passages"))
    )
