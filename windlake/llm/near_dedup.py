"""Near-duplicate documents by sketches of their word shingles.

Each text's shingle set gets a sketch of fixed length. Round after round, every
shingle is hashed into one place of the sketch with a value that rises with the
round, and each place keeps its least value. After as many rounds as there are
places, rounds take the places in turn, so none stays empty, and large sets
fill theirs in the first round or two. The share of equal places estimates the
Jaccard similarity as closely as that of one full hash function a place.

Texts whose sketches agree on a whole band share a bucket; within buckets,
links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlake.llm.arrow import texts_as_bytes
from windlake.llm.components import link_in_buckets
from windlake.llm.words import grouped, mix, runs_by_text, shingle_set, words_by_text
from windlake.sources.staging import stage

PLACES = 128
ROWS_PER_BAND = 4
SHINGLE_WORDS = 5


def sketch(items: np.ndarray, owners: np.ndarray, sets: int, places: int = PLACES) -> np.ndarray:
    """Sketches of several sets: ``items`` are hashes, ``owners`` their set."""
    table = np.full(sets * places, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * places):
        if not len(items):
            break
        values = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = (values % np.uint64(places)).astype(np.int64) if turn < places else turn - places
        np.minimum.at(table, owners * places + at, (values >> np.uint64(9)) | np.uint64(turn << 55))
        empty = (table.reshape(sets, places) == np.iinfo(np.uint64).max).any(1)
        rest = empty[owners]
        items, owners = items[rest], owners[rest]
    return table.reshape(sets, places)


def band_hashes(table: np.ndarray, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One hash for each band of each sketch."""
    bands = table.reshape(len(table), -1, rows)
    total = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return total


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    words, bounds = words_by_text(list(texts))
    runs, at = runs_by_text(words, bounds, width)
    cuts = np.searchsorted(at, bounds)
    sets = []
    for i, text in enumerate(texts):
        own = runs[cuts[i] : cuts[i + 1]]
        sets.append(np.unique(own) if len(own) else shingle_set(text, width))
    return sets


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """For each row the size, a digest and the band hashes of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for first, texts in grouped(column[i].as_py() for i in range(len(column))):
                sets = shingle_sets(texts, width)
                sizes = np.array([len(s) for s in sets])
                table = sketch(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
                bands = band_hashes(table).view(np.int64)
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s) for s in sets), "<i8").reshape(-1, 2)
                offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, len(sets)), pa.array(sizes), pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                    ],
                    ["id", "n_shingles", "d1", "d2", "bands"],
                )

    return docs.mapInArrow(run, "id long, n_shingles long, d1 long, d2 long, bands array<long>")


def near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns for each row its ``key`` (a whole number), ``n_shingles`` (distinct
    ``width``-word shingles, words split at white space and A-Z in lower case;
    a shorter text is one shingle) and ``component_id``, the smallest key that
    can be reached over links, the row's own included. Texts without words
    are linked with nothing. Rows without a key are never linked and have no
    component; rows that repeat a key share one.
    """
    rows = texts_as_bytes(docs, F.col(key).cast("long").alias("id"), text=text).withColumnRenamed(text, "text")
    sketches = stage(_sketches(rows, width))
    usable = sketches.rows.where("id is not null and n_shingles > 0")
    # equal sets are one node, named by the smallest key
    classes = stage(usable.groupBy("d1", "d2").agg(F.min("id").alias("node"), F.first("bands").alias("bands")))
    members = classes.rows.select("node", F.explode("bands").alias("bucket"))

    def payloads(nodes: DataFrame) -> DataFrame:
        return rows.join(nodes, rows["id"] == nodes["node"]).select("node", F.col("text").alias("payload"))

    joined = link_in_buckets(members, payloads, lambda text: shingle_set(text, width), percent)
    placed = classes.rows.join(joined, "node", "left").select("d1", "d2", F.coalesce("component", "node").alias("component_id"))
    linked = F.col("component_id").isNotNull()
    return (
        sketches.rows.drop("bands").join(placed, ["d1", "d2"], "left")
        .select(F.col("id").alias(key), "n_shingles", F.when(linked & (F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    )
