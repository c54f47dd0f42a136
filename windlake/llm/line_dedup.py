"""Removing lines that many documents share, keeping each in one document.

Repeated lines go into an index of shards: a minimal perfect hash over the
hashes of the lines, and beside it plain arrays with a fingerprint, a document
count and the keeping document for each line. Documents look their lines up in
these arrays. An array shard is copied to several tasks, each of which takes a
part of the documents, so a line found everywhere burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windlake.llm.arrow import add_columns, as_text, texts_as_bytes
from windlake.llm.perfect_hash import PerfectHash
from windlake.sources.staging import stage

#: Lines in one shard of the index, about, and least tasks that share a shard.
LINES_PER_SHARD = 200_000
LEAST_PARTS = 8


def line_digests(text: bytes, min_chars: int) -> list[bytes | None]:
    """Digest of each line; none for lines whose key is too short to count."""
    return [
        xxhash.xxh3_128_digest(key)
        if len(key) >= min_chars and (key.isascii() or len(key.decode(errors="replace")) >= min_chars)
        else None
        for key in map(bytes.strip, text.lower().split(b"\n"))
    ]


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _document_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """One row for each document and distinct line key, as two hash halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, rows, digests = batch.column(text), [], []
            for i in range(len(column)):
                own = set(line_digests(column[i].as_py() or b"", min_chars))
                own.discard(None)
                digests += own
                rows += [i] * len(own)
            halves = _halves(digests)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(rows, pa.int64())), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["id", "h1", "h2"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return texts_as_bytes(docs, key, text=text).mapInArrow(run, f"id {kind}, h1 long, h2 long")


def _index_shards(repeated: DataFrame, shards: int) -> DataFrame:
    """The index: one row of arrays for each shard of the repeated lines."""

    def build(table: pa.Table) -> pa.Table:
        h1, h2 = (table[c].to_numpy() for c in ("h1", "h2"))
        keys = np.stack([h1, h2], 1).view(np.uint64)
        index = PerfectHash.build(keys)
        at = index(keys)
        order = np.empty_like(at)
        order[at] = np.arange(len(at))
        return pa.table({
            "shard": table["shard"][:1],
            "sizes": pa.array([index.sizes.tobytes()]), "bits": pa.array([index.bits.tobytes()]),
            "prints": pa.array([h2[order].tobytes()]),
            "counts": pa.array([table["n"].to_numpy()[order].tobytes()]),
            "keepers": pa.array([table["keeper"].take(pa.array(order)).to_numpy().tobytes()]),
        })

    dealt = repeated.withColumn("shard", F.pmod("h1", F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(
        build, "shard int, sizes binary, bits binary, prints binary, counts binary, keepers binary"
    )


def _look_up(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Documents' lines that other documents keep.

    Rows come sorted by shard, each shard's arrays before the lines to look up,
    so a task holds one shard and one batch at a time.
    """
    arrays = None
    for batch in batches:
        sizes = batch.column("sizes")
        heads = [i for i in range(len(batch)) if sizes[i].is_valid] if sizes.null_count < len(batch) else []
        for start, end in zip([0, *heads], [*heads, len(batch)], strict=True):
            rows = batch.slice(start, end - start)
            if start in heads and len(rows):
                head, rows = rows.slice(0, 1).to_pylist()[0], rows.slice(1)
                arrays = (
                    PerfectHash(np.frombuffer(head["sizes"], np.int64), np.frombuffer(head["bits"], np.uint8)),
                    *(np.frombuffer(head[c], np.int64) for c in ("prints", "counts", "keepers")),
                )
            if arrays is None or not len(rows):
                continue
            places, prints, counts, keepers = arrays
            keys = np.stack([rows.column(c).to_numpy(zero_copy_only=False) for c in ("h1", "h2")], 1).astype(np.int64)
            at = places(keys.view(np.uint64))
            ids = rows.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            drop = (at >= 0) & (prints[at] == keys[:, 1]) & (counts[at] >= min_docs) & (keepers[at] != ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[drop]), pa.array([k.tobytes() for k in keys[drop]], pa.binary())], ["id", "digest"]
            )


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Drop lines of ``min_chars`` or more code points that ``min_docs`` or
    more documents hold, except from the document with the greatest ``key``.

    Lines compare without surrounding white space and with A-Z in lower case.
    Returns the columns of ``docs`` with the remaining lines as ``text``, and
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of
    the same name. A null text stays null and counts as one empty line. Rows
    without a key count as documents below all others; rows that repeat a key
    count as documents each and keep or lose a line together. Very long texts are
    split whole.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(2**63)).cast("long")
    numbered = docs.withColumn("__id", F.coalesce(F.col(key).cast("long"), lowest))
    lines = stage(_document_lines(numbered, "__id", text, min_chars))
    repeated = stage(
        lines.rows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    )
    shards = 1 + repeated.rows.count() // LINES_PER_SHARD
    parts = max(LEAST_PARTS, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    index = _index_shards(repeated.rows, shards).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = lines.rows.withColumns({
        "shard": F.pmod("h1", F.lit(shards)).cast("int"), "part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"),
    })
    dropped = stage(
        index.unionByName(asked, allowMissingColumns=True)
        .repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("sizes").isNull())
        .mapInArrow(lambda batches: _look_up(batches, min_docs), "id long, digest binary")
        .groupBy("id").agg(F.collect_list("digest").alias("__drop"))
    )
    lines.discard()
    repeated.discard()

    def rewrite(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column, drops = batch.column("__text"), batch.column("__drop")
        texts, lengths, gone = [], [], []
        for i in range(len(column)):
            whole = column[i].as_py()
            kept = whole
            lengths.append((whole or b"").count(b"\n") + 1)
            gone.append(0)
            if drops[i].is_valid and whole:
                unwanted = set(drops[i].as_py())
                left = [
                    line for line, digest in zip(whole.split(b"\n"), line_digests(whole, min_chars), strict=True)
                    if digest not in unwanted
                ]
                kept, gone[-1] = b"\n".join(left), lengths[-1] - len(left)
            texts.append(kept)
        return {text: as_text(texts), "n_lines": pa.array(lengths, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}

    joined = (
        numbered.withColumn("__text", F.col(text).cast("binary")).drop(text)
        .join(dropped.rows.withColumnRenamed("id", "__id"), "__id", "left")
    )
    added = {text: T.StringType(), "n_lines": T.LongType(), "n_dropped": T.LongType()}
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return add_columns(joined, added, rewrite, keep=names).select(*names, "n_lines", "n_dropped")
