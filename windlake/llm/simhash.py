"""Near-duplicate documents by fingerprints that differ in a few bits.

A fingerprint has a bit set where most hashes of the text's word shingles have
it set. Two fingerprints that differ in at most three bits have a variant in
common that is one bit away from one of them and at most two from the other.
As each changed bit changes the parity of the bits set, it is enough that
fingerprints of even parity give all variants at one bit, and those of odd
parity themselves and all variants at two bits: every variant is odd then.

Variants are many but follow from the fingerprint, so fingerprints travel in
their place: each goes to all cells, named by the leading bits, that hold one of
its variants. Tasks make the variants of a cell, sort them and verify those
that collide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlake.llm.arrow import texts_as_bytes
from windlake.llm.components import connected
from windlake.sources.staging import stage

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
#: Variants that a task sorts at once, about, and cells at least, as a power of two.
VARIANTS_AT_ONCE, LEAST_CELL_BITS = 4_000_000, 8
#: Variants of one fingerprint, on average over both parities.
_VARIANTS = (64 + 1 + 64 * 63 // 2) / 2
_SLICE = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Majority vote of the hashes of a text's shingles, repeats included.

    Words are split at white space, with A-Z in lower case. A text of fewer
    words is one shingle; a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(spans), _SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans[at : at + _SLICE]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def _prints(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            made = np.array([fingerprint(column[i].as_py() or b"", width) for i in range(len(column))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(made.view(np.int64))], ["id", "print"])

    return docs.mapInArrow(run, "id long, print long")


def _flips(bits: int, count: int) -> list[int]:
    """Numbers of ``bits`` bits with ``count`` bits set, for a count up to two."""
    ones = [1 << i for i in range(bits)]
    return [[0], ones, [a | b for i, a in enumerate(ones) for b in ones[:i]]][count]


def _variants(prints: np.ndarray, cell: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All variants of the fingerprints that lie in a cell, and their owners."""
    free = 64 - bits
    away = (prints >> np.uint64(free)) ^ np.uint64(cell)
    moved = prints ^ (away << np.uint64(free))
    changed = np.bitwise_count(away)
    odd = np.bitwise_count(prints) % 2 == 1
    made, owners = [], []
    for left in (0, 1, 2):
        due = changed + left == np.where(odd, 2, 1)
        if left == 0:
            due |= odd & (changed == 0)
        own = np.flatnonzero(due)
        masks = np.array(_flips(free, left), np.uint64)
        made.append((moved[own, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    return np.concatenate(made), np.concatenate(owners)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of ``n`` can reach over links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def collisions(prints: np.ndarray, cell: int, bits: int, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints whose variants meet in a cell, as positions.

    They connect all that the pairs at up to three bits within the cell
    connect, with less than one link for each fingerprint. ``part`` takes one
    of ``parts`` equal shares of the variants.
    """
    values, owners = _variants(prints, cell, bits)
    if parts > 1:
        # the multiplier spreads variants that differ in a few bits over all parts
        own = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part
        values, owners = values[own], owners[own]
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    same = np.concatenate(([False], values[1:] == values[:-1]))
    met = same | np.append(same[1:], False)
    group = (np.cumsum(~same) - 1)[met]
    values, owners = values[met], owners[met]
    # whoever is at most one bit away from a variant is near all that share it
    close = np.bitwise_count(prints[owners] ^ values) <= 1
    hub = np.full(int(group[-1]) + 1 if len(group) else 0, -1)
    hub[group[close]] = owners[close]
    hubs = hub[group]
    found = (hubs >= 0) & (hubs != owners)
    a, b = owners[found], hubs[found]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= MOST_BITS
    root = _roots(a[near], b[near], len(prints))
    tied = np.flatnonzero(root != np.arange(len(prints)))
    return tied, root[tied]


def _links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that are near each other."""
    odd = F.bit_count("print") % 2 == 1

    def cells(most: int) -> Column:
        masks = F.array(*(F.lit(m).cast("long") for count in range(most + 1) for m in _flips(bits, count)))
        return F.transform(masks, lambda mask: F.shiftrightunsigned("print", 64 - bits).bitwiseXOR(mask))

    sent = prints.select("print", F.explode(F.when(odd, cells(2)).otherwise(cells(1))).alias("cell"))
    home = F.shiftrightunsigned("print", 64 - bits) == F.col("cell")
    # nearly all variants come from odd fingerprints that differ from the cell in no more than one bit
    weight = F.when(odd & home, 64 * 63 // 2).otherwise(64)
    parts = sent.groupBy("cell").agg(F.ceil(F.sum(weight) / VARIANTS_AT_ONCE).cast("int").alias("parts"))
    dealt = sent.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = ["cell", "part"]

    def meet(table: pa.Table) -> pa.Table:
        cell, part, parts = (table[c][0].as_py() for c in ("cell", "part", "parts"))
        own = table["print"].to_numpy()
        a, b = collisions(own.view(np.uint64), cell, bits, part, parts)
        return pa.table({"a": own[a], "b": own[b]})

    return dealt.groupBy(*place).applyInArrow(meet, "a long, b long")


def similar_fingerprints(
    docs: DataFrame, width: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most 3 bits.

    Returns for each row its ``key`` (a whole number), ``fingerprint`` (16
    lower-case hexadecimal digits) and ``component_id``, the smallest key that
    can be reached over links, the row's own included. Null and empty texts and
    texts without words have the fingerprint zero and are linked like others.
    Rows without a key are never linked and have no component; rows that
    repeat a key are documents of their own. Very long texts are hashed whole,
    in slices. Other columns are ignored.
    """
    rows = texts_as_bytes(docs, F.col(key).cast("long").alias("id"), text=text).withColumnRenamed(text, "text")
    prints = stage(_prints(rows, width))
    distinct = stage(prints.rows.where("id is not null").groupBy("print").agg(F.min("id").alias("first")))
    share = distinct.rows.count() * _VARIANTS / VARIANTS_AT_ONCE
    links = stage(_links(distinct.rows, max(LEAST_CELL_BITS, math.ceil(math.log2(1 + share)))))
    linked = distinct.rows.join(connected(links.rows).withColumnRenamed("node", "print"), "print")
    names = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = stage(linked.join(names, "component").select("print", "least"))
    links.discard()
    placed = distinct.rows.join(named.rows, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return prints.rows.join(placed, "print", "left").select(
        F.col("id").alias(key),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
