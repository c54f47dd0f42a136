"""Sharding a table so that equal rows stay together and shards weigh the same.

Groups are packed by best-fit decreasing: from the largest to the smallest,
each enters the shard with the least room that still takes it. Shards wait in
a balanced tree ordered by their room.

Groups of nearly the same size are interchangeable, so the packing only needs to
know how many groups of each size there are, however large the table. It says
how many of them each shard takes, and the groups of a size are then counted off.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlake.sources.staging import stage

#: Sizes told apart between one and its double: they differ by a quarter of a percent.
SIZES_PER_DOUBLING = 256
#: Rows numbered by one task.
ROWS_PER_CHUNK = 200_000


class RoomTree:
    """Shards ordered by room, in a binary tree that random weights balance."""

    def __init__(self) -> None:
        self.root: list | None = None  # [(room, shard), weight, left, right]
        self.weights = random.Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def add(self, room: float, shard: int) -> None:
        less, more = self._split(self.root, (room, shard))
        self.root = self._join(self._join(less, [(room, shard), self.weights.random(), None, None]), more)

    def take_tightest(self, size: float) -> tuple[float, int] | None:
        """Remove and return the shard with the least room of ``size`` or more."""
        best, node = None, self.root
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best:
            less, more = self._split(self.root, best)
            _, more = self._split(more, (best[0], best[1] + 1))
            self.root = self._join(less, more)
        return best


def best_fit_decreasing(
    sizes: Sequence[float], counts: Sequence[int], capacity: float, most: int | None = None
) -> list[list[tuple[int, int]]] | None:
    """For each size the shards that its pieces enter, and how many of them.

    ``counts`` says how many pieces of each size there are. Shards have a fixed
    capacity; a piece above it has one to itself. None if that takes more than
    ``most`` shards.
    """
    tree, shards = RoomTree(), 0
    placed: list[list[tuple[int, int]]] = [[] for _ in sizes]
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        left = counts[i]
        while left:
            room, shard = tree.take_tightest(sizes[i]) or (max(capacity, sizes[i]), shards)
            shards += shard == shards
            if most and shards > most:
                return None
            # a shard stays the tightest for as long as it takes pieces of this size
            taken = min(left, int(room // sizes[i])) if sizes[i] else left
            placed[i].append((shard, taken))
            tree.add(room - taken * sizes[i], shard)
            left -= taken
    return placed


def pack_into(sizes: Sequence[float], counts: Sequence[int], shards: int) -> list[list[tuple[int, int]]]:
    """Best fit decreasing at about the least capacity that ``shards`` shards need."""
    low = max([sum(s * n for s, n in zip(sizes, counts, strict=True)) / shards, *sizes, 1])
    best, high, step = best_fit_decreasing(sizes, counts, low, shards), low, low / 10_000
    while best is None:
        low, high, step = high, high + step, step * 2
        best = best_fit_decreasing(sizes, counts, high, shards)
    while high - low > high / 10_000:
        middle = (low + high) / 2
        if tried := best_fit_decreasing(sizes, counts, middle, shards):
            best, high = tried, middle
        else:
            low = middle
    return best


def numbered(rows: DataFrame, group: str, order: Column, groups: int, total: int) -> DataFrame:
    """Add ``place``, from 0 without gaps within each ``group``.

    A large group is numbered in chunks by several tasks: within each, rows
    follow ``order``.
    """
    chunk = F.pmod(F.xxhash64(order), F.lit(max(1, total // (groups * ROWS_PER_CHUNK))))
    dealt = rows.withColumns({"__chunk": chunk, "__order": order})
    chunks = dealt.groupBy(group, "__chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(group, "__chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy(group, "__chunk").orderBy("__order"))
    return (
        dealt.withColumn("place", place).join(offsets, [group, "__chunk"])
        .withColumn("place", F.col("__offset") + F.col("place") - 1).drop("__chunk", "__order", "__offset")
    )


def assign_shards(rows: DataFrame, shards: int, size: Column, group: Column, order: Column) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the gapless place in the shard.

    Rows with equal ``group`` values share a shard, and the shards' sums of
    ``size`` come out nearly equal, unless a single group outweighs a shard:
    groups are never split. A null group is a group too; a null size counts
    as 0. Rows are numbered by ``order``, ties in any order. All columns are
    kept, except for former ``shard`` and ``slot`` columns.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(
        F.struct(*kept).alias("row"), F.xxhash64(group).alias("g"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("w"), order.alias("o"),
    )
    kind = F.when(F.col("w") > 0, F.floor(F.log2("w") * SIZES_PER_DOUBLING)).otherwise(-1).cast("int")
    groups = stage(keyed.groupBy("g").agg(F.sum("w").alias("w"), F.count("*").alias("n")).withColumn("kind", kind))
    kinds = groups.rows.groupBy("kind").agg(F.sum("w").alias("w"), F.count("*").alias("groups"), F.sum("n").alias("n")).collect()
    placed = pack_into([k.w / k.groups for k in kinds], [k.groups for k in kinds], shards)
    # of each size, the groups from one place up to another go to one shard
    spans = []
    for k, parts in zip(kinds, placed, strict=True):
        ends = list(accumulate(n for _, n in parts))
        spans += [(k.kind, end - n, end, shard) for (shard, n), end in zip(parts, ends, strict=True)]
    spans = spark.createDataFrame(spans, "kind int, first long, end long, shard int")
    counted = numbered(groups.rows.select("g", "kind"), "kind", F.col("g"), 1, sum(k.groups for k in kinds))
    # there are no more spans than sizes and shards together
    homes = counted.join(F.broadcast(spans), "kind").where("place >= first and place < end").select("g", "shard")
    dealt = keyed.join(homes, "g").select("row", "o", "shard")
    return numbered(dealt, "shard", F.col("o"), shards, sum(k.n for k in kinds)).select("row.*", "shard", F.col("place").alias("slot"))
