"""Connected components of a link table, and links within shared buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlake.sources.staging import stage

#: Nodes a task holds in memory while others stream past, and how many do, about.
ASKED_AT_ONCE, OTHERS_PER_TASK = 256, 2000


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def connected(links: DataFrame) -> DataFrame:
    """The component of each linked node: columns ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. A component is named by its
    smallest node. Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node it knows, until only stars are left; the
    number of rounds grows with the logarithm of the longest chain. Neighbours
    are only ever joined and reduced, never gathered.
    """
    stars = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    mark = F.struct(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)))
    seen = stars.rows.agg(mark).first()
    while seen[0][0]:
        ways = _both_ways(stars.rows)
        least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # every link now leads from a node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        grown = stage(small.where("a != b").distinct())
        stars.discard()
        stars, before, seen = grown, seen, grown.rows.agg(mark).first()
        if seen == before:
            break
    names = stars.rows.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(names)


def link_in_buckets(
    members: DataFrame, payloads: Callable[[DataFrame], DataFrame], items: Callable[[bytes], np.ndarray], percent: int
) -> DataFrame:
    """Components of nodes that share a bucket and have a Jaccard similarity of
    at least ``percent``: columns ``node`` and ``component``.

    ``members`` has ``node`` (long) and ``bucket``; ``payloads`` gives ``node``
    and ``payload`` for a table of nodes, and ``items`` the sorted set behind a
    payload. The result is that of comparing every two members of every bucket.
    Each bucket is led by the member that shares the most buckets with others,
    usually the original of a group of copies, and all members are compared
    with their leader. Members that end up outside their leader's component
    are then compared with everything else that has the same leader.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stage(members.join(sizes, "bucket"))
    nodes = stage(shared.rows.groupBy("node").agg(F.sum("size").alias("weight")))
    held = stage(payloads(nodes.rows.select("node")))
    leaders = (
        shared.rows.join(nodes.rows, "node")
        .groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("least"))).alias("lead"))
        .select("bucket", (-F.col("lead.least")).alias("team"))
    )
    teams = stage(shared.rows.join(leaders, "bucket").select("team", "node").distinct())
    heads = teams.rows.select("team", F.col("team").alias("node")).distinct()
    near = stage(_matches(heads, teams.rows.where("team != node"), held.rows, items, percent))
    joined = stage(connected(near.rows))
    names = joined.rows.select(F.col("node").alias("team"), F.col("component").alias("home"))
    outside = stage(
        teams.rows.join(joined.rows, "node", "left").join(names, "team", "left")
        .where(F.coalesce("component", "node") != F.coalesce("home", "team")).select("team", "node")
    )
    rest = teams.rows.where("team != node").join(outside.rows.select("team").distinct(), "team", "left_semi")
    more = stage(_matches(outside.rows, rest, held.rows, items, percent))
    joined.discard()
    joined = stage(connected(near.rows.union(more.rows)))
    for table in (shared, nodes, held, teams, near, outside, more):
        table.discard()
    return joined.rows


def _matches(
    asked: DataFrame, others: DataFrame, held: DataFrame, items: Callable[[bytes], np.ndarray], percent: int
) -> DataFrame:
    """Similar pairs ``a``, ``b`` of an asked node and another of the same team.

    Asked nodes are held in memory in blocks, with an index of their items, and
    the others stream past each block. A large team is dealt to many tasks.
    Pairs that only repeat what a task's earlier pairs connect are left out, so
    their number follows that of the nodes.
    """
    plan = (
        asked.groupBy("team").agg(F.ceil(F.count("*") / ASKED_AT_ONCE).alias("blocks"))
        .join(others.groupBy("team").agg(F.ceil(F.count("*") / OTHERS_PER_TASK).alias("parts")), "team")
    )
    spot = F.xxhash64("node")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    first = asked.join(plan, "team").select("team", "node", F.lit(0).alias("role"), F.pmod(spot, "blocks").alias("block"), every("parts").alias("part"))
    second = others.join(plan, "team").select("team", "node", F.lit(1).alias("role"), F.pmod(spot, "parts").alias("part"), every("blocks").alias("block"))
    place = ["team", "block", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, sets, index, group = None, [], [], None, None
        for batch in batches:
            found: list[tuple[int, int]] = []
            keys = zip(*(batch.column(c).to_pylist() for c in (*place, "role", "node")), strict=True)
            for i, (*key, role, node) in enumerate(keys):
                if key != at:
                    at, nodes, sets, index = key, [], [], None
                own = items(batch.column("payload")[i].as_py())
                if role == 0:
                    nodes.append(node)
                    sets.append(own)
                    continue
                if index is None:
                    index, group = SetIndex(sets), np.arange(len(sets))
                alike = index.similar(own, percent)
                for label in np.unique(group[alike]):
                    k = alike[group[alike] == label][0]
                    found.append((nodes[k], node))
                if len(alike):
                    group[np.isin(group, group[alike])] = group[alike[0]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"]
            )

    return (
        first.unionByName(second).join(held, "node")
        .repartition(*place).sortWithinPartitions(*place, "role")
        .mapInArrow(run, "a long, b long")
    )


class SetIndex:
    """Inverted index of a few sets of hashes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        items = np.concatenate(sets)
        order = np.argsort(items, kind="stable")
        self.items = items[order]
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def similar(self, own: np.ndarray, percent: int) -> np.ndarray:
        """The sets whose Jaccard similarity with ``own`` is at least ``percent``."""
        start = np.searchsorted(self.items, own, "left")
        count = np.searchsorted(self.items, own, "right") - start
        ends = np.cumsum(count)
        hits = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)
        common = np.bincount(self.owners[hits], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(own) - common))
