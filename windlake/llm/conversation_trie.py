"""The prefix tree of conversations, with totals over every subtree.

Conversations that open with the same turns share those turns' nodes. Totals
are summed by tree contraction: rounds of joins remove all leaves, adding them
to their parents, and then splice out single nodes of unary chains, so that even
a chain of a million turns is gone after some dozens of rounds. Going back, each
spliced node gets its total from the one below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlake.sources.staging import Staged, stage

#: Turn numbers in one block of a conversation; longer ones span several.
BLOCK = 1000
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes`` and, for each conversation, the node where it ``ends``."""

    nodes: DataFrame
    ends: DataFrame


def _before(column: Column, *keys: str) -> Column:
    """An aggregate over the blocks of a conversation before each one."""
    return column.over(Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth``, from 1, its ``words``, and two hashes ``h1``
    and ``h2`` of all turns up to it; ``own1`` and ``own2`` are its own part.

    Positions and hashes run first within blocks of turns and then over blocks,
    so no task has to take a whole long conversation.
    """
    block = ["conv", "block"]
    inside = Window.partitionBy(*block).orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).cast("long"))
    sizes = rows.groupBy(*block).agg(F.count("*").alias("size"))
    placed = rows.join(sizes.select(*block, F.coalesce(_before(F.sum("size"), "conv"), F.lit(0)).alias("passed")), block)
    placed = placed.withColumn("depth", F.col("passed") + F.row_number().over(inside))
    hashed = placed.withColumns({
        f"own{i}": F.xxhash64(F.lit(i), "depth", "role", "text") for i in (1, 2)
    })
    sums = hashed.groupBy(*block).agg(*(F.bit_xor(f"own{i}").alias(f"sum{i}") for i in (1, 2)))
    sums = sums.select(*block, *(F.coalesce(_before(F.bit_xor(f"sum{i}"), "conv"), F.lit(0)).alias(f"passed{i}") for i in (1, 2)))
    upto = Window.partitionBy(*block).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.join(sums, block).select(
        "conv", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), "own1", "own2",
        *(F.col(f"passed{i}").bitwiseXOR(F.bit_xor(f"own{i}").over(upto)).alias(f"h{i}") for i in (1, 2)),
    )


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node, its top included.

    ``tree`` has ``node`` and ``parent`` (whole numbers, null at a root) and
    the columns ``values`` (never null). Returns ``node`` and the sums.
    """

    def total(*parts: str) -> list[Column]:
        """For each value the sum of its columns with these prefixes; nulls count as 0."""
        return [sum((F.coalesce(F.col(f"{p}{v}"), F.lit(0)) for p in parts[1:]), F.col(f"{parts[0]}{v}")).alias(f"{parts[0]}{v}") for v in values]

    # "above" holds what was spliced out between a node and its present parent
    above = [f"above_{v}" for v in values]
    live = stage(tree.select("node", "parent", *values, *(F.lit(0).cast("long").alias(a) for a in above)))
    rounds, passing = [], [live]
    while not live.rows.isEmpty():
        with_children = live.rows.where("parent is not null").select(F.col("parent").alias("node")).distinct()
        leaves = stage(live.rows.join(with_children, "node", "left_anti"))
        given = leaves.rows.groupBy(F.col("parent").alias("node")).agg(*(F.sum(F.col(v) + F.col(a)).alias(f"more_{v}") for v, a in zip(values, above, strict=True)))
        raked = stage(
            live.rows.join(with_children, "node", "left_semi").join(given, "node", "left")
            .select("node", "parent", *total("", "more_"), *above)
        )
        # of two neighbours in a chain only the one with mark 1 may go, and only from above one with mark 0
        mark = F.pmod(F.xxhash64(F.lit(len(rounds)), "node"), F.lit(2))
        single = (
            raked.rows.groupBy(F.col("parent").alias("node"))
            .agg(F.count("*").alias("children"), F.max("node").alias("child"), F.max(mark).alias("marked"), *(F.max(a).alias(f"under_{v}") for v, a in zip(values, above, strict=True)))
            .where("children = 1 and marked = 0").drop("children", "marked")
        )
        spliced = stage(raked.rows.where((mark == 1) & F.col("parent").isNotNull()).join(single, "node"))
        moved = spliced.rows.select(
            F.col("child").alias("node"), F.col("parent").alias("onto"),
            *((F.col(v) + F.col(a)).alias(f"more_{a}") for v, a in zip(values, above, strict=True)),
        )
        live = stage(
            raked.rows.join(spliced.rows, "node", "left_anti").join(moved, "node", "left")
            .select("node", F.coalesce("onto", "parent").alias("parent"), *values, *((F.col(a) + F.coalesce(f"more_{a}", F.lit(0))).alias(a) for a in above))
        )
        rounds.append((leaves, spliced))
        passing += [raked, live]

    known: list[Staged] = []
    for leaves, spliced in reversed(rounds):
        if known and not spliced.rows.isEmpty():
            below = reduce(DataFrame.unionByName, (k.rows.select(F.col("node").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values)) for k in known))
            known.append(stage(spliced.rows.join(below, "child").select("node", *total("", "under_", "below_"))))
        known.append(leaves)
        passing.append(spliced)
    if not known:
        return tree.select("node", *values)
    sums = stage(reduce(DataFrame.unionByName, (k.rows.select("node", *values) for k in known)))
    for table in (*passing, *known):
        table.discard()
    return sums.rows


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> Trie:
    """The tree of all sequences of turns that conversations begin with.

    Turns are taken in the order of ``turn`` (null first, then by role and
    text) and compare by role and text, null being empty. ``conversations``
    may name further keys, of conversations without turns. Rows without a key
    are ignored, and repeated rows are turns of their own. Other columns are
    ignored, and without conversations there are no nodes.

    ``nodes`` has a row for each distinct sequence, from the empty one at the
    root: its ``node`` number, the smallest ``conv_id`` of its members (the
    conversations that begin with it), its ``depth`` in turns, the
    ``parent_conv_id`` of the node above (null at the root), the numbers
    ``n_convs`` of members, ``n_children``, and ``n_leaves`` of childless nodes
    in its subtree, and ``saved_tokens``: words that the subtree's nodes save
    by holding the text of their last turn once and not once for each member.
    ``ends`` has the ``node`` at which each ``conv_id`` ends.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    prefixes = stage(_prefixes(rows))
    convs = rows.select("conv")
    if conversations is not None:
        convs = convs.union(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long")))
    convs = stage(convs.distinct())
    hashes = ["h1", "h2"]
    inner = prefixes.rows.groupBy(*hashes).agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        *(F.min(F.col(f"h{i}").bitwiseXOR(F.col(f"own{i}"))).alias(f"p{i}") for i in (1, 2)),
    )
    nothing, unknown = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = convs.rows.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        nothing.alias("h1"), nothing.alias("h2"), "conv_id", nothing.alias("depth"), "n_convs", nothing.alias("words"), unknown.alias("p1"), unknown.alias("p2")
    )
    found = stage(inner.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    parents = found.rows.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stage(found.rows.join(parents, ["p1", "p2"], "left").drop("p1", "p2", *hashes))
    children = linked.rows.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stage(linked.rows.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", nothing)))
    sums = subtree_sums(
        counted.rows.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"],
    )
    whole = prefixes.rows.groupBy("conv").agg(*(F.bit_xor(f"own{i}").alias(f"h{i}") for i in (1, 2)))
    whole = convs.rows.join(whole, "conv", "left").select("conv", *(F.coalesce(h, nothing).alias(h) for h in hashes))
    ends = stage(whole.join(found.rows.select("node", *hashes), hashes).select(F.col("conv").alias("conv_id"), "node"))
    for table in (prefixes, convs, found, linked):
        table.discard()
    return Trie(counted.rows.drop("parent", "words").join(sums, "node"), ends.rows)


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, the SHA-256 of their keys.

    The keys are hashed in decimal, ascending and joined by commas. They are
    sorted over all tasks and joined to pieces there, so that only the hashing
    itself, which has to go from the first to the last, is one task's work.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = batch.column("node").to_numpy(), batch.column("conv_id").to_pylist()
            starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])) if len(nodes) else []
            texts = [",".join(map(str, keys[a:b])) for a, b in pairwise([*starts, len(keys)])]
            at = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("node").take(at), batch.column("conv_id").take(at), pa.array(texts, pa.string())], ["node", "first", "keys"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None
        for batch in batches:
            done = []
            for node, keys in zip(batch.column("node").to_pylist(), batch.column("keys").to_pylist(), strict=True):
                if node == at:
                    running.update(b",")
                else:
                    done.append((at, running))
                    at, running = node, hashlib.sha256()
                running.update(keys.encode())
            yield _digest_rows(done)
        yield _digest_rows([(at, running)])

    joined = (
        ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
        .mapInArrow(pieces, "node long, first long, keys string")
    )
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node long, ends_sha256 string")


def _digest_rows(done: list) -> pa.RecordBatch:
    done = [(node, made.hexdigest()) for node, made in done if made]
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
