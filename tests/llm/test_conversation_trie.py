"""The conversation tree against one built in memory, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from windlake.llm.conversation_trie import conversation_trie, digest_of_ends, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def tree_of(turns, others=()):
    """The same tree, from (conversation, turn, role, text) in plain Python."""
    rows = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(r[2:] for r in sorted(v)) for c, v in rows.items()} | {c: () for c in others if c not in rows}
    members, children = defaultdict(list), defaultdict(set)
    for c, seq in whole.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
            if d:
                children[seq[: d - 1]].add(seq[:d])
    leaves, saved, out = {}, {}, set()
    for seq in sorted(members, key=len, reverse=True):
        below = children[seq]
        words = len(seq[-1][1].split()) if seq else 0
        leaves[seq] = sum(leaves[b] for b in below) or 1
        saved[seq] = (len(members[seq]) - 1) * words + sum(saved[b] for b in below)
        parent = min(members[seq[:-1]]) if seq else None
        ends = sorted(c for c in members[seq] if whole[c] == seq)
        out.add((min(members[seq]), len(seq), parent, len(members[seq]), len(below), leaves[seq], saved[seq], tuple(ends)))
    return out


def found(trie):
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r.node].append(r.conv_id)
    return [
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, tuple(sorted(ends[r.node])))
        for r in trie.nodes.collect()
    ]


def test_tree_with_odd_rows_long_and_turnless_conversations(spark):
    draw = random.Random(4)
    # made-up chat turns
    turns = [(c, t * 700, "user" if t % 2 else None, draw.choice(["hello there", "yes  please", "", None])) for c in range(40) for t in range(draw.randint(1, 5))]
    turns += [(50, t * 20, "user", f"step {t}") for t in range(120)] + [(51, t, "user", f"step {t}") for t in range(90)]
    turns += [(52, None, None, "first"), (52, -3, "user", "second"), (52, -3, "user", "second"), (None, 1, "user", "no key")]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(3)
    others = spark.createDataFrame([(60,), (61,), (3,), (None,)], "conv_id long")
    trie = conversation_trie(table, others)
    got = found(trie)
    assert len(got) == len(set(got)) and set(got) == tree_of(turns, (60, 61))
    digests = {r.node: r.ends_sha256 for r in digest_of_ends(trie.ends).collect()}
    nodes = defaultdict(list)
    for r in trie.ends.collect():
        nodes[r.node].append(r.conv_id)
    assert digests == {n: hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for n, c in nodes.items()}


def test_no_conversations_no_nodes(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0 and digest_of_ends(trie.ends).count() == 0


def test_subtree_sums_of_random_trees_and_forests(spark):
    draw = random.Random(5)
    # chains hang on a few bushy nodes; two trees
    parent = {0: None, 1: None} | {i: i - 1 if draw.random() < 0.8 else draw.randrange(i) for i in range(2, 300)}
    own = {i: draw.randint(-5, 9) for i in parent}
    expected = dict(own)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            expected[parent[i]] += expected[i]
    tree = spark.createDataFrame([(i, p, own[i]) for i, p in parent.items()], "node long, parent long, worth long")
    assert {r.node: r.worth for r in subtree_sums(tree, ["worth"]).collect()} == expected
