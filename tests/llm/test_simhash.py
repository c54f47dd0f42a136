"""Fingerprints and their links against comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from windlake.llm import simhash
from windlake.llm.simhash import collisions, similar_fingerprints


def groups(prints: list[int]) -> list[int]:
    """For each position the first one it can reach over links."""
    group = list(range(len(prints)))
    for i, k in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[k]).bit_count() <= 3 and group[i] != group[k]:
            low, high = sorted((group[i], group[k]))
            group = [low if g == high else g for g in group]
    return group


def fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(("bits", "parts"), [(1, 1), (8, 1), (5, 3)])
def test_collisions_connect_all_fingerprints_at_three_bits(bits, parts):
    draw = random.Random(7)
    made = {draw.getrandbits(64) for _ in range(60)}
    for start in list(made)[:30]:
        for _ in range(6):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
            made.add(start)
    prints = np.array(sorted(made), np.uint64)
    odd = np.bitwise_count(prints) % 2
    links = []
    for cell in range(1 << bits):
        own = np.flatnonzero(np.bitwise_count((prints >> np.uint64(64 - bits)) ^ np.uint64(cell)) <= 1 + odd)
        for part in range(parts):
            a, b = collisions(prints[own], cell, bits, part, parts)
            links += zip(own[a].tolist(), own[b].tolist(), strict=True)
    group = list(range(len(prints)))
    for i, k in links:
        low, high = sorted((group[i], group[k]))
        group = [low if g == high else g for g in group]
    assert group == groups([int(p) for p in prints])


def test_documents_match_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 20_000)
    draw = random.Random(8)
    texts = {}
    for i in range(0, 120, 4):
        words = [f"W{draw.randint(0, 400)}" for _ in range(300)]
        for k in range(4):
            texts[i + k] = " \t".join(words)
            words[draw.randrange(300)] = "other"
    texts |= {200: None, 201: "", 202: " \n", 203: "two words", 204: "Two\nWORDS ", 205: "one " * 50_000, 206: "日本語 ÀÉ x"}
    prints = {i: fingerprint(t or "") for i, t in texts.items()}
    ids = sorted(prints)
    component = {i: ids[g] for i, g in zip(ids, groups([prints[i] for i in ids]), strict=True)}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(0, texts[0], "x", 0), (None, texts[0], "x", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, id int").repartition(3)
    expected = [(i, f"{p:016x}", component[i]) for i, p in prints.items()]
    expected += [expected[0], (None, expected[0][1], None)]
    assert sorted(map(tuple, similar_fingerprints(table).collect()), key=str) == sorted(expected, key=str)
    assert len(set(component.values())) < len(component) - 20
    assert similar_fingerprints(table.limit(0)).count() == 0
