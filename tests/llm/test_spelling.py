"""Spelling variants against comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from windlake.llm import spelling
from windlake.llm.spelling import SortedWords, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_a_sorted_list_finds_all_words_one_edit_away():
    draw = random.Random(3)
    for _ in range(200):
        shared, size = draw.randint(0, 2), draw.randint(3, 6)
        words = {"xy"[:shared] + "".join(draw.choice("abc") for _ in range(draw.choice([size, size + 1]) - shared)) for _ in range(40)}
        held = SortedWords(list(words), shared)
        for word in (w for w in words if len(w) == size):
            assert sorted(held.one_edit_away(word)) == sorted(w for w in words if one_edit(w, word))


@pytest.mark.parametrize("listed", [20_000, 7])
def test_variants_match_comparison_of_all_pairs(spark, monkeypatch, listed):
    monkeypatch.setattr(spelling, "LISTED_AT_ONCE", listed)
    draw = random.Random(6)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randint(4, 7))) for _ in range(120)]
    texts = [" ".join(draw.choices(stems, weights=range(1, 121), k=60)) + ", ABBAB; Ünder-ÿÿÿÿÿ" for _ in range(60)]
    texts += [None, "", " \n1234 ", "abbaba " * 20_000, texts[0], "planed " * 3 + "planet " * 7 + "planets " * 15]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = {tuple(r) for r in spelling_variants(table).collect()}
    assert ("planed", "planet", "planets", 3, 1, 7) in found
    assert found == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_no_words_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
