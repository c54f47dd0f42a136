"""Rule-based quality filtering in a cascade that stops at the first rejection.

Everything is an expression over the text, so the filter stays inside Spark's
own operators. The rules' order changes what a row costs and never its verdict:
rules that reject many rows for little work go first, as measured on a sample.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
#: Rows that rules are timed on.
SAMPLE_ROWS = 1000


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def words(text: Column) -> Column:
    """Words between white space; none in a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _GAP))


def word_chars(text: Column) -> Column:
    """Characters that are not white space."""
    return F.length(_without(F.coalesce(text, F.lit("")), _SPACES)).cast("long")


def symbols(text: Column) -> Column:
    """Characters that markup and noise consist of."""
    whole = F.coalesce(text, F.lit(""))
    return (F.length(whole) - F.length(_without(whole, _SYMBOLS))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(own: Column) -> Column:
    """Words covered by five-word windows that occur more than once."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _with(placed, lambda p: F.filter(
            p, lambda x, j: F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))
        ))
        return _with(F.array_sort(F.transform(again, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda total, n: total + n,
        ))

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - WINDOW_WORDS + 1, F.lit(0)))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, WINDOW_WORDS))))

    hashed = _with(own, windows)
    return _with(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("long")


#: What rules can ask for, from a text and its words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, own: F.size(own).cast("long"),
    "word_chars": lambda text, own: word_chars(text),
    "n_symbols": lambda text, own: symbols(text),
    "n_dup_lines": lambda text, own: repeated_lines(text),
    "n_repeat_words": lambda text, own: repeated_words(own),
}


class Rule(NamedTuple):
    """Rejects a text, given its measures by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


RULES = (
    Rule("few words", lambda m: m["n_words"] < 10),
    Rule("repeated words", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("word length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"])),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("repeated lines", lambda m: 2 * m["n_dup_lines"] > m["n_words"]),
)


class _Lazy(dict):
    """Measures of a text, made when a rule asks for them."""

    def __init__(self, text: Column, own: Column):
        self.text, self.own = text, own

    def __missing__(self, name: str) -> Column:
        return MEASURES[name](self.text, self.own)


def passes(rules: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """Whether no rule rejects a row; later rules don't run after a rejection."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(measures), F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def text_passes(rules: Sequence[Rule], text: Column) -> Column:
    """Whether a text passes all rules, which share its words."""
    return _with(words(text), lambda own: passes(rules, _Lazy(text, own)))


def by_rejections_per_cost(docs: DataFrame, rules: Sequence[Rule], text: str, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules, the most rejections for a second's work first, as timed on
    about ``sample_rows`` rows drawn from the whole table."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text).alias("sampled")).sample(share, seed=1).repartition(1).persist()
    sample.count()
    gain = {}
    for rule in rules:
        count = sample.select(F.count_if(~text_passes([rule], F.col("sampled"))))
        count.first()  # the first run compiles
        began = time.perf_counter()
        rejected = count.first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows whose text passes all rules, unchanged.

    A null text counts as empty, and so fails if a number of words is asked
    for. Very long texts are judged whole, repeated rows alike.
    """
    return docs.where(text_passes(by_rejections_per_cost(docs, rules, text), F.col(text)))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add every measure and ``kept``, the verdict of the rules.

    These replace columns of the same name. Null texts count as empty, and
    very long texts are measured whole.
    """
    ordered = by_rejections_per_cost(docs, rules, text)
    split = docs.drop("__words", *(c for c in MEASURES if c != text)).withColumn("__words", words(F.col(text)))
    measured = split.withColumns({
        name: measure(F.col(text), F.col("__words")) for name, measure in MEASURES.items()
    }).drop("__words")
    return measured.withColumn("kept", passes(ordered, {name: F.col(name) for name in MEASURES}))
