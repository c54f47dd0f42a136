"""Spelling variants: words of a corpus that differ in one character.

Words that differ in one place agree before or after the middle of the shorter
one, so they meet in a group of all words with that half. Each group's words
are sorted, for the second half reversed. Every word then runs down the list
with a band of its edit matrix, one row for each character of a listed word.
Rows are kept for the characters that a listed word shares with the one before,
and where a row leaves no chance of a single edit, the list goes on behind all
words that share that beginning.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlake.llm.arrow import texts_as_bytes
from windlake.sources.staging import stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words of one list that a task holds in memory, about.
LISTED_AT_ONCE = 20_000
#: Different words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 500_000


class SortedWords:
    """Sorted words that all begin with the same ``shared`` characters."""

    def __init__(self, words: list[str], shared: int):
        self.words, self.shared = sorted(words), shared
        n = len(words)
        self.common = [shared] * n
        for i in range(1, n):
            self.common[i] = len(commonprefix(self.words[i - 1 : i + 1]))
        # where each word's next one with fewer characters in common is
        self.behind, open_ends = [n] * n, []
        for i in range(n - 1, -1, -1):
            while open_ends and self.common[open_ends[-1]] >= self.common[i]:
                open_ends.pop()
            self.behind[i] = open_ends[-1] if open_ends else n
            open_ends.append(i)

    def one_edit_away(self, word: str) -> list[str]:
        """The listed words at edit distance one from ``word``.

        The word begins with the shared characters too, and no listed word is
        more than one character longer.
        """
        found, i, size, padded = [], 0, len(word), f"{word}\0\0\0"
        # row d: distances of d listed characters to the word's first d - 1, d and d + 1
        rows = [(1, 0, 1)] * (size + 2)
        while i < len(self.words):
            listed = self.words[i]
            start = self.common[i]
            less, same, more = rows[start]
            for d in range(start, len(listed)):
                char = listed[d]
                less = min(less + (padded[d - 1] != char), same + 1)
                same = min(same + (padded[d] != char), less + 1, more + 1)
                more = min(more + (padded[d + 1] != char), same + 1)
                rows[d + 1] = less, same, more
                if less > 1 and same > 1 and more > 1:
                    i += 1
                    while i < len(self.words) and self.common[i] > d:
                        i = self.behind[i]
                    break
            else:
                if {-1: less, 0: same, 1: more}.get(size - len(listed)) == 1:
                    found.append(listed)
                i += 1
        return found


def count_words(docs: DataFrame, letters: str = LETTERS, text: str = "text") -> DataFrame:
    """Occurrences ``n`` of each ``word`` of all texts, with A-Z in lower case."""
    find = re.compile(letters).findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def emptied() -> pa.RecordBatch:
            made = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return made

        for batch in batches:
            column = batch.column(text)
            for i in range(len(column)):
                counts.update(find((column[i].as_py() or b"").lower().decode(errors="replace")))
                if len(counts) > COUNTED_AT_ONCE:
                    yield emptied()
        yield emptied()

    return texts_as_bytes(docs, text=text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _near_words(words: DataFrame, min_chars: int) -> DataFrame:
    """Each ``word`` with each ``near`` one and its count ``near_n``."""
    size = F.length("word")

    def half(shorter: Column, last: bool) -> Column:
        first = F.floor(shorter / 2).cast("int")
        part = F.right("word", shorter - first) if last else F.left("word", first)
        return F.struct(shorter.alias("shorter"), F.lit(last).alias("last"), part.alias("half"))

    group = ["shorter", "last", "half"]
    halves = F.array(*(half(length, last) for length in (size, size - 1) for last in (False, True)))
    members = words.select("word", "n", F.explode(halves).alias("at")).select("word", "n", "at.*").where(F.col("shorter") >= min_chars)
    lists = members.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    lists = lists.select(*group, F.ceil(F.col("size") / LISTED_AT_ONCE).cast("int").alias("lists"))
    own = F.pmod(F.xxhash64("word"), "lists").cast("int")
    # words ask every list of their group, but those longer by one are only listed
    goes = F.when(size == F.col("shorter"), F.sequence(F.lit(0), F.col("lists") - 1)).otherwise(F.array(own))
    place = [*group, "list"]
    sent = members.join(lists, group).withColumn("own", own).withColumn("list", F.explode(goes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts, ahead = None, {}, None
        found: list[tuple[str, str, int]] = []

        def ask(word: str, n: int) -> None:
            shorter, last, *_ = at
            first = shorter // 2
            for other in ahead.one_edit_away(word[::-1] if last else word):
                other = other[::-1] if last else other
                seen = last and word[:first] == other[:first]
                if not seen and (len(other) > len(word) or word < other):
                    found.extend(((word, other, counts[other]), (other, word, n)))

        def ask_own() -> None:
            nonlocal ahead
            shorter, last, half, _ = at
            ahead = SortedWords([w[::-1] for w in counts] if last else list(counts), len(half))
            for word, n in counts.items():
                if len(word) == shorter:
                    ask(word, n)

        def emptied() -> pa.RecordBatch:
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in (*place, "own", "word", "n")), strict=True)
            for *key, own, word, n in keys:
                if key != at:
                    if at and ahead is None:
                        ask_own()
                    at, counts, ahead = key, {}, None
                if own == key[-1]:
                    counts[word] = n
                    continue
                if ahead is None:
                    ask_own()
                ask(word, n)
            yield emptied()
        if at and ahead is None:
            ask_own()
        yield emptied()

    return (
        sent.repartition(*place).sortWithinPartitions(*place, F.col("own") != F.col("list"))
        .mapInArrow(run, "word string, near string, near_n long")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms that begins at each ``word``.

    Each round follows all chains twice as far as the one before. Counts at
    least double from form to form, so chains are short.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.rows.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(reached.rows.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        reached.discard()
        reached = moved
        if moved.rows.where("moved").isEmpty():
            return moved.rows.select("word", "root")


def spelling_variants(
    docs: DataFrame, letters: str = LETTERS, min_chars: int = 5, min_count: int = 3, times: int = 2, text: str = "text"
) -> DataFrame:
    """The likely correct form of each word that looks like a misspelling.

    Words are the matches of ``letters`` in whole texts, with A-Z in lower
    case, that have ``min_chars`` or more characters and occur ``min_count`` or
    more times. Two are near if one inserted, deleted or replaced character
    turns one into the other. Returns for each ``word`` its count ``n``, the
    number ``n_near`` of near words, ``form``, the most frequent near word if
    that occurs at least ``times`` (2 or more) as often (ties: the first in
    code-point order), its count ``form_n``, and ``root``, the word that one
    arrives at by following forms. Null and empty texts have no words, repeated
    rows count each time, and very long texts are read whole. Other columns are
    ignored; a table without words gives no rows.
    """
    words = stage(count_words(docs, letters, text).where((F.length("word") >= min_chars) & (F.col("n") >= min_count)))
    near = _near_words(words.rows, min_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    often = -F.col("best.less") >= times * F.col("n")
    judged = stage(words.rows.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n"),
    ))
    words.discard()
    roots = _roots(judged.rows.where("form is not null"))
    return judged.rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
