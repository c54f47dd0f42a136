"""Finding passages of benchmark items in training documents.

Documents are aligned with items by local alignment, which tolerates changed,
missing and added words. A copy that scores enough has a certain number of an
item's words, so whichever words of the item are left out of the search, some
of the copy's are among the others. The search leaves out the most frequent
ones and aligns wherever a document holds enough of the others close together;
no copy escapes it. The items are broadcast in blocks of bounded size, and each
block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windlake.llm.arrow import texts_as_bytes
from windlake.llm.words import grouped, mix, words_by_text
from windlake.sources.staging import stage

#: A copy scores at least as much as so many words in a row; less is chance.
LEAST_WORDS = 3
#: Bytes of benchmark text that are broadcast at once.
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
_WORDS_AT_ONCE = 1 << 17


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each item with its window, as a share of the
    item's greatest possible score, and the window's word where it ends."""
    tall, wide = max(map(len, items)), max(map(len, windows))
    a = np.zeros((len(items), tall), np.uint64)
    b = np.ones((len(items), wide), np.uint64)  # hashes of words are neither
    for i, (x, y) in enumerate(zip(items, windows, strict=True)):
        a[i, : len(x)], b[i, : len(y)] = x, y
    ramp = np.arange(wide + 1, dtype=np.int32) * -GAP
    above = np.zeros((len(items), wide + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for i in range(tall):
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(b == a[:, i : i + 1], MATCH, MISMATCH))
        above = np.maximum.accumulate(row + ramp, axis=1) - ramp  # gaps along the row
        top = above.argmax(1)
        score = above[np.arange(len(items)), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best / (MATCH * np.array([len(x) for x in items])), end


class ItemIndex:
    """The words of a block of benchmark items, sorted for lookup.

    ``least`` holds the share of the greatest score that a copy of each item
    reaches, and ``reach`` the most words that such a copy takes up.
    """

    def __init__(self, items: list[tuple[int, bytes]], least: float):
        words, bounds = words_by_text([t for _, t in items])
        long = np.flatnonzero(np.diff(bounds) >= LEAST_WORDS)
        self.ids = [items[i][0] for i in long]
        self.words = [words[bounds[i] : bounds[i + 1]] for i in long]
        self.lengths = np.diff(bounds)[long]
        self.least = np.maximum(least, LEAST_WORDS / self.lengths)
        # an unmatched word costs half of what a matched one brings
        self.matched = np.ceil(self.least * self.lengths - 1e-9).astype(np.int64)
        self.reach = 3 * self.lengths - 2 * self.matched
        self.asked = np.maximum(LEAST_WORDS, self.matched // 3)
        self.item = np.repeat(np.arange(len(long)), self.lengths)
        self.seeds = np.concatenate([*self.words, np.zeros(0, np.uint64)])
        self._sort()

    def _sort(self) -> None:
        order = np.lexsort((self.item, self.seeds))
        self.seeds, self.item = self.seeds[order], self.item[order]

    def keep_rare(self, counts: dict[int, int]) -> None:
        """Keep each item's rarest words, as many as it takes for every copy to
        have ``asked`` of them."""
        count = np.array([counts.get(int(s), 0) for s in self.seeds.view(np.int64)], np.int64)
        order = np.lexsort((self.seeds, count, self.item))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        kept = order[rank < np.repeat(self.lengths - self.matched + self.asked, self.lengths)]
        self.seeds, self.item = self.seeds[kept], self.item[kept]
        self._sort()
        # a word that an item repeats is looked up once
        new = np.ones(len(self.seeds), bool)
        new[1:] = (self.seeds[1:] != self.seeds[:-1]) | (self.item[1:] != self.item[:-1])
        self.seeds, self.item = self.seeds[new], self.item[new]

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` that hold a word of an item, and the item."""
        start = np.searchsorted(self.seeds, words, "left")
        held = np.flatnonzero(start < len(self.seeds))
        held = held[self.seeds[start[held]] == words[held]]
        count = np.searchsorted(self.seeds, words[held], "right") - start[held]
        ends = np.cumsum(count)
        seeds = np.arange(count.sum()) + np.repeat(start[held] - ends + count, count)
        return np.repeat(held, count), self.item[seeds]

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where copies can be: text, item, first word and end word."""
        spot, item = self.hits(words)
        order = np.argsort(item, kind="stable")
        spot, item = spot[order], item[order]
        text = np.searchsorted(bounds, spot, "right") - 1
        last = np.arange(len(spot)) + self.asked[item] - 1
        close = np.flatnonzero(last < len(spot))
        last = last[close]
        close = close[(item[close] == item[last]) & (text[close] == text[last]) & (spot[last] - spot[close] < self.reach[item[close]])]
        text, item, spot = text[close], item[close], spot[close]
        # starts within half a copy of each other share a window
        step = (self.reach[item] + 1) // 2
        text, item, cell = np.unique(np.stack([text, item, (spot - bounds[text]) // step]), axis=1)
        step, reach = (self.reach[item] + 1) // 2, self.reach[item]
        begin = bounds[text] + cell * step
        return text, item, np.maximum(bounds[text], begin - reach), np.minimum(bounds[text + 1], begin + step + reach)

    def enough(self, item: np.ndarray, words: np.ndarray, begin: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Windows that hold as many of their item's words as a copy does."""
        size, own = until - begin, self.lengths[item]
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        place = mix(np.arange(len(item), dtype=np.uint64))
        wanted = np.concatenate([self.words[k] for k in item]) ^ np.repeat(place, own)
        held = np.isin(wanted, words[at] ^ np.repeat(place, size))
        return np.flatnonzero(np.add.reduceat(held, np.cumsum(own) - own, dtype=np.int64) >= self.matched[item])


def _word_counts(docs: DataFrame, index) -> DataFrame:
    """How often each word of the items occurs in the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.unique(index.value.seeds)
        total = np.zeros(len(seeds), np.int64)
        for batch in batches:
            column = batch.column("text")
            for _, texts in grouped(column[i].as_py() for i in range(len(column))):
                words = words_by_text(texts)[0]
                if len(seeds):
                    place = np.minimum(np.searchsorted(seeds, words), len(seeds) - 1)
                    total += np.bincount(place[seeds[place] == words], minlength=len(seeds))
        held = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(seeds[held].view(np.int64)), pa.array(total[held])], ["seed", "n"])

    return docs.select("text").mapInArrow(run, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))


def _aligned(docs: DataFrame, index) -> DataFrame:
    """Best alignment of each document and item that scores enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index.value
        for batch in batches:
            column = batch.column("text")
            for first, texts in grouped(column[i].as_py() for i in range(len(column))):
                words, bounds = words_by_text(texts)
                text, item, begin, until = block.windows(words, bounds)
                if not len(text):
                    continue
                rows = []
                step = max(1, _WORDS_AT_ONCE // int((until - begin).max()))
                for i in range(0, len(text), step):
                    likely = i + block.enough(item[i : i + step], words, begin[i : i + step], until[i : i + step])
                    if not len(likely):
                        continue
                    t, k, b, u = (x[likely] for x in (text, item, begin, until))
                    score, end = align([block.words[x] for x in k], [words[x:y] for x, y in zip(b, u, strict=True)])
                    good = np.flatnonzero(score >= block.least[k])
                    rows += zip(t[good], k[good], score[good], (b + end - bounds[t])[good], strict=True)
                top: dict[tuple[int, int], tuple[float, int]] = {}
                for t, k, score, end in rows:
                    top[t, k] = max(top.get((t, k), (0.0, 0)), (float(score), -int(end)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array([first + int(t) for t, _ in top], pa.int64())),
                        pa.array([block.ids[k] for _, k in top], pa.int64()),
                        pa.array([s for s, _ in top.values()], pa.float64()), pa.array([-e for _, e in top.values()], pa.int64()),
                    ],
                    ["id", "item_id", "score", "end_word"],
                )

    return docs.mapInArrow(run, "id long, item_id long, score double, end_word long")


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, least: float = 0.5, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Documents that hold a whole or edited copy of a benchmark item.

    Returns ``key`` and ``item_key`` (whole numbers), the ``score`` of the best
    alignment as a share of a verbatim copy's (``least`` or more) and
    ``end_word``, the document's word where it ends. Whatever is worth fewer than
    three words in a row can't be told from chance, so shorter items are skipped.
    There is one row for each document key and item key, however often either
    is repeated; documents without a key share a null. Null and empty texts hold
    no copy, and very long ones are searched whole.
    """
    spark = docs.sparkSession
    rows = texts_as_bytes(docs, F.col(key).cast("long").alias("id"), text=text).withColumnRenamed(text, "text")
    wanted = texts_as_bytes(items, F.col(item_key).cast("long").alias("id"), text=text).withColumnRenamed(text, "text").where("text is not null")
    before = F.sum(F.octet_length("text")).over(Window.partitionBy("deal").orderBy("id", "text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    deals = 1 + size // BLOCK_BYTES
    blocks = stage(
        wanted.withColumn("deal", F.pmod(F.xxhash64("id", "text"), F.lit(deals)))
        .withColumn("part", F.floor(before / BLOCK_BYTES))
    )
    found = None
    for deal, part in sorted(tuple(r) for r in blocks.rows.select("deal", "part").distinct().collect()):
        own = blocks.rows.where((F.col("deal") == deal) & (F.col("part") == part)).select("id", "text").collect()
        index = ItemIndex([(r["id"], bytes(r["text"])) for r in own], least)
        counts = _word_counts(rows, spark.sparkContext.broadcast(index)).collect()  # one for each word of the block at most
        index.keep_rare({r["seed"]: r["n"] for r in counts})
        leaks = _aligned(rows, spark.sparkContext.broadcast(index))
        found = leaks if found is None else found.union(leaks)
    if found is None:
        found = spark.createDataFrame([], "id long, item_id long, score double, end_word long")
    best = found.groupBy("id", "item_id").agg(F.max(F.struct("score", (-F.col("end_word")).alias("before"))).alias("best"))
    return best.select(F.col("id").alias(key), F.col("item_id").alias(item_key), "best.score", (-F.col("best.before")).alias("end_word"))
