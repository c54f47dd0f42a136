"""Exact token counts of whole texts without producing token ids.

The vocabulary of a byte-pair model with word-start marks is read from a
SentencePiece file. Texts are cut before each run of spaces, because no piece
of such a vocabulary continues across one. For each distinct cut, the pair of
neighbouring symbols with the lowest rank is merged again and again, using a
heap of candidate pairs over a linked list of symbols; the count is the number
of initial symbols minus the merges.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from windlake.llm.arrow import add_columns

MARK = "▁"
#: Most distinct cuts a worker remembers before it starts afresh, and their longest.
REMEMBERED = 1_000_000
LONGEST = 100
_CUT = re.compile(" +[^ ]*|[^ ]+")


class PairMerger:
    """Counts the tokens of a text under one byte-pair vocabulary."""

    def __init__(self, model: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        size = self.model.get_piece_size()
        plain = (
            i for i in range(size)
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        )
        self.rank = {self.model.id_to_piece(i): -self.model.get_score(i) for i in plain}
        if any(MARK in piece.lstrip(MARK) for piece in self.rank):
            raise ValueError("a piece continues across a space, so texts can't be cut at spaces")
        self.bytes_known = any(self.model.is_byte(i) for i in range(size))
        self.seen: dict[str, int] = {}

    def merged_length(self, symbols: str) -> int:
        """Tokens that one cut ends up as."""
        rank, n = self.rank, len(symbols)
        part = list(symbols)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [
            (rank[pair], i, pair)
            for i in range(n - 1)
            if (pair := symbols[i : i + 2]) in rank
        ]
        heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if not part[i] or j >= n or len(part[i]) + len(part[j]) != len(pair) or part[i] + part[j] != pair:
                continue  # one of the two has been merged since
            part[i], part[j] = pair, ""
            k = after[i] = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (right := pair + part[k]) in rank:
                    heappush(heap, (rank[right], i, right))
            if (h := before[i]) >= 0 and (left := part[h] + pair) in rank:
                heappush(heap, (rank[left], h, left))
        count = n - merges
        if self.bytes_known:  # a symbol outside the vocabulary counts once for each byte
            count += sum(len(p.encode()) - 1 for p in part if len(p) == 1 and p not in rank)
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = text.replace(MARK, " ")  # the model can't tell them apart
        if "  " in text or text[0] == " " or text[-1] == " ":
            cuts = _CUT.findall(" " + text)
        else:
            cuts = text.split(" ")
        seen = self.seen
        counts = list(map(seen.get, cuts))
        if None in counts:
            if len(seen) > REMEMBERED:
                seen.clear()
            for i, known in enumerate(counts):
                if known is None:
                    cut = cuts[i]
                    if (known := seen.get(cut)) is None:
                        marked = cut if cut[:1] == " " else " " + cut
                        known = self.merged_length(marked.replace(" ", MARK))
                        if len(cut) <= LONGEST:
                            seen[cut] = known
                    counts[i] = known
        return sum(counts)


@lru_cache(maxsize=2)
def merger(model: str) -> PairMerger:
    return PairMerger(model)


def count_tokens(docs: DataFrame, model: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each whole text.

    ``model`` is a SentencePiece byte-pair file that every worker can open; by
    default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names. No
    begin, end or other special tokens are counted. A null or empty text has 0
    tokens, and very long texts are counted whole. All input columns are kept; an ``n_tokens`` among them is replaced.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counter = merger(path)
        column = batch.column(text)
        return {"n_tokens": pa.array([counter.count(column[i].as_py() or "") for i in range(len(column))], pa.int64())}

    return add_columns(docs, {"n_tokens": T.LongType()}, compute)
