"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized once. Only documents longer than a sequence are cut,
and only their first piece is shorter than one. Pieces are dealt into blocks,
and a grouping genetic algorithm packs each block: a child takes whole
well-filled sequences from one parent, drops the other parent's sequences that
hold any of the same pieces, and best-fits the pieces left over. Several
islands work on each block and pass their best packing on to the next island
before they go on.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from windlake.sources.staging import stage

SEQUENCE_TOKENS = 2048
END_ID = b"\0\0\0\0"
PIECES_PER_BLOCK = 4000
ISLANDS, EPOCHS, POPULATION, CHILDREN = 2, 2, 4, 12
#: How a byte-level tokenizer splits a text before it merges: short endings of
#: English words, letters, digits and other signs with a space before them,
#: white space that ends a text or leaves one space to the next word.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


#: What a tokenizer file says if it splits texts like that.
SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is visible, else the next one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class IdEncoder:
    """Token ids of whole texts, as little-endian 32-bit numbers.

    Reads a byte-level vocabulary file of the ``tokenizers`` library and gives
    the ids of that library, special tokens inside texts included. The merging
    is done by ``tiktoken``, which takes under half the time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        if parts["normalizer"] or {**(parts["pre_tokenizer"] or {}), "trim_offsets": True} != SPLITTER:
            raise ValueError(f"{path} splits texts in another way than this encoder")
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab(False).items() if token not in special}
        self.merger = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        try:
            found = self.merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # about a million white-space characters in a row overflow the splitter
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return found.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> IdEncoder:
    return IdEncoder(path)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be short."""
    first = length % most or most
    return [(0, first), *((s, most) for s in range(first, length, most))] if length else []


def _pieces(docs: DataFrame, path: str, most: int) -> DataFrame:
    """One row for each piece of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, rows = batch.column("text"), []
            for i in range(len(column)):
                ids = encoder(path).ids(column[i].as_py() or "") + END_ID
                rows += ((i, k, s, n, zlib.crc32(ids[4 * s : 4 * (s + n)])) for k, (s, n) in enumerate(cut(len(ids) // 4, most)))
            i, piece, start, length, crc = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True)) if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column("id").take(i), piece.cast(pa.int32()), start, length, crc], ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


Packing = list[list[int]]


def best_fit(sizes: Sequence[int], loose: Sequence[int], packing: Packing, most: int) -> Packing:
    """Put each loose piece, in order, where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(most + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for b, held in enumerate(packing):
        room = most - sum(sizes[i] for i in held)
        by_room[room].append(b)
        rooms |= 1 << room
    for i in loose:
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            packing[b].append(i)
        else:
            room, b = most, len(packing)
            packing.append([i])
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return packing


def fitness(sizes: Sequence[int], packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better, then more uneven ones: they are easier to free."""
    return len(packing), -sum(sum(sizes[i] for i in held) ** 2 for held in packing)


def crossover(sizes: Sequence[int], one: Packing, other: Packing, most: int, draw: random.Random) -> Packing:
    """A child of two packings: see the module's description."""
    full = [held for held in other if sum(sizes[i] for i in held) >= 0.99 * most]
    taken = draw.sample(full, len(full) // 2)
    used = {i for held in taken for i in held}
    child, loose = [list(held) for held in taken], []
    for held in one:
        if used.isdisjoint(held):
            child.append(list(held))
        else:
            loose += (i for i in held if i not in used)
    # free the emptiest sequence too, else a child of good parents has nothing to mend
    if len(child) > len(taken):
        loose += child.pop(min(range(len(taken), len(child)), key=lambda b: sum(sizes[i] for i in child[b])))
    return best_fit(sizes, sorted(loose, key=lambda i: -sizes[i]), child, most)


def evolve(sizes: Sequence[int], parents: list[Packing], most: int, seed: int) -> Packing:
    """The best packing after some generations; stops when none can be better."""
    draw = random.Random(seed)
    ideal = -(-sum(sizes) // most)
    down = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    people = parents or [best_fit(sizes, down, [], most)]
    while len(people) < POPULATION and min(map(len, people)) > ideal:
        people.append(best_fit(sizes, sorted(down, key=lambda i: -sizes[i] * draw.uniform(0.8, 1)), [], most))
    ranked = sorted(((fitness(sizes, p), p) for p in people), key=lambda x: x[0])
    for _ in range(CHILDREN):
        if len(ranked[0][1]) <= ideal:
            break
        (_, one), (_, other) = draw.sample(ranked, 2)
        child = crossover(sizes, one, other, most, draw)
        ranked = sorted([*ranked, (fitness(sizes, child), child)], key=lambda x: x[0])[:POPULATION]
    return ranked[0][1]


def pack_sequences(
    docs: DataFrame, tokenizer: str | None = None, most: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into few sequences of at most ``most`` tokens.

    A document's tokens are those of the ``tokenizer`` file, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names, and an end
    token of id 0. Returns a row for each piece: the document's ``key``,
    ``piece``, ``start`` and ``length`` in the document, ``ids_crc32`` of its
    ids, ``sequence_id``, and its ``offset`` in that sequence. A null or empty
    text is an end token only, and very long ones are cut. Rows with equal or null keys are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    pieces = stage(_pieces(rows, path, most).withColumn("row", F.monotonically_increasing_id()))
    blocks = 1 + pieces.rows.count() // PIECES_PER_BLOCK
    dealt = pieces.rows.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))

    def packings(table: pa.Table) -> tuple[pa.Table, list[int], list[Packing]]:
        """A block's pieces in order, their sizes, and the packings given for them."""
        table = table.sort_by([("origin", "ascending"), ("row", "ascending")])
        origin = table["origin"].to_numpy()
        given = []
        for o in np.unique(origin):
            bins: dict[int, list[int]] = {}
            for i, b in enumerate(table["bin"].filter(pa.array(origin == o)).to_pylist()):
                bins.setdefault(b, []).append(i)
            given.append(list(bins.values()))
        first = table.slice(0, int((origin == origin[0]).sum()))
        return first, first["length"].to_pylist(), given

    def epoch(table: pa.Table) -> pa.Table:
        first, sizes, given = packings(table)
        island = first["island"][0].as_py()
        best = evolve(sizes, given if first["bin"][0].is_valid else [], most, seed=island)
        place = np.empty(len(sizes), np.int64)
        for b, held in enumerate(best):
            place[held] = b
        return first.drop_columns(["bin", "origin"]).append_column("bin", pa.array(place)).append_column("origin", pa.array([island] * len(sizes), pa.int32()))

    def finish(table: pa.Table) -> pa.Table:
        first, sizes, given = packings(table)
        best = min(given, key=lambda p: fitness(sizes, p))
        block = first["block"][0].as_py()
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        for b, held in enumerate(best):
            sequence[held] = (block << 32) + b
            offset[held] = np.cumsum([0, *(sizes[i] for i in held[:-1])])
        return pa.table({"row": first["row"], "sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    shape = "row long, length long, block long, island int, bin long, origin int"
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    packed = dealt.withColumn("island", islands).withColumns({"bin": F.lit(None).cast("long"), "origin": F.lit(0)})
    for turn in range(EPOCHS):
        if turn:  # each island's best also goes to the next island
            packed = packed.withColumn("island", F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))))
        packed = packed.groupBy("block", "island").applyInArrow(epoch, shape)
    placed = packed.groupBy("block").applyInArrow(finish, "row long, sequence_id long, offset long")
    return pieces.rows.join(placed, "row").select(
        F.col("id").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
