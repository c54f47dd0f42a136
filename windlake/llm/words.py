"""Word and shingle hashing of whole texts, vectorised over raw UTF-8 bytes.

Words are maximal runs of the bytes a :class:`WordChars` table admits, compared
after folding ``A-Z`` to lower case. Only ASCII bytes ever separate words, so
multi-byte characters stay whole. Every hash has 64 bits and is the same on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
_SPACES = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit numbers over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordChars:
    """Which bytes belong to words, and the number each stands for in a hash."""

    def __init__(self, separators: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        folded[65:91] += np.uint64(32)
        self.value = mix((folded + np.uint64(1)) * np.uint64(_PRIME))


#: Words are runs of anything but white space.
SPACED = WordChars(_SPACES)

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE + 4096)
        inverse = pow(_PRIME, -1, 1 << 64)
        grown = []
        for base in (_PRIME, inverse):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        if size > 4 * SLICE:  # one giant word: don't keep its tables
            return grown[0], grown[1]
        _powers = (grown[0], grown[1])
    return _powers


def hash_words(text: bytes, chars: WordChars = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of ``text``.

    Works through the text in slices cut between words, so the memory beyond
    the result does not grow with the text.
    """
    data = np.frombuffer(text, np.uint8)
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data) and chars.inside[data[end]]:
            gap = np.flatnonzero(~chars.inside[data[end : end + 4096]])
            end = end + int(gap[0]) if len(gap) else min(end + 4096, len(data))
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = chars.inside[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[0::2], edges[1::2]
        power, inverse = _powers_to(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(chars.value[piece] * power[: len(piece)], out=sums[1:])
        parts.append((mix((sums[ends] - sums[starts]) * inverse[starts]), starts + at, ends + at))
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; none if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(_PRIME) + words[i : i + n]
    return mix(total)


def shingle_set(text: bytes, width: int = 5, chars: WordChars = SPACED) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = hash_words(text, chars)[0]
    return np.unique(hash_runs(words, min(width, len(words)))) if len(words) else words


def grouped(texts: Iterable[bytes | None], most: int = SLICE) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of about ``most`` bytes, each with the
    position of its first text; nulls become empty texts."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield first, held


def words_by_text(texts: list[bytes], chars: WordChars = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts at once, and where each text's words begin
    (one more entry than texts)."""
    words, starts, _ = hash_words(b"\n".join(texts), chars)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.concatenate(([0], np.searchsorted(starts, ends)))


def runs_by_text(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word runs that stay inside one text, and the
    position of each run's first word."""
    runs = hash_runs(words, width)
    if not len(runs):
        return runs, np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(owner[: len(runs)] == owner[width - 1 :])
    return runs[at], at
