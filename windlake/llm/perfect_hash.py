"""Minimal perfect hashing of 128-bit keys, vectorised.

Keys are thrown into a bit array twice their number in size. Those alone in
their place set its bit and are done; the others go on to a smaller array of
their own. A key's position is the number of set bits before its own, so n keys
take the positions 0 to n - 1 at about three bits a key.
"""

from __future__ import annotations

import numpy as np

from windlake.llm.words import mix


class PerfectHash:
    """Gives each key it was built from a position of its own.

    ``sizes`` and ``bits`` are the whole state and can be stored. Any other key
    gets some position or -1, so users compare a fingerprint as well.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.marks = np.unpackbits(bits).view(bool)
        self.ranks = np.cumsum(self.marks, dtype=np.int32) - 1

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64)
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + seed)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct rows of two unsigned 64-bit numbers."""
        sizes, bits = [], []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            places = cls._places(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone))
            keys = keys[~alone[places]]
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, np.uint8))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = self._places(keys[left], level, int(size)) + before
            hit = self.marks[places]
            found[left[hit]] = self.ranks[places[hit]]
            left, before = left[~hit], before + int(size)
        return found
