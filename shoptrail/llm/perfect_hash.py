"""Minimal perfect hash function for 128-bit keys, using about 3.3 bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Each level is a bit array. A key that hashes to a position without collision sets that bit;
colliding keys move to the next level. A key's slot is its bit's rank: the number of set bits
before it.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from shoptrail.llm.arrays import mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys, each a row of two uint64 values, to slots 0 to n - 1."""

    def __init__(self, words: np.ndarray, level_starts: np.ndarray):
        self.words = words
        self.level_starts = level_starts
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_positions(keys, len(levels), num_bits)
            collision_free = np.bincount(positions, minlength=num_bits) == 1
            levels.append(collision_free)
            keys = keys[~collision_free[positions]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        level_starts = np.cumsum([0, *map(len, levels)])
        return cls(np.packbits(bits, bitorder="little").view("<u8"), level_starts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.level_starts.tolist())):
            word, bit = np.divmod(
                start + _hash_positions(keys[pending], level, stop - start), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = (self.words[word] & mask) > 0
            rank = self._ones_before[word] + np.bitwise_count(
                self.words[word] & (mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(keys[:, 0] + mix64(keys[:, 1] + level)) % num_bits).astype(np.int64)
