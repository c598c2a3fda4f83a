"""Hamming radius search over fingerprints using multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shoptrail.llm.arrays import expand_ranges

_QUERIES_PER_STEP = 1024


class HammingIndex:
    """An index of grouped 64-bit fingerprints. Queries only match entries in the same group.

    The bits are split into ``radius // 2 + 1`` blocks, so fingerprints within the radius differ by
    at most one bit in at least one block. Each fingerprint is indexed under the value of each of
    its blocks and all single-bit flips of that value.
    """

    def __init__(self, groups: np.ndarray, fingerprints: np.ndarray, radius: int):
        num_blocks = max(radius // 2 + 1, 2)
        self._edges = [64 * block // num_blocks for block in range(num_blocks + 1)]
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for keys, width in self._block_keys(groups, fingerprints):
            key_variants = (keys[:, None] ^ np.append(0, 1 << np.arange(width))).ravel()
            order = np.argsort(key_variants)
            self._tables.append(
                (key_variants[order], (order // (width + 1)).astype(np.int32))
            )

    def within_radius(self, groups: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the distinct ``(query index, entry index)`` pairs within the Hamming radius."""
        matches = [np.zeros((0, 2), np.int64)]
        blocks = self._block_keys(groups, fingerprints)
        for (keys, _), (sorted_keys, entries) in zip(blocks, self._tables):
            starts = np.searchsorted(sorted_keys, keys)
            stops = np.searchsorted(sorted_keys, keys, "right")
            for offset in range(0, len(keys), _QUERIES_PER_STEP):
                batch = slice(offset, offset + _QUERIES_PER_STEP)
                query_idx, table_idx = expand_ranges(starts[batch], stops[batch])
                candidates = np.column_stack([offset + query_idx, entries[table_idx]])
                diff_bits = (
                    fingerprints[candidates[:, 0]]
                    ^ self._fingerprints[candidates[:, 1]]
                )
                matches.append(candidates[np.bitwise_count(diff_bits) <= self._radius])
        return np.unique(np.concatenate(matches), axis=0)

    def _block_keys(
        self, groups: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        for low, high in pairwise(self._edges):
            value = (fingerprints >> low) % (1 << high - low)
            yield groups << 32 | value.astype(np.int64), high - low
