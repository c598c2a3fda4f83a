"""Sorted list intersection using galloping search (Bentley and Yao, 1976)."""

from __future__ import annotations

import numpy as np

from shoptrail.llm.arrays import RaggedArray

# Needles are split into runs of this length, and each search resumes from the previous needle's
# position. The search is vectorized across runs, so one long list is as fast as many short ones.
_RUN_LENGTH = 64
_SENTINEL = np.iinfo(np.int64).max


def galloping_search(
    needles: np.ndarray, haystack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each needle's rank (the number of smaller haystack values) and whether it was found.

    Both arrays must be strictly increasing.
    """
    haystack = np.append(haystack, [_SENTINEL, _SENTINEL])
    runs = np.pad(
        needles, (0, -len(needles) % _RUN_LENGTH), constant_values=_SENTINEL - 1
    )
    runs = runs.reshape(-1, _RUN_LENGTH).T.copy()
    ranks = np.empty(runs.shape, np.int64)
    found = np.empty(runs.shape, bool)
    cursors = np.zeros(runs.shape[1], np.int64)
    for step, targets in enumerate(runs):
        ranks[step] = _exponential_search(cursors, targets, haystack)
        found[step] = haystack.take(ranks[step]) == targets
        cursors = ranks[step] + found[step]
    return ranks.T.ravel()[: len(needles)], found.T.ravel()[: len(needles)]


def _exponential_search(
    low: np.ndarray, targets: np.ndarray, haystack: np.ndarray
) -> np.ndarray:
    """Double the stride until each target is bracketed, then binary search the last interval."""
    high, stride = low.copy(), 1
    unbracketed = np.flatnonzero(haystack.take(high) < targets)
    while len(unbracketed):
        prev_high = high.take(unbracketed)
        low[unbracketed] = prev_high + 1
        high[unbracketed] = next_high = np.minimum(
            prev_high + stride, len(haystack) - 1
        )
        unbracketed = unbracketed.compress(
            haystack.take(next_high) < targets.take(unbracketed)
        )
        stride *= 2
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_less = haystack[middle] < targets[active]
        low[active[is_less]] = middle[is_less] + 1
        high[active[~is_less]] = middle[~is_less]
        active = active[low[active] < high[active]]
    return low


class BoundaryIntersection:
    """The token boundaries shared by two tokenizations, A and B, of the same texts.

    End offsets are cumulative across texts, so each side is strictly increasing, and both lists for
    a text end at the same offset. For each text, the shorter list is searched in the longer one.
    """

    def __init__(self, a_ends: RaggedArray, b_ends: RaggedArray):
        self._swapped = a_ends.sizes > b_ends.sizes
        self._short, self._long = self._exchange(a_ends, b_ends)
        self._ranks, self._found = galloping_search(
            self._short.values, self._long.values
        )

    def cuts(self) -> tuple[RaggedArray, RaggedArray]:
        """Return the number of A tokens and B tokens up to each shared boundary, per text."""
        match_idx = np.flatnonzero(self._found)
        offsets = np.searchsorted(match_idx, self._short.offsets)
        return self._exchange(
            _to_local_indices(RaggedArray(match_idx + 1, offsets), self._short),
            _to_local_indices(
                RaggedArray(self._ranks.take(match_idx) + 1, offsets), self._long
            ),
        )

    def overlaps(self) -> tuple[RaggedArray, RaggedArray]:
        """Return the start and exclusive stop index of the B tokens that overlap each A token."""
        inclusive_ranks = self._ranks + self._found
        size = len(self._long.values)

        def cumulative_counts(ranks: np.ndarray) -> np.ndarray:
            return np.cumsum(np.bincount(ranks, minlength=size))[:size]

        def select_a_side(
            short_values: np.ndarray, long_values: np.ndarray
        ) -> RaggedArray:
            return self._exchange(
                _to_local_indices(
                    RaggedArray(short_values, self._short.offsets), self._long
                ),
                _to_local_indices(
                    RaggedArray(long_values, self._long.offsets), self._short
                ),
            )[0]

        starts = select_a_side(
            np.append(0, inclusive_ranks)[:-1], cumulative_counts(self._ranks + 1)
        )
        return starts, select_a_side(
            self._ranks + 1, cumulative_counts(inclusive_ranks) + 1
        )

    def _exchange(
        self, left: RaggedArray, right: RaggedArray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Swap rows per text to convert between (A, B) and (shorter, longer) order."""
        num_texts = len(self._swapped)
        combined = left.followed_by(right)
        rows = np.arange(num_texts)
        return combined.take(rows + num_texts * self._swapped), combined.take(
            rows + num_texts * ~self._swapped
        )


def _to_local_indices(indices: RaggedArray, reference: RaggedArray) -> RaggedArray:
    """Convert global indices into ``reference`` to indices relative to the start of each text."""
    return RaggedArray(
        indices.values - np.repeat(reference.offsets[:-1], indices.sizes),
        indices.offsets,
    )
