"""Subset-sum solver for selecting whole documents whose sizes add up to a target total."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

# The dynamic programming table uses one bit per possible total per item: at most 32 MB.
SEARCHED_ITEMS = 256
_MAX_TOTALS = 1 << 20


def solve_copy_counts(
    sizes: Sequence[int], target: int, min_copies: int, max_copies: int
) -> list[int]:
    """Return a copy count per size, within the given bounds, that brings the total near ``target``.

    Copies are added greedily in input order, one pass at a time. The ``SEARCHED_ITEMS`` items around
    the point where the target is reached are searched exhaustively, which almost always finds an
    exact match.
    """
    items = list(sizes) * (max_copies - min_copies)
    remaining = target - min_copies * sum(sizes)
    cutoff = bisect_right(list(accumulate(items)), remaining)
    start = max(min(cutoff - SEARCHED_ITEMS // 2, len(items) - SEARCHED_ITEMS), 0)
    selected = _find_closest_subset(
        items[start : start + SEARCHED_ITEMS], remaining - sum(items[:start])
    )
    copies = [min_copies] * len(sizes)
    for item_index in [*range(start), *(start + offset for offset in selected)]:
        copies[item_index % len(sizes)] += 1
    return copies


def _find_closest_subset(sizes: list[int], target: int) -> list[int]:
    """Return the indices of the subset whose sum is closest to ``target``, favoring earlier items.

    For very large targets the sizes are quantized, so the result is approximate.
    """
    scale = 2 * target // _MAX_TOTALS + 1
    sizes, target = [round(size / scale) for size in sizes], target // scale
    # Bit t of reachable[n] is set if a subset of the first n sizes sums to t.
    reachable, mask = [1], (2 << 2 * target) - 1
    for size in sizes:
        reachable.append(
            (reachable[-1] | reachable[-1] << min(size, 2 * target + 1)) & mask
        )
    sum_below = (reachable[-1] % (2 << target)).bit_length() - 1
    high_bits = reachable[-1] >> target
    sum_above = target + (high_bits & -high_bits).bit_length() - 1
    total = (
        sum_above
        if high_bits and sum_above - target < target - sum_below
        else sum_below
    )
    selected = []
    for index in reversed(range(len(sizes))):
        if not reachable[index] >> total & 1:
            selected.append(index)
            total -= sizes[index]
    return selected
