"""Data mixture allocation: per-source targets and a minimum-cost flow that fills them.

Both operate on aggregates per source or membership pattern, never on individual documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

STEPS_PER_PASS = 8


def capped_targets(
    total: int, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    shares = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        target = min(remaining * shares[source] / remaining_weight, caps[source])
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, Counter[Source]]:
    """Return the word count each pattern supplies to each of its sources, as a min-cost max flow.

    A pattern's capacity is split into steps, each a fraction of a pass. A word in the k-th step
    costs k, so the cost of repetition is convex. The network has no other costs, so the successive
    shortest paths are the augmenting paths from the cheapest step with residual capacity.
    """
    flow: dict[Pattern, Counter[Source]] = {pattern: Counter() for pattern in sizes}
    patterns_by_source: dict[Source, list[Pattern]] = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    demand, blocked = Counter(quotas), set()
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            while residual := size * step // STEPS_PER_PASS - flow[pattern].total():
                if not (
                    path := _find_augmenting_path(
                        pattern, flow, patterns_by_source, demand, blocked
                    )
                ):
                    break
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                bottleneck = min(
                    residual,
                    demand[last_source],
                    *(flow[p][source] for p, source in reverse_edges),
                )
                for supplier, source in path:
                    flow[supplier][source] += bottleneck
                for supplier, source in reverse_edges:
                    flow[supplier][source] -= bottleneck
                demand[last_source] -= bottleneck
    return {pattern: +allocation for pattern, allocation in flow.items()}


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Pattern, Counter[Source]],
    patterns_by_source: Mapping[Source, list[Pattern]],
    demand: Counter[Source],
    blocked: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find an augmenting path of ``(pattern, source)`` edges by breadth-first search.

    Flow added on each edge frees up capacity for the next edge's pattern, and the last source has
    unmet demand. If there is no such path, the visited sources can never reach unmet demand later
    either, so they are added to ``blocked``.
    """
    queue = deque([(start, source)] for source in start if source not in blocked)
    visited = set(start)
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if demand[source] > 0:
            return path
        for pattern in patterns_by_source[source]:
            if flow[pattern][source] > 0:
                neighbours = [
                    other
                    for other in pattern
                    if other not in visited and other not in blocked
                ]
                visited.update(neighbours)
                queue.extend([*path, (pattern, other)] for other in neighbours)
    blocked.update(visited)
    return []
