"""Cover tree over a block of unit vectors, with dual-tree traversal for similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import expand_ranges

# Tolerance added to distance bounds, well above any floating-point rounding error.
_EPSILON = 1e-6
_LEAVES_PER_NODE = 8
_NODES_PER_STEP = 64


class CoverTree(NamedTuple):
    """Array-backed cover tree. Points are in depth-first order, and a node covers ``start:stop``.

    A node's centre is its first point, which is also the centre of its first child (nesting). Its
    children are the nodes ``first_child:stop_child``. They cover its points with at most half its
    radius (covering), and their centres are further apart than that (separation). A leaf is stored
    as its own only child.
    """

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first_child: np.ndarray
    stop_child: np.ndarray
    radius: np.ndarray

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return expand_ranges(self.first_child[nodes], self.stop_child[nodes])[1]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(
    ids: np.ndarray, weights: np.ndarray, points: np.ndarray, leaf_radii: np.ndarray
) -> CoverTree:
    """Build a cover tree over balls centred at ``points``. ``leaf_radii`` is 0 for plain points."""
    order = np.argsort(-(points @ points.mean(axis=0)), kind="stable")
    spans = [(0, len(points))]
    children = []
    radii = []
    for node, (start, stop) in enumerate(spans):
        members = order[start:stop]
        if len(members) == 1:
            radii.append(leaf_radii[members[0]])
            children.append((node, node + 1))
            continue
        distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
        radii.append(np.max(distances + leaf_radii[members]))
        if len(members) <= _LEAVES_PER_NODE or distances.max() < _EPSILON:
            child_labels = np.arange(len(members))
        else:
            child_labels = greedy_ball_cover(points[members], distances.max() / 2)
        order[start:stop] = members[np.argsort(child_labels, kind="stable")]
        ends = (start + np.cumsum(np.bincount(child_labels))).tolist()
        children.append((len(spans), len(spans) + len(ends)))
        spans.extend(pairwise([start, *ends]))
    node_arrays = (*np.array(spans).T, *np.array(children).T, np.array(radii))
    return CoverTree(ids[order], weights[order], points[order], *node_arrays)


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have cosine similarity >= ``threshold``.

    Each matching point pair is covered by exactly one yielded node pair. The dual-tree traversal
    prunes a node pair when its lower distance bound is out of range, and accepts it without
    descending when its upper bound is in range. Leaves with a nonzero radius are paired if their
    balls could contain a matching pair.
    """
    max_distance = np.sqrt(2 - 2 * threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        for queries, references in _candidate_node_pairs(
            left, right, *stack.pop(), max_distance + _EPSILON
        ):
            cosines = left.centres(queries) @ right.centres(references).T
            cutoff = (left.radius[queries] + max_distance + _EPSILON)[
                :, None
            ] + right.radius[references]
            candidates = np.flatnonzero(cosines >= 1 - cutoff**2 / 2)
            a = queries[candidates // len(references)]
            b = references[candidates % len(references)]
            cosine = cosines.ravel()[candidates]
            radius_sum = left.radius[a] + right.radius[b]
            upper_bound = np.sqrt(np.maximum(2 - 2 * cosine, 0)) + radius_sum + _EPSILON
            is_leaf_pair = (left.first_child[a] == a) & (right.first_child[b] == b)
            is_self_pair = (a == b) & (left is right)
            is_leaf_match = (cosine >= threshold) | (radius_sum > 0) | is_self_pair
            is_linked = np.where(
                is_leaf_pair, is_leaf_match, upper_bound <= max_distance
            )
            if is_linked.any():
                yield a[is_linked], b[is_linked]
            undecided = ~(is_linked | is_leaf_pair)
            parents, group_starts = np.unique(a[undecided], return_index=True)
            for parent, right_nodes in zip(
                parents[:, None], np.split(b[undecided], group_starts[1:])
            ):
                stack.append((left.children(parent), right.children(right_nodes)))


def _candidate_node_pairs(
    left: CoverTree,
    right: CoverTree,
    queries: np.ndarray,
    references: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query nodes, each with the reference nodes that may be within range.

    Unit vectors x and y are within distance a + b if ``dot(x, y) + (a + b)**2 / 2 >= 1``. This is
    evaluated as one float32 matrix product, with a margin of twice the worst-case rounding error.
    """
    a = left.radius[queries] + max_distance
    b = right.radius[references]
    query_matrix = np.float32(
        np.column_stack([left.centres(queries), a**2 / 2, a, np.ones_like(a)])
    )
    ref_matrix = np.float32(
        np.column_stack([right.centres(references), np.ones_like(b), b, b**2 / 2])
    )
    margin = (
        (query_matrix.shape[1] + 2)
        * np.finfo(np.float32).eps
        * (1 + (a.max() + b.max()) ** 2 / 2)
    )
    for offset in range(0, len(queries), _NODES_PER_STEP):
        batch = slice(offset, offset + _NODES_PER_STEP)
        in_range = (query_matrix[batch] @ ref_matrix.T).max(axis=0) >= 1 - margin
        if in_range.any():
            yield queries[batch], references[in_range]


def greedy_ball_cover(
    points: np.ndarray, radius: float, max_balls: float = np.inf
) -> np.ndarray | None:
    """Label each point with a ball index, starting a new ball at each uncovered point.

    Returns None if more than ``max_balls`` balls are needed.
    """
    labels, num_balls = np.full(len(points), -1), 0
    for centre in range(len(points)):
        if labels[centre] < 0:
            if num_balls >= max_balls:
                return None
            remaining = labels[centre:]
            remaining[
                (remaining < 0)
                & (points[centre:] @ points[centre] >= 1 - radius**2 / 2)
            ] = num_balls
            labels[centre] = num_balls
            num_balls += 1
    return labels
