"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Nearby vectors are partitioned into blocks of bounded size. Each block becomes one cover tree, or
one per cluster if it splits into a few tight clusters. The tree roots are bounding balls, which are
indexed recursively in the same way until a single tree remains. Traversal starts at that tree: root
pairs that cannot be pruned identify the tree pairs to traverse one level down, and Spark
distributes those across executors. A tight cluster is therefore only sent to nearby clusters.

Pruning relies on structure in the data. For uniformly distributed high-dimensional vectors, the
cost is quadratic in the number of vectors, as it is for any exact method.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import expand_ranges, deserialize_arrays, serialize_arrays
from shoptrail.llm.blocks import (
    SpanningForest,
    compare_in_teams,
    skewed_left_join,
    salt_large_groups,
)
from shoptrail.llm.cover_tree import (
    CoverTree,
    build_tree,
    greedy_ball_cover,
    find_linked_nodes,
    normalize_vectors,
)
from shoptrail.operators.graph import connected_components
from shoptrail.runtime import materialize, materialize_with_metrics

THRESHOLD = 0.95
TREE_SIZE = 8192
# Pivots only determine which vectors share a tree, so this limit affects speed but not results.
MAX_PIVOTS = 4096

# A pair of balls with this radius can still be pruned when their centres are orthogonal.
_TIGHT_RADIUS = 0.5
_VECTORS_PER_CLUSTER = 16
_ROWS_PER_STEP = 1024


def find_near_duplicates(
    embeddings: DataFrame, threshold: float = THRESHOLD, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each id in ``vec_id, embedding``.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. Each connected component is identified by its smallest id, which is the one kept.
    Null ids are never linked, nor are vectors that are null, empty, all zero, or contain a null or
    non-finite value. Rows are deduplicated by id, keeping the minimum valid vector. Empty input
    returns no rows.
    """
    vectors, points = _distinct_vectors(embeddings)
    link_schema = "node bigint, root bigint, links bigint"
    links_df = materialize(
        _traverse_tree_pairs(points, threshold, tree_size, _count_links, link_schema)
    )
    components = connected_components(
        links_df.select("node", "root").toDF("source", "target")
    )
    link_counts = links_df.groupBy("node").agg((F.sum("links") - 1).alias("links"))
    labeled_df = (
        points.select("vector", "node")
        .join(link_counts, "node")
        .join(components, "node", "left")
    )
    component_id = F.coalesce("component", "node", "vec_id")
    return skewed_left_join(vectors, labeled_df, "vector").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = THRESHOLD, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return one ``left, right`` row per pair of distinct vectors ``find_near_duplicates`` links.

    Exact duplicates are represented by their smallest id, and ``left`` is less than ``right``.
    """
    return _close_pairs(_distinct_vectors(embeddings)[1], threshold, tree_size)


def _distinct_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``vector`` (null if invalid), and the distinct vectors as radius-0 balls."""
    vec_id = F.col("vec_id").cast("bigint")
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        vec_id.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    vectors = materialize(
        embeddings.groupBy(vec_id.alias("vec_id")).agg(
            F.min(F.when(is_valid, vector)).alias("vector")
        )
    )
    points = (
        vectors.dropna()
        .groupBy("vector")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.lit(0.0).alias("extent"),
        )
    )
    return vectors, materialize(points)


def _close_pairs(balls: DataFrame, threshold: float, tree_size: int) -> DataFrame:
    return _traverse_tree_pairs(
        balls, threshold, tree_size, _list_pairs, "left bigint, right bigint"
    )


def _traverse_tree_pairs(
    balls: DataFrame,
    threshold: float,
    tree_size: int,
    visit_fn: Callable,
    output_schema: str,
) -> DataFrame:
    """Build cover trees over the balls and apply ``visit_fn`` to pairs that may contain a link."""
    if tree_size < 8 or not -1 <= threshold <= 1:
        raise ValueError(
            "a tree must hold 8 vectors or more, and a cosine lies from -1 to 1"
        )
    balls = balls.withColumn("length", F.size("vector"))
    oversized_groups = dict(
        balls.groupBy("length").count().filter(F.col("count") > tree_size).collect()
    )
    if oversized_groups:
        num_pivots = min(
            MAX_PIVOTS, math.ceil(2 * sum(oversized_groups.values()) / tree_size)
        )
        pivots = balls.filter(F.col("length").isin(*oversized_groups)).orderBy(
            F.xxhash64("node")
        )
        cell = _nearest_pivot(
            [row.vector for row in pivots.select("vector").take(num_pivots)]
        )
        cells = materialize(balls.withColumn("cell", cell))
        blocks = salt_large_groups(cells, ["length", "cell"], "node", tree_size)
        grouped = blocks.groupBy("length", "cell", "part")
    else:
        grouped = balls.groupBy("length")
    tree_schema = "block bigint, vector array<double>, extent double, content binary"
    trees, metrics = materialize_with_metrics(
        grouped.applyInArrow(
            _build_cluster_trees if oversized_groups else _build_tree_row, tree_schema
        ),
        size=F.sum(F.octet_length("content")),
    )
    pairs = trees.select(F.col("block").alias("left"), F.col("block").alias("right"))
    if oversized_groups:
        weight = F.lit(1).alias("weight")
        roots = trees.select(F.col("block").alias("node"), "vector", "extent", weight)
        pairs = pairs.union(_close_pairs(roots, threshold, tree_size))
    compare_fn = partial(visit_fn, threshold=threshold)
    return compare_in_teams(
        pairs, trees, metrics["size"] or 0, compare_fn, output_schema
    )


def _nearest_pivot(pivots: list[list[float]]) -> Column:
    pivots_by_dim = {
        dim: normalize_vectors(
            np.array([pivot for pivot in pivots if len(pivot) == dim])
        )
        for dim in set(map(len, pivots))
    }

    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(vectors), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim, centres in pivots_by_dim.items():
            rows = np.flatnonzero(dims == dim)
            for offset in range(0, len(rows), _ROWS_PER_STEP):
                batch_rows = rows[offset : offset + _ROWS_PER_STEP]
                cells[batch_rows] = np.argmax(
                    _unit_matrix(vectors.take(batch_rows)) @ centres.T, axis=1
                )
        return pa.array(cells)

    return F.arrow_udf(assign_cells, "bigint")("vector")


def _unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _build_cluster_trees(block: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    points = _unit_matrix(block["vector"].combine_chunks())
    labels = greedy_ball_cover(
        points, _TIGHT_RADIUS, len(block) // _VECTORS_PER_CLUSTER
    )
    if labels is None:
        return _build_tree_row(block)
    return pa.concat_tables(
        _build_tree_row(block.filter(labels == label))
        for label in range(labels.max() + 1)
    )


def _build_tree_row(block: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    ids, weights, extents = (
        block[name].to_numpy() for name in ("node", "weight", "extent")
    )
    tree = build_tree(
        ids, weights, _unit_matrix(block["vector"].combine_chunks()), extents
    )
    # Keep the root's extent positive so that borderline pairs are decided only at the lowest level.
    extent = max(tree.radius[0], np.finfo(float).eps)
    root = {"block": ids[:1], "vector": [tree.points[0]], "extent": [extent]}
    return pa.table({**root, "content": [serialize_arrays(tree)]})


def _deserialize_trees(
    left_bytes: bytes, right_bytes: bytes
) -> tuple[CoverTree, CoverTree]:
    tree = CoverTree(*deserialize_arrays(left_bytes))
    return tree, (
        tree
        if left_bytes == right_bytes
        else CoverTree(*deserialize_arrays(right_bytes))
    )


def _list_pairs(*contents: bytes, threshold: float) -> Iterator[pa.RecordBatch]:
    left, right = _deserialize_trees(*contents)
    for left_nodes, right_nodes in find_linked_nodes(left, right, threshold):
        pair_idx, left_points = expand_ranges(
            left.start[left_nodes], left.stop[left_nodes]
        )
        for offset in range(0, len(pair_idx), _ROWS_PER_STEP):
            batch_nodes = right_nodes[pair_idx[offset : offset + _ROWS_PER_STEP]]
            row_idx, right_points = expand_ranges(
                right.start[batch_nodes], right.stop[batch_nodes]
            )
            left_ids = left.ids[left_points[offset + row_idx]]
            right_ids = right.ids[right_points]
            pairs = {
                "left": np.minimum(left_ids, right_ids),
                "right": np.maximum(left_ids, right_ids),
            }
            yield pa.record_batch(pairs).filter(
                (left_ids < right_ids) | (left is not right)
            )


def _count_links(*contents: bytes, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield the link count and smallest reachable id of each linked point in a pair of trees.

    Counts include self-links. They are aggregated per node pair, which avoids enumerating every
    pair of points in a dense cluster.
    """
    left, right = _deserialize_trees(*contents)
    trees = [left] if left is right else [left, right]
    forest = SpanningForest(np.concatenate([tree.ids for tree in trees]))
    cum_weights = np.cumsum(np.concatenate([[0], *(tree.weights for tree in trees)]))
    right_offset = len(forest.ids) - len(right.ids)
    # Difference arrays for each point's link count and for whether it connects to the next point.
    link_deltas, chain_deltas = np.zeros((2, len(cum_weights)), np.int64)
    for a, b in find_linked_nodes(left, right, threshold):
        spans = [
            (left.start[a], left.stop[a]),
            (right.start[b] + right_offset, right.stop[b] + right_offset),
        ]
        forest.link(spans[0][0], spans[1][0])
        for (start, stop), (other_start, other_stop) in zip(
            spans[: len(trees)], spans[::-1]
        ):
            _add_to_ranges(
                link_deltas,
                start,
                stop,
                cum_weights[other_stop] - cum_weights[other_start],
            )
            _add_to_ranges(chain_deltas, start, stop - 1, 1)
    chained_idx = np.flatnonzero(np.cumsum(chain_deltas))
    forest.link(chained_idx, chained_idx + 1)
    link_counts = np.cumsum(link_deltas)[:-1]
    columns = {"node": forest.ids, "root": forest.roots(), "links": link_counts}
    yield pa.record_batch(columns).filter(link_counts > 0)


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, stops: np.ndarray, amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, stops, amounts)
