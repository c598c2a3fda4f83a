"""Test cover tree invariants and compare tree traversal results with brute force."""

import math
from unittest import mock

import numpy as np
import pytest

from shoptrail.llm import embedding_dedup, queries
from shoptrail.llm.cover_tree import build_tree, find_linked_nodes, normalize_vectors
from tests.llm.support import (
    sort_rows,
    find_connected_components,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>", rows)
    )


def make_clustered_vectors(n_vectors: int, dimensions: int) -> np.ndarray:
    """Generate tight, borderline and loose clusters, including exact and scaled duplicates."""
    rng = np.random.default_rng(dimensions)
    cluster_ids = rng.integers(12, size=n_vectors)
    noise_scale = np.array([0, 0.02, 0.25, 1])[cluster_ids % 4, None]
    centroids = rng.normal(size=(12, dimensions))
    vectors = centroids[cluster_ids] + noise_scale * rng.normal(
        size=(n_vectors, dimensions)
    )
    return vectors * rng.choice([1, 3], size=(n_vectors, 1))


def build_test_tree(vectors: np.ndarray):
    n_vectors = len(vectors)
    return build_tree(
        np.arange(n_vectors),
        np.ones(n_vectors, int),
        normalize_vectors(vectors),
        np.zeros(n_vectors),
    )


def brute_force_dedup(ids, vectors: np.ndarray, threshold: float = 0.95):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    pairs = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency, 1)))]
    component_ids = find_connected_components(ids, pairs)
    return pairs, sorted(
        (i, n - 1, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(1))
    )


def test_tree_satisfies_nesting_covering_and_radius_halving_invariants():
    tree = build_test_tree(np.random.default_rng(0).normal(size=(500, 3)))
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        children = tree.children(np.array([node]))
        distances = np.linalg.norm(tree.points[start:stop] - tree.points[start], axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        assert [*tree.start[children], stop] == [start, *tree.stop[children]]
        assert tree.radius[children].max() <= tree.radius[node] / 2 + 1e-9


def test_dense_cluster_yields_one_node_pair_and_distant_clusters_yield_none():
    cluster = 1 + np.random.default_rng(0).normal(size=(2000, 8)) / 100
    tree = build_test_tree(cluster)
    distant_tree = build_test_tree(-cluster)
    assert [len(a) for a, _ in find_linked_nodes(tree, tree, 0.95)] == [1]
    assert not list(find_linked_nodes(tree, distant_tree, 0.95))


@pytest.mark.parametrize("dimensions", [64, 1024])
def test_classifies_pairs_within_float32_epsilon_of_threshold(dimensions):
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(300, dimensions)))
    direction = rng.normal(size=dimensions)
    orthogonal = normalize_vectors(direction - (vectors @ direction)[:, None] * vectors)
    cosines = 0.95 + np.resize([1e-12, -1e-12], (300, 1))
    rotated = cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal
    left = build_test_tree(vectors)
    right = build_test_tree(rotated)
    left_nodes, right_nodes = map(
        np.concatenate, zip(*find_linked_nodes(left, right, 0.95))
    )
    pairs = zip(left.ids[left.start[left_nodes]], right.ids[right.start[right_nodes]])
    assert sorted(pairs) == [(n, n) for n in range(0, 300, 2)]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "tree_size"),
    [(64, 0.95, 8192), (16, 0.95, 64), (3, 0.995, 16)],
)
def test_degrees_and_components_match_brute_force(
    spark, as_if_large, dimensions, threshold, tree_size
):
    vectors = make_clustered_vectors(400, dimensions)
    ids = np.random.default_rng(1).permutation(400).tolist()
    df = embeddings(spark, zip(ids, vectors.tolist()))
    result = embedding_dedup.find_near_duplicates(df, threshold, tree_size)
    assert collect_sorted_rows(result) == brute_force_dedup(ids, vectors, threshold)[1]


def test_returns_each_similar_pair_of_distinct_vectors_once(spark):
    vectors = np.unique(make_clustered_vectors(300, 8), axis=0)
    expected_pairs, _ = brute_force_dedup(range(len(vectors)), vectors)
    df = embeddings(spark, enumerate(vectors.tolist()))
    assert (
        collect_sorted_rows(embedding_dedup.find_similar_pairs(df, tree_size=50))
        == expected_pairs
    )


def test_prunes_comparisons_between_tight_clusters(spark):
    rng = np.random.default_rng(0)
    n_clusters = 60
    cluster_size = 100
    centroids = np.repeat(rng.normal(size=(n_clusters, 64)), cluster_size, axis=0)
    df = embeddings(
        spark, enumerate((centroids + rng.normal(size=centroids.shape) / 10).tolist())
    )
    compare_spy = mock.Mock(wraps=embedding_dedup.compare_in_teams)
    with mock.patch.object(embedding_dedup, "compare_in_teams", compare_spy):
        result = embedding_dedup.find_near_duplicates(df, tree_size=1000)
    assert collect_sorted_rows(result) == [
        (n, cluster_size - 1, n - n % cluster_size, n % cluster_size == 0)
        for n in range(6000)
    ]
    pairs, trees, *_ = compare_spy.call_args.args
    assert trees.count() >= n_clusters
    assert all(
        left // cluster_size == right // cluster_size for left, right in pairs.collect()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (20, [1.0, 1.0, 0.0])]
    rows += [
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0]),
        (23, [1.0, 1.0]),
    ]
    expected = [(i, 0, i, True) for i in [*range(12), None, 20]]
    expected += [(i, 2, 21, i == 21) for i in (21, 22, 23)]
    assert collect_sorted_rows(
        embedding_dedup.find_near_duplicates(embeddings(spark, rows))
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(embedding_dedup.find_near_duplicates(embeddings(spark, [])))
        == []
    )


def test_report_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(*read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    _, expected = brute_force_dedup(ids, np.array(vectors))
    assert collect_sorted_rows(queries.embedding_groups(spark, sample_dir)) == expected
