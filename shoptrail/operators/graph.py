"""Graph connectivity algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize, materialize_with_metrics


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source, target`` edge and its reverse, with any other columns unchanged."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node that has an edge to another node.

    A component is identified by its smallest node. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They
    never increase the edge count, and a chain of n nodes takes about log n iterations.
    """
    source, target = F.col("source"), F.col("target")
    larger_to_smaller = [
        F.greatest(source, target).alias("source"),
        F.least(source, target).alias("target"),
    ]
    current_edges = edges.select(*larger_to_smaller)
    while True:
        neighbours = add_reverse_edges(
            materialize(current_edges.filter(source != target).distinct())
        )
        nodes, metrics = materialize_with_metrics(
            neighbours.groupBy("source").agg(
                F.least(F.min(target), source).alias("root"),
                F.count("*").alias("degree"),
            ),
            unsettled=F.count_if((F.col("root") != source) & (F.col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return nodes.select(source.alias("node"), F.col("root").alias("component"))
        hot_keys = HotKeys(neighbours, "source")
        to_root = [target.alias("source"), F.col("root").alias("target")]
        # Large star: link a node's larger neighbours to the smallest node in its neighbourhood.
        large_star = skew_join(
            neighbours.filter(target > source), nodes, hot_keys
        ).select(*to_root)
        # Small star: link a node and its smaller neighbours to the smallest of them.
        min_neighbours = large_star.groupBy("source").agg(F.min(target).alias("root"))
        current_edges = (
            skew_join(large_star, min_neighbours, hot_keys)
            .select(*to_root)
            .union(min_neighbours)
        )


def shortest_paths(edges: DataFrame, start_node: int) -> DataFrame:
    """Return ``node, depth, via`` for ``start_node`` and every node reachable from it.

    Runs a breadth-first search over directed edges. ``via`` is the node's smallest predecessor on
    a shortest path.
    """
    edges = materialize(edges.select("source", "target"))
    start_df = edges.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(start_node).cast("bigint").alias("node"),
        F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("via"),
    )
    # Materialize the start node: as a literal, it would turn the first join into a cross join.
    visited = materialize(start_df)
    for depth in count(1):
        frontier = visited.filter(F.col("depth") == depth - 1).select(
            F.col("node").alias("source")
        )
        successors = edges.join(frontier, "source").select(
            "target", F.lit(depth), "source"
        )
        best_paths = (
            visited.union(successors)
            .groupBy("node")
            .agg(F.min(F.struct("depth", "via")).alias("path"))
        )
        visited, metrics = materialize_with_metrics(
            best_paths.select("node", "path.*"), deepest=F.max("depth")
        )
        if metrics["deepest"] < depth:
            return visited
