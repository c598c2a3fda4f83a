"""Community detection on weighted graphs by modularity maximization.

Implements the Louvain method (Blondel et al., 2008) with synchronous node updates, so each
iteration takes two joins and two aggregations. Weights are integers and modularity is summed
exactly, so the result is deterministic.

Broadcasts go through the driver, and community assignments change on every iteration. They are
therefore broadcast only on levels with few nodes, and otherwise stay on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.graph import add_reverse_edges
from shoptrail.operators.skew import (
    HotKeys,
    repartition_by_row_count,
    salt,
    skew_join,
    split_join,
)
from shoptrail.runtime import (
    can_broadcast,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MIN_GAIN = 1e-4
_MOVE_FRACTION = 0.75
_MAX_BROADCAST_NODES = 20_000

JoinStrategy = Callable[[DataFrame, DataFrame, HotKeys], DataFrame]


def find_communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return ``node, community`` for ``source, target, weight`` edges, treated as undirected.

    Each level iterates until the total modularity gain of the remaining moves is at most
    ``min_gain``. Its communities become the nodes of the next level, until a level moves no nodes.
    Each community is identified by its smallest node ID.
    """
    graph, membership = add_reverse_edges(edges), None
    while True:
        graph = materialize(
            graph.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        hot_nodes = HotKeys(graph, "target")
        degrees, metrics = materialize_with_metrics(
            graph.groupBy(F.col("source").alias("node")).agg(
                F.sum("weight").alias("degree")
            ),
            nodes=F.count("*"),
            weight=F.sum("degree"),
        )
        use_broadcast = metrics["nodes"] <= _MAX_BROADCAST_NODES and can_broadcast(
            degrees
        )
        join_fn = _broadcast_join if use_broadcast else _shuffle_hash_join
        assignments, has_moved = _run_local_moving(
            graph, hot_nodes, degrees, metrics["weight"] or 0, min_gain, join_fn
        )
        if membership is None:
            membership = assignments
        elif has_moved:
            membership = materialize(
                _relabel(
                    membership, HotKeys(membership, "community"), assignments, join_fn
                )
            )
        if not has_moved:
            break
        # The graph is symmetric, so the hot keys for targets also apply to sources.
        reversed_edges = _relabel(graph, hot_nodes, assignments, join_fn).select(
            "target", "source", "weight"
        )
        graph = _relabel(
            reversed_edges.toDF("source", "target", "weight"),
            hot_nodes,
            assignments,
            join_fn,
        )
    canonical_ids = materialize(
        membership.groupBy("community").agg(F.min("node")).toDF("node", "community")
    )
    relabelled = _relabel(
        membership, HotKeys(membership, "community"), canonical_ids, skew_join
    )
    return relabelled.select("node", "community")


def _broadcast_join(rows: DataFrame, nodes: DataFrame, hot: HotKeys) -> DataFrame:
    return rows.join(F.broadcast(nodes), list(hot.columns))


def _shuffle_hash_join(rows: DataFrame, nodes: DataFrame, hot: HotKeys) -> DataFrame:
    return split_join(rows, nodes.hint("shuffle_hash"), hot)


def _relabel(
    rows: DataFrame, hot: HotKeys, assignments: DataFrame, join_fn: JoinStrategy
) -> DataFrame:
    """Replace the node IDs in the key column of ``hot`` with their community IDs."""
    (key_col,) = hot.columns
    labels = assignments.select(
        F.col("node").alias(key_col), F.col("community").alias("label")
    )
    return join_fn(rows, labels, hot).withColumn(key_col, F.col("label")).drop("label")


def _run_local_moving(
    graph: DataFrame,
    hot_nodes: HotKeys,
    degrees: DataFrame,
    total_weight: int,
    min_gain: float,
    join_fn: JoinStrategy,
) -> tuple[DataFrame, bool]:
    """Iterate from singleton communities. Return the assignments and whether any node moved."""
    non_loop_edges = graph.filter(F.col("source") != F.col("target"))
    # Attach the node's degree to each edge up front to save a join per iteration.
    edges_with_degree = join_fn(
        non_loop_edges, degrees.withColumnRenamed("node", "target"), hot_nodes
    )
    edges = materialize(
        edges_with_degree.selectExpr(
            "target AS node", "degree", "source AS target", "weight"
        )
    )

    def evaluate_moves(state: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            _add_best_moves(edges, hot_nodes, state, total_weight, join_fn),
            modularity=F.sum("modularity"),
            gain=F.sum("gain"),
            movers=F.count_if(F.col("gain") > 0),
        )

    state, metrics = evaluate_moves(degrees.withColumn("community", F.col("node")))
    move_fraction, has_moved = _MOVE_FRACTION, False
    for iteration in count():
        if not metrics["movers"] or metrics["gain"] <= min_gain * total_weight**2:
            return state.select("node", "community"), has_moved
        # Neighbours that move simultaneously would just swap communities. So nodes first move only
        # toward higher-degree ones, and each later iteration moves only a pseudo-random subset.
        random_draw = F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(2**30)) / 2**30
        should_move = (
            random_draw < max(move_fraction, 0.5 / metrics["movers"])
            if iteration
            else F.col("is_uphill")
        )
        community = F.when(should_move, F.col("choice")).otherwise(F.col("community"))
        trial_state, trial_metrics = evaluate_moves(
            state.select("node", "degree", community.alias("community"))
        )
        if trial_metrics["modularity"] > metrics["modularity"]:
            state, metrics, has_moved = trial_state, trial_metrics, True
            move_fraction = min(2 * move_fraction, _MOVE_FRACTION)
        else:
            move_fraction /= 2


def _add_best_moves(
    edges: DataFrame,
    hot_nodes: HotKeys,
    state: DataFrame,
    total_weight: int,
    join_fn: JoinStrategy,
) -> DataFrame:
    """Add each node's best community (``choice``), its ``gain`` and its ``modularity`` contribution.

    Both values are scaled by the square of the total weight. Self-loops are excluded from the
    modularity because they contribute the same amount under every assignment.
    """
    membership = state.withColumnRenamed("community", "choice")
    volumes = membership.groupBy("choice").agg(
        F.sum("degree").cast("decimal(18,0)").alias("volume")
    )
    membership = join_fn(membership, volumes, HotKeys(membership, "choice"))
    neighbour_communities = join_fn(
        edges, membership.selectExpr("node AS target", "choice", "volume"), hot_nodes
    )
    candidate_cols = ["node AS target", "degree", "choice", "volume"]
    current_communities = membership.selectExpr(
        *candidate_cols, "0 AS weight", "true AS stays"
    )
    candidates = neighbour_communities.selectExpr(
        *candidate_cols, "weight", "false AS stays"
    ).union(current_communities)
    # One shuffle by node serves both aggregations. Only hot nodes are salted across partitions.
    partition_cols = ["target"]
    if hot_nodes:
        salt_value = salt(["choice"], get_shuffle_partitions(edges.sparkSession))
        candidates = candidates.withColumn(
            "lane", F.when(hot_nodes.matches(), salt_value).otherwise(0)
        )
        partition_cols.append("lane")
    candidate_weights = (
        repartition_by_row_count(
            candidates.repartition(*partition_cols),
            partition_cols,
            hot_nodes.row_estimate,
        )
        .groupBy(*partition_cols, "degree", "choice", "volume")
        .agg(
            F.sum("weight").cast("decimal(18,0)").alias("pull"),
            F.max("stays").alias("stays"),
        )
    )

    degree = F.col("degree")
    volume = F.col("volume")
    node = F.col("target")
    is_current = F.col("stays")
    modularity_term = F.col("pull") * total_weight - degree * volume
    move_score = (
        F.when(is_current, modularity_term + degree.cast("decimal(18,0)") * degree)
        .otherwise(modularity_term)
        .alias("merit")
    )
    is_larger_community = (volume > degree) | (
        (volume == degree) & (F.col("choice") < node)
    )
    best_move = F.max(
        F.struct(
            move_score, is_current, "choice", is_larger_community.alias("is_uphill")
        )
    )
    return candidate_weights.groupBy(node.alias("node"), "degree").agg(
        F.max(F.when(is_current, F.col("choice"))).alias("community"),
        best_move["choice"].alias("choice"),
        best_move["is_uphill"].alias("is_uphill"),
        (2 * (best_move["merit"] - F.max(F.when(is_current, move_score)))).alias(
            "gain"
        ),
        F.max(F.when(is_current, modularity_term)).alias("modularity"),
    )
