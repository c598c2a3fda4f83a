"""Random walks over a graph of distinct ``source, target, weight`` edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.graph import add_reverse_edges
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize, materialize_with_metrics

_STEPS_PER_WRITE = 5
# Keep iterating while each check finds at most this fraction of the previous error bound.
_STEPS_PER_CHECK = 8
_SLOWEST_PROGRESS = 0.8
_WORTHWHILE_SHARE = 0.1
# Probabilities tracked during iteration, mapped to a terminal transition's contribution to each.
_OUTCOMES = {
    "won": "int(success)",
    "lost": "int(NOT success)",
    "open": "0",
    "just_won": "int(success)",
    "just_ended": "1",
}
# Maximum number of interconnected states eliminated as one block, using an 8 MB matrix.
BLOCK_STATES = 1000


def _with_transition_probabilities(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Replace ``weight`` with ``chance``, the edge's fraction of its source's outgoing weight."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    joined = skew_join(edges, totals, hot)
    return joined.withColumn("chance", F.col("weight") / F.col("total")).drop(
        "weight", "total"
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank, a random walk's stationary distribution, as ``node, score``.

    The walk follows an edge with probability ``damping``. Otherwise, or from a dangling node, it
    teleports to a random node. Scores sum to 1; ``tolerance`` is the target relative error of each.
    """
    hot = HotKeys(edges, "source")
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    scores, metrics = materialize_with_metrics(
        nodes.withColumn("score", F.lit(1.0)), nodes=F.count("*")
    )
    node_count = metrics["nodes"]
    if not node_count:
        return scores.withColumnRenamed("source", "node")
    # Zero-probability self-loops keep every node in the result and carry its previous score.
    self_loops = scores.select(
        "source", F.col("source").alias("target"), F.lit(0.0).alias("chance")
    )
    transitions = materialize(
        _with_transition_probabilities(edges, hot).unionByName(self_loops)
    )

    # The remaining error is the last delta accumulated over all later steps; leave a wide margin.
    convergence_threshold = tolerance * (1 - damping) / 5
    score = F.col("score")
    prev_score = F.col("before")
    teleport = 1 - damping
    while True:
        step_aggs = [
            (F.sum(score * F.col("chance")) * damping + teleport).alias("score"),
            F.max(F.when(F.col("source") == F.col("target"), score)).alias("before"),
        ]
        for _ in range(_STEPS_PER_WRITE):
            contribs = skew_join(transitions, scores.select("source", "score"), hot)
            scores = (
                contribs.groupBy("target")
                .agg(*step_aggs)
                .withColumnRenamed("target", "source")
            )
        scores, metrics = materialize_with_metrics(
            scores,
            now=F.sum(score),
            before=F.sum(prev_score),
            change=F.max(F.abs(score - prev_score) / score),
        )
        if metrics["change"] <= convergence_threshold:
            return scores.select("source", score / metrics["now"]).toDF("node", "score")
        # Any constant teleport term gives the same normalized scores, so there is no need to sum
        # the dangling mass. A term that exactly replaces the mass lost per step converges fastest.
        teleport += (metrics["before"] - metrics["now"]) / node_count


def absorption_probabilities(
    transitions: DataFrame, block_states: int = BLOCK_STATES, tolerance: float = 1e-5
) -> DataFrame:
    """Return each source's probability of being absorbed in success, as ``node, chance``.

    ``transitions`` has columns ``source, target, success, weight``. A null target marks a terminal
    transition, either success or failure, and one must be reachable from every node.

    States are eliminated by redirecting their incoming transitions to their exits, then solved by
    back substitution. This is exact and handles cycles of any weight at no extra cost, but causes
    fill-in by connecting all of a state's neighbours. For large chains, only states that add no
    edges are eliminated, and the rest are solved iteratively until guaranteed error bounds are
    within the relative ``tolerance``. If convergence stalls, slow-to-absorb states are also
    eliminated.

    Probabilities are accumulated without subtraction, so even tiny values are accurate, and they
    are exactly 0 where success is unreachable.
    """
    target = F.col("target")
    success = F.col("success")
    chain = transitions.withColumn("success", target.isNull() & success)
    eliminated_exits = []
    while True:
        # Drop self-loops, which only delay absorption.
        merged = _merge_transitions(chain.filter(~target.eqNullSafe(F.col("source"))))
        chain, metrics = materialize_with_metrics(merged, links=F.count(target))
        if not metrics["links"]:
            break
        states, metrics = materialize_with_metrics(
            _degrees(chain), all=F.count("*"), free=F.count_if("free")
        )
        if metrics["all"] <= block_states:
            removable = states
        elif metrics["free"] >= metrics["all"] * _WORTHWHILE_SHARE:
            removable = states.filter("free")
        else:
            probs, converged = _iterate_absorption(chain, tolerance)
            if converged:
                chain = _to_terminal_transitions(probs)
                break
            removable = states.join(probs.filter("lingers"), "source", "left_semi")
        exits = materialize(_exits_of_cheapest(chain, removable, block_states))
        eliminated = materialize(exits.select("source").distinct())
        chain = _redirect_transitions(
            skew_join(chain, eliminated, HotKeys(chain, "source"), "left_anti"), exits
        )
        eliminated_exits.append(exits)
    terminal = _with_transition_probabilities(
        chain, HotKeys(chain, "source")
    ).withColumnRenamed("chance", "weight")
    for exits in reversed(eliminated_exits):
        terminal = materialize(
            terminal.unionByName(
                _merge_transitions(_redirect_transitions(exits, terminal))
            )
        )
    success_prob = F.sum(F.when(success, F.col("weight")).otherwise(0.0)) / F.sum(
        "weight"
    )
    return terminal.groupBy(F.col("source").alias("node")).agg(
        success_prob.alias("chance")
    )


def _merge_transitions(transitions: DataFrame) -> DataFrame:
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    return transitions.groupBy("source", "target", "success").agg(weight)


def _redirect_transitions(transitions: DataFrame, exits: DataFrame) -> DataFrame:
    """Redirect transitions through their target's ``exits``, whose weights are probabilities."""
    exit_lookup = exits.selectExpr(
        "source AS target", "struct(target, success, weight) AS exit"
    )
    return skew_join(
        transitions, exit_lookup, HotKeys(transitions, "target"), "left"
    ).selectExpr(
        "source",
        "if(exit IS NULL, target, exit.target) AS target",
        "coalesce(exit.success, success) AS success",
        "weight * coalesce(exit.weight, 1) AS weight",
    )


def _degrees(chain: DataFrame) -> DataFrame:
    """Return each state's ``degree`` and a ``free`` flag, set if eliminating it adds no edges."""
    endpoints = chain.selectExpr(
        "stack(2, source, target IS NOT NULL, false, target, false, true)"
    )
    out_deg = F.count_if("leaves")
    in_deg = F.count_if("enters")
    return (
        endpoints.toDF("source", "leaves", "enters")
        .filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(
            (out_deg + in_deg).alias("degree"),
            (out_deg * in_deg <= out_deg + in_deg).alias("free"),
        )
    )


def _iterate_absorption(chain: DataFrame, tolerance: float) -> tuple[DataFrame, bool]:
    """Return each state's estimated ``won`` and ``lost`` probabilities and a convergence flag.

    Each state has a success rate among the walks absorbed in the last few steps. The minimum and
    maximum of these rates bound the success rate of the unabsorbed (``open``) walks. The bounds
    converge once the chain has mixed, however long absorption takes. If convergence stalls, the
    result instead flags slow-to-absorb states in the ``lingers`` column.
    """
    hot = HotKeys(chain.filter(F.col("target").isNotNull()), "target")
    transitions = materialize(
        _with_transition_probabilities(chain, HotKeys(chain, "source"))
    )
    edges, terminal = (
        transitions.filter(f"target IS {test}") for test in ("NOT NULL", "NULL")
    )
    terminal_values = {name: F.expr(value) for name, value in _OUTCOMES.items()}
    terminal_contribs = terminal.withColumns(terminal_values).select(
        "source", "chance", *_OUTCOMES
    )
    initial_values = {name: F.lit(float(name == "open")) for name in _OUTCOMES}
    probs = transitions.select("source").distinct().withColumns(initial_values)
    p_success, p_failure, p_unabsorbed, *_ = outcomes = [
        F.col(name) for name in _OUTCOMES
    ]
    step_aggs = [F.sum(F.col("chance") * F.col(name)).alias(name) for name in _OUTCOMES]
    min_rate = 0.0
    prev_error = np.inf
    prev_nonzero_count = None
    while True:
        for _ in range(_STEPS_PER_CHECK):
            contribs = skew_join(
                edges, probs.withColumnRenamed("source", "target"), hot
            )
            contribs = contribs.select("source", "chance", *outcomes).union(
                terminal_contribs
            )
            probs = contribs.groupBy("source").agg(*step_aggs)
        terminal_contribs = terminal_contribs.withColumns(
            {"just_won": F.lit(0), "just_ended": F.lit(0)}
        )
        probs, metrics = materialize_with_metrics(
            probs,
            low=F.coalesce(F.min(F.try_divide("just_won", "just_ended")), F.lit(0.0)),
            high=F.coalesce(F.max(F.try_divide("just_won", "just_ended")), F.lit(0.0)),
            open=F.max(p_unabsorbed),
            relative=F.max(
                F.when(
                    p_success > 0, p_unabsorbed / (p_success + p_unabsorbed * min_rate)
                ).otherwise(0.0)
            ),
            hopeful=F.count_if(p_success > 0),
        )
        min_rate = metrics["low"]
        max_rate = metrics["high"]
        # Once the set of states that reach success stops growing, it is unreachable from the rest.
        if (
            metrics["hopeful"] == prev_nonzero_count
            and metrics["relative"] * (max_rate - min_rate) <= tolerance
        ):
            rate = F.when(p_success > 0, (min_rate + max_rate) / 2).otherwise(0.0)
            final_values = {
                "won": p_success + p_unabsorbed * rate,
                "lost": p_failure + p_unabsorbed * (1 - rate),
            }
            return probs.withColumns(final_values), True
        if metrics["open"] * (max_rate - min_rate) > prev_error * _SLOWEST_PROGRESS:
            is_slow_to_absorb = p_unabsorbed > metrics["open"] * _SLOWEST_PROGRESS
            return probs.withColumn("lingers", is_slow_to_absorb), False
        prev_error = metrics["open"] * (max_rate - min_rate)
        prev_nonzero_count = metrics["hopeful"]


def _to_terminal_transitions(probs: DataFrame) -> DataFrame:
    outcomes = "stack(2, true, won, false, lost) AS (success, weight)"
    return probs.selectExpr("source", "nullif(source, source) AS target", outcomes)


def _exits_of_cheapest(
    chain: DataFrame, removable: DataFrame, block_states: int
) -> DataFrame:
    """Select states to eliminate and return their exit probabilities.

    Removable states are selected by minimum degree: one block of the lowest-degree states, plus
    every other state with a lower cost than all of its removable neighbours.
    """
    edges = add_reverse_edges(chain.select("source", "target")).filter(
        F.col("source").isNotNull()
    )
    cost = F.struct("degree", F.xxhash64("source"), "source").alias("cost")
    costs = materialize(removable.select("source", cost))
    block = materialize(costs.orderBy("cost").limit(block_states).select("source"))
    neighbour_costs = skew_join(edges, costs, HotKeys(edges, "source")).selectExpr(
        "target", "cost"
    )
    local_minima = (
        costs.union(neighbour_costs)
        .groupBy("source")
        .agg(F.min("cost").alias("least"))
        .filter(F.col("least.source") == F.col("source"))
    )
    hot = HotKeys(chain, "source")
    selected = materialize(local_minima.select("source").union(block))
    transitions = materialize(
        _with_transition_probabilities(
            skew_join(chain, selected, hot, "left_semi"), hot
        )
    )
    from_block = transitions.join(F.broadcast(block), "source", "left_semi")
    targets = F.broadcast(block.toDF("target"))
    exit_edges = from_block.join(targets, "target", "left_anti")
    visits = _expected_visits(
        block, from_block.join(targets, "target", "left_semi"), exit_edges
    )
    block_exits = visits.join(
        exit_edges.withColumnRenamed("source", "via"), "via"
    ).withColumn("weight", F.col("visits") * F.col("chance"))
    singleton_exits = transitions.join(F.broadcast(block), "source", "left_anti")
    return _merge_transitions(block_exits).unionByName(
        singleton_exits.withColumnRenamed("chance", "weight")
    )


def _expected_visits(
    block: DataFrame, internal_edges: DataFrame, exit_edges: DataFrame
) -> DataFrame:
    """Return expected visits to each state before exiting the block, as ``source, via, visits``.

    Inverts the block's matrix by Grassmann-Taksar-Heyman (GTH) elimination, using sums as pivots.
    """
    states = np.sort(block.toArrow()["source"].to_numpy())
    size = len(states)
    # Augmented matrix layout: [transition probabilities | exit probability | visits per state].
    matrix = np.hstack([np.zeros((size, size + 1)), np.eye(size)])
    source, target, prob = (
        internal_edges.select("source", "target", "chance").toArrow().columns
    )
    matrix[np.searchsorted(states, source), np.searchsorted(states, target)] = prob
    source, prob = exit_edges.groupBy("source").sum("chance").toArrow().columns
    matrix[np.searchsorted(states, source), size] = prob
    for state, row in enumerate(matrix):
        row[state] = 0
        row /= row[: size + 1].sum()
        predecessors = np.flatnonzero(matrix[:, state])
        active_cols = slice(state + 1, size + state + 2)
        matrix[predecessors, active_cols] += np.outer(
            matrix[predecessors, state], row[active_cols]
        )
        matrix[predecessors, state] = 0
    visits = matrix[:, size + 1 :]
    start, via = np.nonzero(visits)
    columns = {
        "source": states[start],
        "via": states[via],
        "visits": visits[start, via],
    }
    return block.sparkSession.createDataFrame(pa.table(columns)).repartition("source")
