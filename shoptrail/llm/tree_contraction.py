"""Compute subtree totals over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes the leaves into their parents, then compresses chains by splicing out non-adjacent
single-child nodes. Every round halves each chain, so the number of rounds is logarithmic in the
tree size rather than proportional to its depth. The expansion phase replays the rounds in reverse,
deriving each spliced node's total from that of the child that replaced it.

For each remaining node, ``holds`` sums its own values and everything raked into it, and ``carries``
sums the values of the spliced nodes between it and its parent. Children are combined only through
aggregation, so fan-out is unlimited. Every round is materialized to the shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.runtime import materialize_with_metrics


def compute_subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return each ``node`` with the ``values`` columns summed over the node and its descendants.

    ``nodes`` must have a unique ``node``, a ``parent`` (null for roots), ``n_children`` and a
    ``depth`` one greater than the parent's. Null values count as 0. Empty input returns no rows.
    """
    remaining = nodes.select(
        "node",
        "parent",
        "depth",
        (F.col("depth") - 1).alias("parent_depth"),
        F.struct(*[F.coalesce(name, F.lit(0)).alias(name) for name in values]).alias(
            "holds"
        ),
        F.struct(*[F.lit(0).alias(name) for name in values]).alias("carries"),
        F.col("n_children").alias("children"),
    )
    initial_leaves, rounds = _leaves(remaining), []
    while True:
        raked, metrics = materialize_with_metrics(
            _rake(remaining, values),
            unfinished=F.count_if((F.col("children") > 0) & ~F.col("spliced")),
        )
        rounds.append(raked)
        if not metrics["unfinished"]:
            break
        remaining = _compress(raked, values)
    totals = initial_leaves.limit(0)
    for raked in reversed(rounds):
        totals = _expand(totals.union(_leaves(raked)), raked.filter("spliced"), values)
    return totals.union(initial_leaves).select("node", "total.*")


def _leaves(nodes: DataFrame) -> DataFrame:
    """Return the nodes with no remaining children, whose ``holds`` is the full subtree total."""
    return nodes.filter(F.col("children") == 0).select(
        "node", F.col("holds").alias("total")
    )


def _sum_structs(values: Sequence[str], *struct_cols: str) -> Column:
    def sum_field(name: str) -> Column:
        return sum(
            F.coalesce(F.col(struct)[name], F.lit(0)) for struct in struct_cols
        ).alias(name)

    return F.struct(*map(sum_field, values))


def _rake(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents, count the remaining children and flag nodes to splice out."""
    is_leaf = F.col("children") == 0
    leaf_contribution = F.when(is_leaf, _sum_structs(values, "holds", "carries"))
    child_aggregates = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.struct(
            *[F.sum(leaf_contribution[name]).alias(name) for name in values]
        ).alias("raked"),
        F.count_if(~is_leaf).alias("children"),
        F.max(F.when(~is_leaf, F.struct("node", "depth", "carries"))).alias("heir"),
    )
    # Splice only local priority minima, so adjacent nodes are never spliced in the same round.
    priority, parent_priority, child_priority = map(
        _contraction_priority, ("depth", "parent_depth", "heir.depth")
    )
    should_splice = F.col("children").eqNullSafe(1) & (priority < child_priority)
    should_splice &= F.col("parent").isNull() | (priority < parent_priority)
    return (
        nodes.filter(~is_leaf)
        .drop("children")
        .join(child_aggregates, "node", "left")
        .select(
            "node",
            "parent",
            "depth",
            "parent_depth",
            _sum_structs(values, "holds", "raked").alias("holds"),
            "carries",
            F.coalesce("children", F.lit(0)).alias("children"),
            should_splice.alias("spliced"),
            F.when(should_splice, F.col("heir")).alias("heir"),
        )
    )


def _contraction_priority(depth: str) -> Column:
    """Rank by the lowest set bit of ``depth + 1`` (ruler sequence), breaking ties with a hash."""
    level = F.col(depth) + 1
    return F.struct(
        level.bitwiseAND(-level).alias("ruler"), F.xxhash64(level).alias("draw")
    )


def _compress(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Replace each spliced node with its only child."""
    reparented = nodes.filter("spliced").select(
        F.col("heir.node").alias("node"),
        F.struct("parent", "parent_depth").alias("place"),
        _sum_structs(values, "holds", "carries").alias("inherited"),
    )
    new_parent = F.coalesce("place", F.struct("parent", "parent_depth"))
    updates = {
        "parent": new_parent["parent"],
        "parent_depth": new_parent["parent_depth"],
        "carries": _sum_structs(values, "carries", "inherited"),
    }
    return (
        nodes.filter("NOT spliced")
        .drop("heir")
        .join(reparented, "node", "left")
        .withColumns(updates)
    )


def _expand(totals: DataFrame, spliced: DataFrame, values: Sequence[str]) -> DataFrame:
    """Append totals for a round's spliced nodes, derived from the children that replaced them."""
    spliced_parents = spliced.select(
        F.col("heir.node").alias("node"),
        F.col("node").alias("restored"),
        _sum_structs(values, "holds", "heir.carries").alias("more"),
    )
    parent_total = _sum_structs(values, "total", "more")
    parent_row = F.struct(F.col("restored").alias("node"), parent_total.alias("total"))
    child_and_parent = F.inline(F.array(F.struct("node", "total"), parent_row))
    return (
        totals.join(spliced_parents, "node", "left")
        .select(child_and_parent)
        .filter(F.col("node").isNotNull())
    )
