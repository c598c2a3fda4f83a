"""Graph and co-occurrence analyses of products, categories and accounts in the clickstream."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.mentions import baskets
from shoptrail.functions.text import comma_join
from shoptrail.operators.communities import find_communities
from shoptrail.operators.graph import add_reverse_edges, connected_components
from shoptrail.operators.itemsets import find_frequent_itemsets, top_cooccurring_items
from shoptrail.operators.ordered import with_window_features, previous
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.operators.walks import pagerank
from shoptrail.runtime import materialize
from shoptrail.sources.actions import (
    find_hot_sessions,
    filter_valid_session_actions,
    filter_has_session,
    filter_has_user,
)


def product_transitions(actions: DataFrame) -> DataFrame:
    """Count a session's consecutive clicks on different products as ``source, target, weight``."""
    click_actions = actions.filter(F.col("click_product_id").isNotNull())
    clicks = filter_valid_session_actions(click_actions).selectExpr(
        "session_id", "action_time", "click_product_id AS target"
    )
    return (
        with_window_features(
            clicks,
            find_hot_sessions(click_actions),
            ["action_time", "target"],
            source=previous("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def product_pagerank(actions: DataFrame) -> DataFrame:
    """Compute each product's PageRank and weighted in-degree in the click transition graph."""
    edges = materialize(product_transitions(actions))
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = pagerank(edges).join(in_degrees, "node", "left")
    return scores.selectExpr(
        "node AS product_id", "coalesce(moves_in, 0) AS moves_in", "score"
    )


def product_communities(actions: DataFrame) -> DataFrame:
    """Detect communities of products that are browsed together, without using the catalogue."""
    edges = materialize(product_transitions(actions))
    degrees = (
        add_reverse_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight"))
    )
    return degrees.join(find_communities(edges), "node").toDF(
        "product_id", "moves", "community_id"
    )


def linked_accounts(actions: DataFrame) -> DataFrame:
    """Find connected components of accounts that share sessions, such as households or bot farms.

    Linking each account only to its session's smallest user id avoids generating all pairs.
    """
    signed_in = filter_has_session(filter_has_user(actions))
    session_users = materialize(signed_in.select("session_id", "user_id").distinct())
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = skew_join(
        session_users, shared_sessions, HotKeys(session_users, "session_id")
    )
    components = connected_components(edges.selectExpr("user_id AS source", "target"))
    component_sizes = components.groupBy("component").count()
    groups = skew_join(components, component_sizes, HotKeys(components, "component"))
    accounts = session_users.selectExpr("user_id AS node").distinct()
    return accounts.join(groups, "node", "left").selectExpr(
        "node AS user_id",
        "coalesce(component, node) AS group_id",
        "coalesce(`count`, 1) AS group_size",
    )


def products_ordered_together(
    actions: DataFrame, k: int = 3, min_count: int = 2
) -> DataFrame:
    """Return, for each product, the ``k`` products that most often appear in the same order."""
    cooccurrences = top_cooccurring_items(
        baskets(actions, "order_product_ids"), k, min_count
    )
    return cooccurrences.toDF(
        "product_id", "rank", "other_product_id", "baskets_together", "lift"
    )


def frequent_category_sets(
    actions: DataFrame, min_support: Fraction = Fraction(2, 1000), min_count: int = 3
) -> DataFrame:
    """Find frequent category itemsets in orders that meet both ``min_support`` and ``min_count``."""
    return find_frequent_itemsets(
        baskets(actions, "order_category_ids"), min_support, min_count
    ).select(
        comma_join("items").alias("category_ids"),
        F.size("items").cast("bigint").alias("set_size"),
        "baskets",
        "support",
    )
