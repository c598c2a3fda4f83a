"""Recommend products based on a user's category affinity and product popularity per category.

A product's score for a user is ``fans * (taste / category fans + prior / all fans)``, where
``fans`` is the product's distinct user count and ``taste`` is the number of distinct products the
user clicked in its category. The score is proportional to the click probability if the user picks
a category by affinity, smoothed toward the global distribution, and then a product by popularity.

The ranking within a category is the same for all users. The exact top ``k`` is therefore among the
top ``k + taste`` products of the user's categories and of the global ranking, which avoids a cross
join between users and the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import start_of_day
from shoptrail.operators.ordered import rows_before, scan_in_slices
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize, materialize_with_metrics
from shoptrail.sources.actions import filter_valid_time, filter_has_user

PRIOR_CLICKS = 5.0
_GLOBAL_CATEGORY = "all"
_NO_CATEGORY = "none"
_RANKS_PER_BLOCK = 16


def get_training_clicks(
    actions: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return each distinct ``user_id, product_id`` clicked before ``cutoff``, with its category."""
    clicks = filter_has_user(actions).withColumnRenamed(
        "click_product_id", "product_id"
    )
    clicks = clicks.filter(F.col("product_id").isNotNull())
    user_products = (
        filter_valid_time(clicks)
        .filter(F.col("action_time") < start_of_day(cutoff))
        .groupBy("user_id", "product_id")
        .agg(F.min("click_category_id").alias("category"))
    )
    product_ids = products.select("product_id")
    return skew_join(
        user_products, product_ids, HotKeys(clicks, "product_id"), "left_semi"
    )


def recommend(clicks: DataFrame, k: int = 10) -> DataFrame:
    """Return ``user_id, rank, product_id, score`` for each user's top ``k`` unclicked products."""
    clicks, metrics = materialize_with_metrics(clicks, fans=F.count("*"))
    catalogue = materialize(_build_product_catalogue(clicks))
    # Rank every product twice: within its own category and globally.
    category_and_global = F.explode(F.array("shelf", F.lit(_GLOBAL_CATEGORY)))
    category_products = catalogue.withColumn("shelf", category_and_global).withColumn(
        "by_fans", -F.col("fans")
    )
    product_ranks = scan_in_slices(
        category_products,
        ["shelf"],
        ["by_fans", "product_id"],
        {"place": rows_before()},
    )
    product_ranks = product_ranks.withColumn(
        "block", F.expr(f"place div {_RANKS_PER_BLOCK}")
    )

    category_popularity = materialize(
        catalogue.groupBy("shelf").agg(F.sum("fans").alias("shelf_fans"))
    )
    affinity = F.coalesce(F.col("taste") / F.col("shelf_fans"), F.lit(0.0))
    user_category_counts = materialize(
        skew_join(clicks, catalogue, HotKeys(clicks, "product_id"))
        .withColumn("shelf", category_and_global)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("taste"))
    )
    candidate_blocks = materialize(
        skew_join(
            user_category_counts,
            category_popularity,
            HotKeys(user_category_counts, "shelf"),
            "left",
        )
        .withColumn("weight", affinity + PRIOR_CLICKS / max(metrics["fans"], 1))
        .withColumn(
            "block",
            F.expr(f"explode(sequence(0, (taste + {k}) div {_RANKS_PER_BLOCK}))"),
        )
    )
    candidates = (
        skew_join(
            candidate_blocks, product_ranks, HotKeys(candidate_blocks, "shelf", "block")
        )
        .filter(F.col("place") < F.col("taste") + k)
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("fans") * F.col("weight")).alias("score"))
        .join(clicks, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_k(candidates, k, [F.desc("score"), "product_id"], by=["user_id"])
    return top_products.select("user_id", "rank", "product_id", "score")


def _build_product_catalogue(clicks: DataFrame) -> DataFrame:
    """Return each product's user count (``fans``) and most common click category (``shelf``)."""
    top_category = F.max_by("category", F.struct("count", "category")).cast("string")
    return (
        clicks.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("fans"),
            F.coalesce(top_category, F.lit(_NO_CATEGORY)).alias("shelf"),
        )
    )
