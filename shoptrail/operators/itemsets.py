"""Frequent itemsets and co-occurrence. A basket is a row whose ``items`` are sorted, distinct ids."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MAX_SMALL_BASKET_SIZE = 32
_CLASSES_PER_BLOCK = 256


def find_frequent_itemsets(
    baskets: DataFrame, min_support: Fraction, min_count: int
) -> DataFrame:
    """Return ``items, baskets, support`` for itemsets that meet both thresholds, compared exactly."""
    baskets, metrics = materialize_with_metrics(baskets, count=F.count("*"))
    basket_count = metrics["count"]
    required_count = max(min_count, math.ceil(basket_count * min_support), 1)
    if required_count > basket_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # FP-growth takes the ceiling of a floating-point product; subtract 0.5 to avoid rounding errors.
        fp_growth = FPGrowth(
            minSupport=(required_count - 0.5) / basket_count,
            numPartitions=get_shuffle_partitions(baskets.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def top_cooccurring_items(
    baskets: DataFrame,
    k: int,
    min_pair_count: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return ``item, rank, partner, together, lift`` for each item's top ``k`` co-occurring items.

    The result is exact, and ties go to the smaller partner id. Items in too few baskets to have a
    partner are pruned first, and identical baskets are deduplicated and weighted. Only baskets of
    at most ``max_small_basket_size`` items are exploded into pairs, which keeps that work linear in
    the input. See ``_add_large_baskets`` for larger baskets.
    """
    distinct_baskets, metrics = materialize_with_metrics(
        baskets.groupBy("items")
        .agg(F.count("*").alias("weight"))
        .withColumn("basket", F.monotonically_increasing_id()),
        count=F.sum("weight"),
    )
    basket_items = distinct_baskets.select(
        "basket", "weight", F.explode("items").alias("item")
    )
    item_counts = materialize(
        basket_items.groupBy("item")
        .agg(F.sum("weight").alias("item_baskets"))
        .filter(F.col("item_baskets") >= min_pair_count)
    )
    hot_items = HotKeys(basket_items, "item")
    pruned_baskets = materialize(
        skew_join(basket_items, item_counts, hot_items, "left_semi")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )
    is_small = F.size("items") <= max_small_basket_size
    small_pairs = materialize(
        pruned_baskets.filter(is_small)
        .withColumn("item", F.explode("items"))
        .withColumn("partner", F.explode("items"))
        .filter(F.col("item") != F.col("partner"))
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("together"))
    )
    pairs = _add_large_baskets(
        small_pairs, pruned_baskets.filter(~is_small), hot_items, k
    )
    frequent_pairs = pairs.filter(F.col("together") >= min_pair_count)
    top_pairs = materialize(
        top_k(frequent_pairs, k, [F.desc("together"), "partner"], by=["item"])
    )

    partner_support = F.col("partner_baskets") / F.lit(metrics["count"])
    lift = F.col("together") / F.col("item_baskets") / partner_support
    return (
        skew_join(
            top_pairs,
            item_counts.toDF("partner", "partner_baskets"),
            HotKeys(top_pairs, "partner"),
        )
        .join(item_counts, "item")
        .select("item", "rank", "partner", "together", lift.alias("lift"))
    )


def _add_large_baskets(
    small_pairs: DataFrame, large_baskets: DataFrame, hot_items: HotKeys, k: int
) -> DataFrame:
    """Add large-basket counts to ``small_pairs``, plus other pairs that could reach the top ``k``.

    Items that occur in exactly the same large baskets form an equivalence class, and co-occurrence
    is counted between classes; a huge basket that overlaps no other is a single class. Among items
    that share no small basket with a given item, members of the same class tie, so only the
    smallest ``k + 1`` members of its top ``k + 1`` classes are candidates. The extra one accounts
    for the item itself.
    """
    basket_items = large_baskets.select(
        F.md5(F.col("items").cast("string")).alias("basket"),
        F.ceil(F.size("items") / _CLASSES_PER_BLOCK).alias("blocks"),
        "weight",
        "items",
    ).withColumn("item", F.explode("items"))
    # Identify an item's class by a 128-bit fingerprint of its baskets, to avoid collecting them.
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(n), "basket")).alias(f"half{n}") for n in (0, 1)
    ]
    item_classes = materialize(
        basket_items.groupBy("item").agg(F.struct(*fingerprint).alias("class"))
    )
    smallest_members = top_k(item_classes, k + 1, ["item"], by=["class"])
    representatives = smallest_members.filter("rank = 1")
    basket_classes = materialize(
        skew_join(basket_items.drop("items"), representatives, hot_items)
    )
    classified_pairs = skew_join(
        small_pairs, item_classes, HotKeys(small_pairs, "item")
    )
    classified_pairs = materialize(
        skew_join(
            classified_pairs,
            item_classes.toDF("partner", "other"),
            HotKeys(small_pairs, "partner"),
        )
    )

    # Salt the self-join by block to spread the classes of one basket over several tasks.
    salted_df = basket_classes.selectExpr(
        "basket", "pmod(xxhash64(item), blocks) AS block", "class", "weight"
    )
    replicated_df = basket_classes.selectExpr(
        "basket",
        "explode(sequence(0, blocks - 1)) AS block",
        "class AS other",
        "item AS first",
    )
    # Materialize only the class pairs that are top-k candidates or needed by a small-basket pair.
    required_class_pairs = (
        classified_pairs.select("class", "other")
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    class_rank = F.row_number().over(
        Window.partitionBy("class").orderBy(F.desc("in_large"), "first")
    )
    class_pairs = materialize(
        salted_df.join(replicated_df, ["basket", "block"])
        .groupBy("class", "other")
        .agg(F.sum("weight").alias("in_large"), F.min("first").alias("first"))
        .join(required_class_pairs, ["class", "other"], "left")
        .withColumn("can_rank", class_rank <= k + 1)
        .filter("can_rank OR asked")
    )

    combined_counts = skew_join(
        classified_pairs, class_pairs, HotKeys(classified_pairs, "class", "other")
    )
    combined_counts = combined_counts.selectExpr(
        "item", "partner", "together + in_large AS together"
    )
    top_class_pairs = class_pairs.filter("can_rank")
    class_members = smallest_members.selectExpr("item AS partner", "class AS other")
    candidate_partners = materialize(
        skew_join(top_class_pairs, class_members, HotKeys(top_class_pairs, "other"))
    )
    candidate_pairs = (
        skew_join(item_classes, candidate_partners, HotKeys(item_classes, "class"))
        .filter(F.col("item") != F.col("partner"))
        .selectExpr("item", "partner", "in_large AS together")
    )
    return (
        small_pairs.unionByName(combined_counts)
        .unionByName(candidate_pairs)
        .groupBy("item", "partner")
        .agg(F.max("together").alias("together"))
    )
