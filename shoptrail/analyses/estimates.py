"""Sketch-based estimates with known error bounds, using one scan and a shuffle of small sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import summarize
from shoptrail.period import Period
from shoptrail.runtime import materialize_with_metrics, get_shuffle_partitions
from shoptrail.sources.actions import is_action_kind, filter_valid_time, filter_has_user

# 2^14 registers take at most 8 KB and have a standard error of 0.8%.
_VISITOR_SKETCH_BITS = 14
# 2^13 hashes take about 100 KB and have a standard error of 1.1%.
_AUDIENCE_SKETCH_BITS = 13
_AUDIENCES_PER_TILE = 256
_QUANTILE_ACCURACY = 2000
_KEYWORD_MERGE_GROUPS = 64


def visitor_sketches(actions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per day and page, as ``day, page_id, sketch``."""
    views = filter_valid_time(
        filter_has_user(actions).filter(F.col("page_id").isNotNull())
    )
    return views.groupBy(F.to_date("action_time").alias("day"), "page_id").agg(
        F.hll_sketch_agg("user_id", _VISITOR_SKETCH_BITS).alias("sketch")
    )


def estimate_visitors(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct ``users`` per page in ``period``, using only ``visitor_sketches``."""
    users = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.filter(period.holds_date("day"))
        .groupBy("page_id")
        .agg(users.alias("users"))
    )


def trailing_visitors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per stored day and page, for that day and the trailing ``days``."""
    day_offset = F.col("age")
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", day_offset).alias("day"), "page_id")
        .agg(
            F.max(F.when(day_offset == 0, F.hll_sketch_estimate("sketch"))).alias(
                "users_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"users_{days}d"),
        )
        .filter(F.col("users_1d").isNotNull())
    )


def session_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of session duration and action count, within 0.05% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    metrics = ("visit_length", "step_length")
    daily_stats = (
        summarize(actions)
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.count("*").alias("sessions"),
            *[
                F.percentile_approx(m, fractions, _QUANTILE_ACCURACY).alias(m)
                for m in metrics
            ],
        )
        .withColumn("percent", F.lit(list(percentiles)).cast("array<bigint>"))
    )
    exploded = daily_stats.select(
        "day", "sessions", F.inline(F.arrays_zip("percent", *metrics))
    )
    return exploded.select("day", "percent", "sessions", *metrics)


def frequent_keywords(actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every keyword above ``min_share`` of all searches, and none below half that share.

    A frequent-items sketch bounds memory regardless of keyword cardinality. Its count error is at
    most 3.5 / ``max_tracked`` of all searches, which is under a fifth of ``min_share``.
    """
    max_tracked = int(20 / min_share)
    max_results = int(2 / min_share)
    # Merge in two stages so that no single task has to merge every input partition's sketch.
    merge_group = F.spark_partition_id() % _KEYWORD_MERGE_GROUPS
    partial_sketches = (
        actions.filter(is_action_kind("search"))
        .select("search_keyword", merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(search_keyword, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("searches"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no row.
    merged = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("searches").alias("total_searches"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))", "total_searches"
        )
        .toDF("search_keyword", "estimated_searches", "total_searches")
        .filter(
            F.col("estimated_searches") >= F.col("total_searches") * (0.75 * min_share)
        )
    )


def audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the audience union size and Jaccard similarity for each pair of clicked categories.

    Each category is aggregated into one theta sketch, so the self-join is on sketches, not users.
    The pair matrix is split into tiles so that a sketch is shuffled once per tile, not per pair.
    """
    sketches, metrics = materialize_with_metrics(
        filter_has_user(actions.filter(is_action_kind("click")))
        .groupBy(F.col("click_category_id").alias("category"))
        .agg(F.theta_sketch_agg("user_id", _AUDIENCE_SKETCH_BITS).alias("audience")),
        categories=F.count("*"),
    )
    # Use enough tiles to occupy every partition and to limit the number of sketches per tile.
    min_grid_size = math.isqrt(2 * get_shuffle_partitions(actions.sparkSession))
    grid_size = max(
        min_grid_size, math.ceil(metrics["categories"] / _AUDIENCES_PER_TILE)
    )
    audiences = sketches.withColumn(
        "own", F.pmod(F.hash("category"), F.lit(grid_size))
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))))
    left = audiences.toDF("category_a", "audience_a", "tile_row", "tile_column")
    right = audiences.toDF("category_b", "audience_b", "tile_column", "tile_row")
    tile_keys = ["tile_row", "tile_column"]
    repartitioned = left.repartition(
        get_shuffle_partitions(actions.sparkSession), *tile_keys
    )
    pairs = repartitioned.join(right, tile_keys).filter("category_a < category_b")
    union = F.theta_union("audience_a", "audience_b", _AUDIENCE_SKETCH_BITS)
    union_size = F.theta_sketch_estimate(union).alias("either_users")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    estimates = pairs.select(
        "category_a", "category_b", union_size, intersection_size.alias("both")
    )
    return estimates.withColumn(
        "overlap", F.expr("least(`both` / either_users, 1D)")
    ).drop("both")
