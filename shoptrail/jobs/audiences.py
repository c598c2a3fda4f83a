"""Retargeting audiences: users with some behaviours in a category but not others, per date range.

The clickstream is read once and aggregated into a user bitmap per day, category and behaviour.
Later queries use only these bitmaps, and read only the days and behaviours they need.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.mentions import STAGES, mentions
from shoptrail.operators import bitmaps
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.period import Period
from shoptrail.runtime import materialize, scratch_scope
from shoptrail.sinks.partitions import overwrite_path_partitions
from shoptrail.sources.actions import (
    filter_valid_time,
    filter_by_time_period,
    filter_has_user,
)
from shoptrail.sources.schemas import create_empty_df

USER_SETS_SCHEMA = (
    "category_id bigint, word bigint, click bigint, order bigint, pay bigint, day date"
)

_AUDIENCE_KEYS = ("start_date", "end_date", "category_id")


@scratch_scope()
def store_days(actions: DataFrame, output: str, period: Period | None = None) -> None:
    """Write daily user bitmaps to ``<output>/user_sets``, for the period or all days with data.

    Days are derived from ``action_time``. Each day's partition is overwritten, so ``actions`` must
    contain all its rows, including late-arriving ones. Other partitions are left unchanged.
    """
    user_actions = filter_has_user(actions)
    filtered = (
        filter_by_time_period(user_actions, period)
        if period
        else filter_valid_time(user_actions)
    )
    mask = bitmaps.bit_mask("user_id")
    user_sets = (
        mentions(filtered, "category", keep=["user_id", "action_time"])
        .groupBy(
            F.to_date("action_time").alias("day"),
            "category_id",
            bitmaps.word_index("user_id"),
        )
        .agg(
            *[
                F.bit_or(F.when(F.col("stage") == s, mask).otherwise(0)).alias(s)
                for s in STAGES
            ]
        )
    )
    user_sets, days = (
        (materialize(user_sets), period.days()) if period else (user_sets, [])
    )
    overwrite_path_partitions(
        user_sets, f"{output}/user_sets", "day", days, ["category_id", "word"]
    )


def read_user_sets(spark: SparkSession, output: str) -> DataFrame:
    if not files.exists(spark, f"{output}/user_sets"):
        return create_empty_df(spark, USER_SETS_SCHEMA)
    return spark.read.schema(USER_SETS_SCHEMA).parquet(f"{output}/user_sets")


def audience_sets(
    user_sets: DataFrame,
    periods: Collection[Period],
    required: Collection[str],
    excluded: Collection[str] = (),
) -> DataFrame:
    """Return a ``users`` bitmap per period and category.

    A user is included if they have every required behaviour and no excluded one. The behaviours
    are ``click``, ``order`` and ``pay``, and may occur on any day of the period, in any order.
    """
    if not periods or not required or not {*required, *excluded} <= set(STAGES):
        raise ValueError(
            f"name a period, and require at least one of {', '.join(STAGES)}"
        )
    periods = list(dict.fromkeys(periods))
    date_ranges = [F.struct(F.lit(p.start), F.lit(p.end)) for p in periods]
    masks = [
        *map(F.bit_or, required),
        *[F.bitwise_not(F.bit_or(stage)) for stage in excluded],
    ]
    return (
        user_sets.filter(reduce(or_, [period.holds_date("day") for period in periods]))
        .select("*", F.inline(F.array(*date_ranges)).alias("start_date", "end_date"))
        .filter("day BETWEEN start_date AND end_date")
        .groupBy(*_AUDIENCE_KEYS, "word")
        .agg(reduce(lambda acc, mask: acc.bitwiseAND(mask), masks).alias("users"))
        .filter(F.col("users") != 0)
    )


def audience_sizes(audiences: DataFrame) -> DataFrame:
    """Return the ``audience_size`` of each non-empty audience from ``audience_sets``."""
    return audiences.groupBy(*_AUDIENCE_KEYS).agg(
        bitmaps.set_size("users").alias("audience_size")
    )


def audience_members(audiences: DataFrame) -> DataFrame:
    """Explode ``audience_sets`` into one row per audience and ``user_id``, with ``audience_size``."""
    audiences = materialize(audiences)
    sizes = materialize(audience_sizes(audiences))
    with_sizes = skew_join(audiences, sizes, HotKeys(audiences, *_AUDIENCE_KEYS))
    return bitmaps.members(with_sizes, "users", "user_id").select(
        *_AUDIENCE_KEYS, "user_id", "audience_size"
    )
