"""Deterministic sampling by key hash, unaffected by row order and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div
from shoptrail.operators.digests import row_hash
from shoptrail.operators.ranking import top_k

_PREFIX_DIGITS = 12


def sampling_hash(key: str, seed: int) -> Column:
    """Return the hexadecimal MD5 of ``<seed>:<key>``. Keys with the lowest hashes are sampled."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_keys(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for about ``fraction`` of the keys, using a filter that needs no shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction {fraction} is not between 0 and 1")
    if fraction == 1:
        return df.filter(F.col(key).isNotNull())
    hash_threshold = f"{int(fraction * 16**_PREFIX_DIGITS):0{_PREFIX_DIGITS}x}"
    return df.filter(sampling_hash(key, seed) < hash_threshold)


def with_hour(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns(
        {"day": F.to_date(time_col), "hour": F.hour(time_col).cast("bigint")}
    )


def count_per_hour(df: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``day, hour, count`` for each hour of ``time_col``, within each ``by`` group."""
    return with_hour(df, time_col).groupBy(*by, "day", "hour").count()


def allocate_hourly_quotas(
    hourly_counts: DataFrame, budget: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each hour's ``quota`` to the output of ``count_per_hour``.

    The budget is split equally across days, then across each day's hours in proportion to their
    counts. Both divisions round down, so the quotas usually total less than the budget.
    The windows process only one row per calendar hour.
    """
    num_days = F.size(F.collect_set("day").over(Window.partitionBy(*by)))
    daily_total = F.sum("count").over(Window.partitionBy(*by, "day"))
    hourly_share = floor_div(
        F.col("count") * floor_div(F.lit(budget), num_days), daily_total
    )
    return hourly_counts.withColumn("quota", F.least(hourly_share, F.col("count")))


def sample_by_hour(
    df: DataFrame,
    key: str,
    time_col: str,
    budget: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample exactly each hour's quota of rows, without replacement. ``key`` must be unique."""
    stratum_cols = [*by, "day", "hour"]
    quotas = allocate_hourly_quotas(count_per_hour(df, time_col, by), budget, by)
    # No quota exceeds the budget, so this limit is safe and prunes busy hours early.
    hashed_df = with_hour(df, time_col).withColumn("_lot", sampling_hash(key, seed))
    ranked_df = top_k(hashed_df, budget, ["_lot", key], by=stratum_cols)
    candidates = ranked_df.join(quotas.select(*stratum_cols, "quota"), stratum_cols)
    return candidates.filter(F.col("rank") <= F.col("quota")).select(*df.columns)


def priority_sample(
    df: DataFrame, keys: Sequence[str], weight: Column, size: int, seed: int
) -> DataFrame:
    """Return a weighted sample of ``size`` rows, with the ``estimated_weight`` each represents.

    This is priority sampling (Duffield, Lund and Thorup, 2007). A row's priority is its weight
    divided by a uniform random value. The highest excluded priority is the threshold to which
    smaller weights are raised, so any group's estimates sum to its true weight in expectation.

    ``keys`` must uniquely identify a row. Rows without a positive weight are never sampled. If all
    other rows are, the estimates are exact. Each task emits only its top ``size + 1`` priorities.
    """
    if size < 1:
        raise ValueError("a sample needs at least one row")
    uniform_hash = F.shiftrightunsigned(
        row_hash(df.select(*keys), F.lit(seed).cast("bigint")), 11
    )
    priority = F.col("_weight") * 2**53 / (uniform_hash + 1)
    has_positive_weight = F.col("_weight") > 0
    candidates = df.withColumn("_weight", weight.cast("double")).filter(
        has_positive_weight
    )
    order = [F.desc("_priority"), *keys]
    top_candidates = (
        candidates.withColumn("_priority", priority).orderBy(*order).limit(size + 1)
    )
    priority_window = Window.orderBy(*order)
    unbounded_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    estimate = F.greatest(
        "_weight", F.nth_value("_priority", size + 1).over(unbounded_window)
    )
    return (
        top_candidates.withColumns(
            {
                "estimated_weight": estimate,
                "_place": F.row_number().over(priority_window),
            }
        )
        .filter(F.col("_place") <= size)
        .drop("_weight", "_priority", "_place")
    )
