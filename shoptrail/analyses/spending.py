"""Point-in-time spend history for sessions, and weighted audit samples of purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import summarize
from shoptrail.analyses.user_rankings import is_purchase, total_spend
from shoptrail.functions.numbers import is_valid_amount
from shoptrail.operators.ordered import (
    with_window_features,
    preceding_max,
    preceding_sum,
)
from shoptrail.operators.sampling import priority_sample
from shoptrail.runtime import materialize
from shoptrail.sources.actions import find_hot_users, filter_valid_time, filter_has_user
from shoptrail.sources.schemas import PURCHASE, VISIT

AUDIT_SAMPLE_SIZE = 1000
AUDIT_SEED = 9
RECENT_SECONDS = 30 * 86_400

_PURCHASE_COLUMNS = ("log_id", "user_id", "action_time")


def audit_sample(
    user_log: DataFrame, size: int = AUDIT_SAMPLE_SIZE, seed: int = AUDIT_SEED
) -> DataFrame:
    """Draw a deterministic sample of purchases, including refunds, weighted by absolute amount.

    Rows with the same log ID, user and timestamp form one purchase, and ``amount`` is their sum.
    Summing ``estimated_spend`` over any group in the sample gives an unbiased estimate of that
    group's spend.
    """
    purchases = (
        filter_valid_time(
            user_log.filter(is_purchase() & is_valid_amount("purchase_money"))
        )
        .groupBy(*_PURCHASE_COLUMNS)
        .agg(total_spend().cast("double").alias("amount"))
    )
    return merge_samples(
        purchases.withColumn("estimated_spend", F.col("amount")), size, seed
    )


def merge_samples(
    samples: DataFrame, size: int = AUDIT_SAMPLE_SIZE, seed: int = AUDIT_SEED
) -> DataFrame:
    """Merge per-period samples into the exact ``audit_sample`` of the combined periods.

    The periods must not overlap, and each sample must use the same ``seed`` and at least this
    ``size``. Stored daily samples can thus be rolled up by month or year without rereading the log.
    """
    sampled = priority_sample(samples, _PURCHASE_COLUMNS, F.abs("amount"), size, seed)
    # If all sampled rows come from one period, its original threshold may exceed the merged one.
    estimate = F.signum("amount") * F.greatest(
        "estimated_weight", F.abs("estimated_spend")
    )
    return sampled.select(
        *_PURCHASE_COLUMNS, "amount", estimate.alias("estimated_spend")
    )


def estimate_spend(sample: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the sample count (``drawn``), ``estimated_spend`` and ``standard_error`` per group.

    Per-purchase estimates are uncorrelated for sample sizes of two or more, so their variances are
    additive. The standard error is 0 if every purchase was sampled, and is unreliable for groups
    with few sampled purchases.
    """
    estimate = F.col("estimated_spend")
    return sample.groupBy(*group_cols).agg(
        F.count("*").alias("drawn"),
        F.sum(estimate).alias("estimated_spend"),
        F.sqrt(F.sum(estimate * (estimate - F.col("amount")))).alias("standard_error"),
    )


def sessions_with_history(actions: DataFrame, user_log: DataFrame) -> DataFrame:
    """Return each session with its user's 30-day visit count and lifetime purchase history.

    Only log events strictly before the session start count. To avoid a range join, sessions and log
    events are unioned into a per-user timeline, and each session takes the running totals at its
    position. Each visit is offset by a -1 delta after 30 days. Anonymous sessions have no history.
    """
    deltas = (
        filter_valid_time(
            filter_has_user(user_log).filter(F.col("action_type").isin(VISIT, PURCHASE))
        )
        .withColumn(
            "visit",
            F.explode(F.when(is_purchase(), F.lit([0])).otherwise(F.lit([1, -1]))),
        )
        .withColumn("delay", F.when(F.col("visit") < 0, RECENT_SECONDS).otherwise(0))
        .groupBy(
            "user_id", (F.unix_seconds("action_time") + F.col("delay")).alias("second")
        )
        .agg(
            F.sum("visit").alias("visited"),
            F.count_if(is_purchase()).alias("bought"),
            total_spend().alias("paid"),
        )
    )
    sessions = summarize(actions).select(
        "session_id", "user_id", F.unix_seconds("start_time").alias("second")
    )
    timeline = materialize(sessions.unionByName(deltas, allowMissingColumns=True))
    user_timeline = filter_has_user(timeline)
    anonymous_sessions = timeline.filter(F.col("user_id").isNull())
    # Sessions sort before log rows in the same second: their "bought" is null, and nulls sort first.
    running_totals = with_window_features(
        user_timeline,
        find_hot_users(user_timeline),
        ["second", "bought"],
        visits_30d=preceding_sum("visited"),
        purchases=preceding_sum("bought"),
        last_purchase=preceding_max(F.when(F.col("bought") > 0, F.col("second"))),
        spend=preceding_sum("paid"),
    )
    return (
        running_totals.filter(F.col("session_id").isNotNull())
        .unionByName(anonymous_sessions, allowMissingColumns=True)
        .selectExpr(
            "session_id",
            "user_id",
            "timestamp_seconds(second) AS start_time",
            "coalesce(visits_30d, 0) AS visits_30d",
            "coalesce(purchases, 0) AS purchases",
            "timestamp_seconds(last_purchase) AS last_purchase",
            "double(coalesce(spend, 0)) AS spend",
        )
    )
