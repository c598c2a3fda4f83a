"""Predict which of a month's active users will churn in the following month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.user_rankings import is_purchase
from shoptrail.functions.times import start_of_day
from shoptrail.models import classifier
from shoptrail.period import Period
from shoptrail.sources.actions import (
    filter_valid_time,
    filter_by_time_period,
    filter_has_user,
)

_FEATURES = (
    "volume",
    "active_days",
    "purchases",
    "earlier_volume",
    "absence",
    "tenure",
    "is_new",
)


def build_monthly_examples(
    actions: DataFrame, registrations: DataFrame, month: Period
) -> DataFrame:
    """Return ``actions``, month-end features and ``churned`` for each user active in ``month``."""
    prev_month = month.month_before()
    next_month = month.month_after()
    in_month = month.holds_time("action_time")
    active_date = F.when(in_month, F.to_date("action_time"))
    month_end = start_of_day(month.end)
    activity = (
        filter_by_time_period(
            filter_has_user(actions), Period(prev_month.start, next_month.end)
        )
        .groupBy("user_id")
        .agg(
            F.count(active_date).alias("actions"),
            (~F.bool_or(next_month.holds_time("action_time"))).alias("churned"),
            F.log1p(F.count(active_date)).alias("volume"),
            F.log1p(F.count_distinct(active_date)).alias("active_days"),
            F.log1p(F.count_if(in_month & is_purchase())).alias("purchases"),
            F.log1p(F.count_if(prev_month.holds_time("action_time"))).alias(
                "earlier_volume"
            ),
            F.datediff(month_end, F.max(active_date)).alias("absence"),
        )
        .filter(F.col("actions") > 0)
    )
    tenure_days = F.datediff(month_end, "regist_time")
    registered_users = filter_valid_time(registrations, "regist_time").filter(
        tenure_days >= 0
    )
    tenure_features = registered_users.select(
        "user_id",
        F.log1p(tenure_days).alias("tenure"),
        (tenure_days < month.day_count).cast("int").alias("is_new"),
    )
    return activity.join(tenure_features, "user_id", "left")


def train_and_score(
    actions: DataFrame, registrations: DataFrame, month: Period, model_dir: str
) -> DataFrame:
    """Train on the previous month, whose labels are known when ``month`` ends, and score ``month``.

    No data after ``month`` leaks into ``probability``; ``churned`` is included for evaluation.
    """
    train_df = build_monthly_examples(actions, registrations, month.month_before())
    model = classifier.train(train_df, "churned", _FEATURES)
    model_path = files.write_version(actions.sparkSession, model_dir, model.save)
    scored = classifier.score(
        build_monthly_examples(actions, registrations, month), model_path
    )
    return scored.select("user_id", "actions", "churned", "probability")
