"""User retention, engagement and customer value metrics.

Per-user window functions run over distinct days, so even the most active user contributes at most
one row per calendar day to a window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.user_rankings import (
    is_purchase,
    filter_by_action_type,
    filter_since_registration,
    total_spend,
)
from shoptrail.functions.times import seconds_between
from shoptrail.operators.ranking import with_quantile_grades
from shoptrail.operators.skew import skew_join
from shoptrail.period import Period
from shoptrail.sources.actions import (
    find_hot_users,
    is_action_kind,
    filter_valid_session_actions,
    parse_time_column,
    filter_valid_time,
    filter_by_time_period,
    filter_has_user,
)
from shoptrail.sources.schemas import PURCHASE

BROWSING_COUNT_COLUMNS = (
    "sessions",
    "search_count",
    "click_count",
    "order_count",
    "pay_count",
)


def time_since_registration(user_log: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compute seconds since registration for each log row, or null if either time is unknown."""
    events = user_log.select(
        "log_id", "user_id", parse_time_column(user_log).alias("action_time")
    )
    registration_times = registrations.select(
        "user_id", parse_time_column(registrations, "regist_time").alias("regist_time")
    )
    gap_seconds = seconds_between("regist_time", "action_time")
    return skew_join(
        events, registration_times, find_hot_users(user_log), "left"
    ).select(
        *events.columns,
        "regist_time",
        gap_seconds.alias("gap_seconds"),
        (gap_seconds < 0).alias("is_before"),
        (gap_seconds > 0).alias("is_after"),
    )


def cohort_retention(user_log: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compute retention and spend for each weekly cohort, by weeks since registration."""
    cohort_week = F.trunc("regist_time", "week").alias("cohort_week")
    cohort_sizes = (
        filter_valid_time(registrations, "regist_time").groupBy(cohort_week).count()
    )
    weekly_activity = (
        filter_since_registration(user_log, registrations)
        .groupBy(cohort_week, F.floor(F.col("life_day") / 7).alias("week_number"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            total_spend().alias("spend"),
        )
    )
    return weekly_activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        F.col("count").alias("cohort_users"),
        "active_users",
        (F.col("active_users") / F.col("count")).alias("retention"),
        F.col("spend").cast("double"),
    )


def active_days(user_log: DataFrame) -> DataFrame:
    """Return distinct ``user_id, day`` rows with ``since``, the days since the last active day."""
    user_days = (
        filter_valid_time(filter_has_user(user_log))
        .select("user_id", F.to_date("action_time").alias("day"))
        .distinct()
    )
    previous_active_day = F.lag("day").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    return user_days.withColumn("since", F.datediff("day", previous_active_day))


def rolling_active_users(
    user_log: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users over trailing windows ending on each day with activity.

    ``window_sizes`` are in days. For each size, a user's active day emits a +1 delta on the first
    day not already covered by their previous activity, and a -1 delta when it leaves the window. A
    running sum by date then gives the counts, using two deltas per active day for any window size.
    """
    day = F.col("day")
    days_since_previous = F.col("since")
    # Pre-aggregate users with the same active day and preceding gap, as they emit identical deltas.
    gap_counts = active_days(user_log).groupBy("day", "since").count()
    deltas = [
        F.struct(
            day,
            F.lit(0).alias("span"),
            days_since_previous.isNull().cast("int").alias("step"),
        )
    ]
    for window_size in window_sizes:
        overlap_days = F.greatest(window_size - days_since_previous, F.lit(0))
        for offset, delta in ((overlap_days, 1), (F.lit(window_size), -1)):
            effective_date = F.date_add(day, offset).alias("day")
            deltas.append(
                F.struct(
                    effective_date,
                    F.lit(window_size).alias("span"),
                    F.lit(delta).alias("step"),
                )
            )

    def sum_deltas(window_size: int):
        return F.sum(
            F.when(F.col("span") == window_size, F.col("step") * F.col("count"))
        )

    cumulative_window = Window.orderBy("day")
    daily_counts = (
        gap_counts.select("count", F.inline(F.array(*deltas)))
        .groupBy("day")
        .agg(
            *[
                F.sum(sum_deltas(size)).over(cumulative_window).alias(f"active_{size}d")
                for size in window_sizes
            ],
            sum_deltas(0).alias("first_seen_users"),
        )
    )
    return daily_counts.filter(F.col("first_seen_users").isNotNull())


def activity_streaks(user_log: DataFrame) -> DataFrame:
    """Return each user's active day count, longest streak (earliest if tied) and longest gap."""
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        active_days(user_log)
        .withColumn("run", F.date_sub("day", row_num))
        .groupBy("user_id", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("since").alias("since"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("streak_start"),
        F.coalesce(F.max("since") - 1, F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def rfm_scores(user_log: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) by quantile among buyers."""
    buyers = (
        filter_valid_time(filter_has_user(filter_by_action_type(user_log, PURCHASE)))
        .groupBy("user_id")
        .agg(
            F.unix_seconds(F.max("action_time")).alias("last_purchase"),
            F.count("*").alias("purchases"),
            total_spend().alias("spend"),
        )
    )
    score_columns = {
        "recency_score": "last_purchase",
        "frequency_score": "purchases",
        "spend_score": "spend",
    }
    return with_quantile_grades(buyers, score_columns, num_quantiles).withColumns(
        {
            "last_purchase": F.timestamp_seconds("last_purchase"),
            "spend": F.col("spend").cast("double"),
        }
    )


def browsing_totals(actions: DataFrame) -> DataFrame:
    """Return each user's session, search, click, order and payment counts and last action time."""
    action_kinds = ("search", "click", "order", "pay")
    return (
        filter_valid_session_actions(filter_has_user(actions))
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            *[
                F.count_if(is_action_kind(kind)).alias(f"{kind}_count")
                for kind in action_kinds
            ],
            F.max("action_time").alias("last_action"),
        )
    )


def behavior_profiles(
    users: DataFrame, actions: DataFrame, user_log: DataFrame
) -> DataFrame:
    """Return browsing totals, most clicked category and spend for each user, even if inactive."""
    top_categories = (
        filter_valid_session_actions(
            filter_has_user(actions).filter(is_action_kind("click"))
        )
        .groupBy("user_id", F.col("click_category_id").alias("category"))
        .count()
        .groupBy("user_id")
        .agg(
            F.min_by("category", F.struct(-F.col("count"), "category")).alias(
                "top_category_id"
            )
        )
    )
    user_spend = (
        filter_by_action_type(user_log, PURCHASE)
        .groupBy("user_id")
        .agg(total_spend().alias("spend"))
    )
    profiles = users.select("user_id")
    for user_metrics in (browsing_totals(actions), top_categories, user_spend):
        profiles = profiles.join(user_metrics, "user_id", "left")
    return profiles.select(
        "user_id",
        *BROWSING_COUNT_COLUMNS,
        "top_category_id",
        "last_action",
        F.col("spend").cast("double"),
    ).fillna(0, [*BROWSING_COUNT_COLUMNS, "spend"])


def first_purchase_curve(
    user_log: DataFrame, registrations: DataFrame, period: Period
) -> DataFrame:
    """Estimate each monthly cohort's cumulative first-purchase rate by days since registration.

    Uses the Kaplan-Meier estimator. Users with no purchase by the end of the period are
    right-censored: they count as at risk through that day and are excluded afterwards.
    """
    users = filter_by_time_period(registrations, period, "regist_time")
    purchases = filter_since_registration(
        filter_by_time_period(user_log.filter(is_purchase()), period), users
    )
    first_purchases = purchases.groupBy("user_id").agg(
        F.min("life_day").alias("bought_on")
    )
    days_observed = F.datediff(F.lit(period.end), "regist_time")
    daily_counts = (
        users.join(first_purchases, "user_id", "left")
        .groupBy(
            F.trunc("regist_time", "month").alias("cohort_month"),
            F.coalesce("bought_on", days_observed).cast("bigint").alias("day_number"),
        )
        .agg(F.count("*").alias("users"), F.count("bought_on").alias("buyers"))
    )
    cohort_window = Window.partitionBy("cohort_month")
    users_at_risk = F.sum("users").over(cohort_window.orderBy(F.desc("day_number")))
    survival_probability = F.product(1 - F.col("buyers") / F.col("users_at_risk"))
    return daily_counts.withColumn("users_at_risk", users_at_risk).select(
        "cohort_month",
        "day_number",
        "users_at_risk",
        "buyers",
        (F.col("users") - F.col("buyers")).alias("censored_users"),
        (1 - survival_probability.over(cohort_window.orderBy("day_number"))).alias(
            "bought_share"
        ),
    )
