"""User reports built from the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import user_lifecycle, user_rankings
from shoptrail.functions.numbers import money
from shoptrail.period import Period
from shoptrail.plans.defaults import (
    ACTIVITY_PERIOD,
    LAST_MONTH,
    OBSERVATION_PERIOD,
    THIS_MONTH,
)
from shoptrail.sources.actions import filter_by_time_period
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    PURCHASE,
    REGISTRATIONS,
    USERS,
    VISIT,
)
from shoptrail.sources.tables import read_table, read_tables


def _read_log_and_registrations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, ACTIVITY_LOG, REGISTRATIONS)


def top_users_by_visits(
    spark: SparkSession, data_dir: str, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Return the top 10 registered users by visit count in a period."""
    return user_rankings.by_visits(
        *_read_log_and_registrations(spark, data_dir), period
    )


def top_users_by_spend(
    spark: SparkSession, data_dir: str, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Return the top 10 registered users by total spend in a period."""
    return user_rankings.by_spend(*_read_log_and_registrations(spark, data_dir), period)


def top_users_by_visit_growth(
    spark: SparkSession,
    data_dir: str,
    previous: Period = LAST_MONTH,
    current: Period = THIS_MONTH,
) -> DataFrame:
    """Return the top 10 users by period-over-period growth in visits."""
    log_df = read_table(spark, data_dir, ACTIVITY_LOG)
    return user_rankings.by_visit_growth(log_df, previous, current)


def top_users_by_spend_growth(
    spark: SparkSession,
    data_dir: str,
    previous: Period = LAST_MONTH,
    current: Period = THIS_MONTH,
) -> DataFrame:
    """Return the top 10 users by period-over-period growth in spend."""
    log_df = read_table(spark, data_dir, ACTIVITY_LOG)
    return user_rankings.by_spend_growth(log_df, previous, current)


def top_new_users_by_activity(
    spark: SparkSession, data_dir: str, period: Period = THIS_MONTH
) -> DataFrame:
    """Return the top 10 users registered in a period, by actions in their first seven days."""
    return user_rankings.new_by_activity(
        *_read_log_and_registrations(spark, data_dir), period
    )


def top_new_users_by_spend(
    spark: SparkSession, data_dir: str, period: Period = THIS_MONTH
) -> DataFrame:
    """Return the top 10 users registered in a period, by spend in their first seven days."""
    return user_rankings.new_by_spend(
        *_read_log_and_registrations(spark, data_dir), period
    )


def log_rows_of_type(
    spark: SparkSession,
    data_dir: str,
    period: Period = ACTIVITY_PERIOD,
    action_type: int = VISIT,
) -> DataFrame:
    """Return the log rows with the given action type in a period."""
    log_df = read_table(spark, data_dir, ACTIVITY_LOG)
    return filter_by_time_period(
        user_rankings.filter_by_action_type(log_df, action_type), period
    )


def both_periods(
    spark: SparkSession,
    data_dir: str,
    previous: Period = LAST_MONTH,
    current: Period = THIS_MONTH,
) -> DataFrame:
    """Return both periods' log rows, with ``sign`` -1 for ``previous`` and 1 for ``current``."""
    log_df = read_table(spark, data_dir, ACTIVITY_LOG)
    return user_rankings.with_period_sign(log_df, previous, current)


def signed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's signed contribution to its user's spend growth."""
    purchases_df = user_rankings.filter_by_action_type(
        both_periods(spark, data_dir), PURCHASE
    )
    signed_amount = (F.col("sign") * money("purchase_money")).cast("double")
    return purchases_df.select("log_id", "user_id", signed_amount.alias("change"))


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log row count and total spend for each user."""
    totals_df = user_rankings.user_totals(read_table(spark, data_dir, ACTIVITY_LOG))
    return totals_df.withColumn("spend", F.col("spend").cast("double"))


def first_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows from each user's first seven days."""
    return user_rankings.filter_first_days(
        *_read_log_and_registrations(spark, data_dir)
    )


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row with the seconds elapsed since the user registered."""
    return user_lifecycle.time_since_registration(
        *_read_log_and_registrations(spark, data_dir)
    )


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users and spend for each weekly cohort, by weeks since registration."""
    return user_lifecycle.cohort_retention(
        *_read_log_and_registrations(spark, data_dir)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for each day in the log."""
    return user_lifecycle.rolling_active_users(
        read_table(spark, data_dir, ACTIVITY_LOG)
    )


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active day count, longest streak and longest inactivity gap."""
    return user_lifecycle.activity_streaks(read_table(spark, data_dir, ACTIVITY_LOG))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return user_lifecycle.rfm_scores(read_table(spark, data_dir, ACTIVITY_LOG))


def user_behavior_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, joining clickstream metrics with spend from the activity log."""
    tables = read_tables(spark, data_dir, USERS, ACTIONS, ACTIVITY_LOG)
    return user_lifecycle.behavior_profiles(*tables)


def first_purchase_curve(
    spark: SparkSession, data_dir: str, period: Period = OBSERVATION_PERIOD
) -> DataFrame:
    """Return the Kaplan-Meier first-purchase curve per monthly cohort, censoring non-buyers."""
    return user_lifecycle.first_purchase_curve(
        *_read_log_and_registrations(spark, data_dir), period
    )
