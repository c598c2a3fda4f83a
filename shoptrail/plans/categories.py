"""Category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import categories, sessions
from shoptrail.analyses.categories import TOP_COUNT
from shoptrail.analyses.mentions import mentions
from shoptrail.cohort import Cohort
from shoptrail.operators.buckets import with_shares
from shoptrail.period import Period
from shoptrail.plans.defaults import COHORT, REPORT_PERIOD
from shoptrail.runtime import materialize
from shoptrail.sources.actions import (
    is_action_kind,
    filter_by_load_periods,
    filter_valid_session_actions,
)
from shoptrail.sources.schemas import ACTIONS, USERS
from shoptrail.sources.tables import read_table, read_tables


def _read_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_session_actions(read_table(spark, data_dir, ACTIONS))


def _read_cohort_activity(
    spark: SparkSession, data_dir: str, period: Period, cohort: Cohort
) -> DataFrame:
    actions, users = read_tables(spark, data_dir, ACTIONS, USERS)
    return categories.select_cohort_activity(
        filter_by_load_periods(actions, period), users, cohort
    )


def _stage_counts(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    counts = categories.category_counts(
        _read_session_actions(spark, data_dir).filter(is_action_kind(stage))
    )
    return counts.select("category_id", f"{stage}_count").filter(
        F.col(f"{stage}_count") > 0
    )


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category, omitting categories with none."""
    return _stage_counts(spark, data_dir, "click")


def category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's occurrences in orders."""
    return _stage_counts(spark, data_dir, "order")


def category_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's occurrences in payments."""
    return _stage_counts(spark, data_dir, "pay")


def category_click_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total clicks, rounded to two decimal places."""
    return with_shares(category_clicks(spark, data_dir), "click_count")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories with at least one click, order or payment."""
    return (
        mentions(_read_session_actions(spark, data_dir), "category")
        .select("category_id")
        .distinct()
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category, filling missing counts with 0."""
    return categories.category_counts(_read_session_actions(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories and add conversion rates between consecutive funnel stages."""
    return categories.rank_categories(category_counts(spark, data_dir))


def categories_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories sorted by clicks, then orders, then payments."""
    return (
        category_ranking(spark, data_dir).drop("order_rate", "pay_rate").orderBy("rank")
    )


def leading_categories(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``k`` categories across all sessions."""
    return categories.top_categories(category_counts(spark, data_dir), k)


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category and session."""
    clicks = _read_session_actions(spark, data_dir).filter(is_action_kind("click"))
    return categories.session_clicks(categories.category_counts(clicks, ["session_id"]))


def leading_sessions(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``k`` sessions by click count for every category."""
    return categories.top_sessions(category_session_clicks(spark, data_dir), k)


def top_categories(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
    k: int = TOP_COUNT,
) -> DataFrame:
    """Return a cohort's top ``k`` categories by clicks, then orders, then payments."""
    return categories.top_categories(
        _read_cohort_activity(spark, data_dir, period, cohort), k
    )


def top_category_clicks(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
    k: int = TOP_COUNT,
) -> DataFrame:
    """Count a cohort's clicks per session in each of its top categories."""
    activity = materialize(_read_cohort_activity(spark, data_dir, period, cohort))
    top_k_categories = categories.top_categories(activity, k)
    return categories.session_clicks(
        categories.filter_by_categories(activity, top_k_categories, k)
    )


def top_category_sessions(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
    k: int = TOP_COUNT,
) -> DataFrame:
    """Return the top ``k`` sessions by click count in each of a cohort's top categories."""
    return categories.top_sessions(
        top_category_clicks(spark, data_dir, period, cohort, k), k
    )


def top_session_detail(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
    k: int = TOP_COUNT,
) -> DataFrame:
    """Return each action of the top sessions in a cohort's top categories exactly once."""
    actions = filter_by_load_periods(read_table(spark, data_dir, ACTIONS), period)
    top_sessions = top_category_sessions(spark, data_dir, period, cohort, k)
    return sessions.format_action_detail(
        sessions.filter_actions_broadcast(actions, top_sessions, k * k)
    )
