"""Skew-tolerant joins and counts for data dominated by a few hot users or keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import sessions
from shoptrail.analyses.sessions import PROFILE_COLUMNS
from shoptrail.operators import skew
from shoptrail.operators.skew import HotKeys
from shoptrail.runtime import new_run_dir
from shoptrail.sinks.partitions import overwrite_table
from shoptrail.sources.actions import (
    find_hot_users,
    is_action_kind,
    filter_valid_session_actions,
)
from shoptrail.sources.schemas import ACTIONS, ACTIVITY_LOG, REGISTRATIONS, USERS
from shoptrail.sources.tables import read_table, read_tables

_JOINED_COLUMNS = (
    "session_id",
    "user_id",
    "step_length",
    "visit_length",
    *PROFILE_COLUMNS,
)


def _load_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return session summaries, user profiles and the hot keys that skew their join."""
    actions, users = read_tables(spark, data_dir, ACTIONS, USERS)
    return (
        sessions.summarize(actions),
        sessions.select_profiles(users),
        find_hot_users(actions),
    )


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to user profiles, salting only the detected hot keys."""
    joined = skew.split_join(
        *_load_join_inputs(spark, data_dir), spread_by=["session_id"]
    )
    return joined.select(*_JOINED_COLUMNS)


def sessions_with_users_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sessions_with_users`` using a broadcast join if the user table is small enough."""
    return skew.skew_join(*_load_join_inputs(spark, data_dir)).select(*_JOINED_COLUMNS)


def sessions_with_users_salted(
    spark: SparkSession, data_dir: str, salts: int = 10
) -> DataFrame:
    """Compute ``sessions_with_users`` by salting every key, which needs no hot key detection."""
    summaries, profiles, _ = _load_join_inputs(spark, data_dir)
    joined = skew.salted_join(
        summaries, profiles, ["user_id"], salts=salts, spread_by=["session_id"]
    )
    return joined.select(*_JOINED_COLUMNS)


def actions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actions to user profiles, flagging the most active user's rows with ``is_hot``."""
    return sessions.with_profiles_and_hot_flag(
        *read_tables(spark, data_dir, ACTIONS, USERS)
    )


def log_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the activity log to user registrations."""
    activity_log, registrations = read_tables(
        spark, data_dir, ACTIVITY_LOG, REGISTRATIONS
    )
    return skew.skew_join(activity_log, registrations, find_hot_users(activity_log))


def busiest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which user has the most sessions from a 10% sample of sessions."""
    return sessions.estimate_busiest_users(read_table(spark, data_dir, ACTIONS))


def salted_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all searches with a salt prefix (``0_`` to ``9_``) added to the keyword."""
    searches = read_table(spark, data_dir, ACTIONS).filter(is_action_kind("search"))
    search_keywords = searches.select("session_id", "action_time", "search_keyword")
    return skew.salt_keys(search_keywords, "search_keyword")


def salted_key_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write partial search counts to the ``salted_counts`` table and return totals per keyword."""
    output = output or new_run_dir(spark, "salted-counts")
    searches = read_table(spark, data_dir, ACTIONS).filter(is_action_kind("search"))
    partial_counts = overwrite_table(
        skew.count_salted(searches, "search_keyword"), output, "salted_counts"
    )
    return skew.merge_salted_counts(partial_counts, "search_keyword").withColumnRenamed(
        "count", "searches"
    )


def salted_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category using a two-stage aggregation over salted keys."""
    clicks = filter_valid_session_actions(
        read_table(spark, data_dir, ACTIONS).filter(is_action_kind("click"))
    )
    category_clicks = clicks.select(
        "action_time", F.col("click_category_id").alias("category_id")
    )
    totals = skew.merge_salted_counts(
        skew.count_salted(category_clicks, "category_id"), "category_id"
    )
    return totals.selectExpr(
        "bigint(category_id) AS category_id", "`count` AS click_count"
    )
