"""Replay a stored table through a streaming job in micro-batches and return the result.

Pass the ``output`` of an earlier run to resume it; if omitted, a new directory is used. To process
files continuously as they arrive, use the job's class in ``shoptrail.streaming`` with
``feeds.read_parquet_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import parse_date, parse_time
from shoptrail.plans.defaults import PAGE_FLOW
from shoptrail.runtime import new_run_dir
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    CITIES,
    FEED_LINES,
    PRODUCTS,
    REGISTRATIONS,
)
from shoptrail.sources.tables import read_table, read_tables
from shoptrail.streaming.blacklist import ClickBlacklist
from shoptrail.streaming.counts import (
    AreaTopProducts,
    HourlyCategoryCounts,
    KeywordTrends,
)
from shoptrail.streaming.feeds import replay_table
from shoptrail.streaming.searches import WAIT_SECONDS, AbandonedSearches
from shoptrail.streaming.sessions import OrderPaymentMatch, PageConversion, SessionStats
from shoptrail.streaming.users import FeedUserTotals, FirstWeekTotals


def stream_session_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly session statistics, updating them as late actions arrive."""
    job = SessionStats(spark, output or new_run_dir(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_page_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily conversion rates for a page flow from out-of-order actions."""
    job = PageConversion(spark, output or new_run_dir(spark, "stream"), PAGE_FLOW)
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each order to its session's next payment within 30 minutes; keep unmatched orders."""
    job = OrderPaymentMatch(spark, output or new_run_dir(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_area_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three products by clicks per day and sales area."""
    cities, products = read_tables(spark, data_dir, CITIES, PRODUCTS)
    job = AreaTopProducts(
        spark, output or new_run_dir(spark, "stream"), cities, products
    )
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_hourly_category_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count hourly clicks, orders and payments per category, dropping invalid and too-late rows."""
    job = HourlyCategoryCounts(spark, output or new_run_dir(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_keyword_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten search keywords over a 24-hour sliding window."""
    job = KeywordTrends(spark, output or new_run_dir(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_json_user_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate visits and spend per user from the raw feed, deduplicating log entries."""
    job = FeedUserTotals(spark, output or new_run_dir(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, FEED_LINES, job.output))


def stream_new_user_first_week(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each new user's activity and spend over their first week."""
    registrations = read_table(spark, data_dir, REGISTRATIONS)
    job = FirstWeekTotals(spark, output or new_run_dir(spark, "stream"), registrations)
    return job.catch_up(replay_table(spark, data_dir, ACTIVITY_LOG, job.output))


def stream_click_blacklist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count daily accepted and blocked clicks per product, blacklisting excessive clickers."""
    job = ClickBlacklist(spark, output or new_run_dir(spark, "stream"))
    return job.catch_up(replay_table(spark, data_dir, ACTIONS, job.output))


def stream_abandoned_searches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wait: int = WAIT_SECONDS,
) -> DataFrame:
    """Find searches with no click within ``wait`` seconds, replaying actions in load order."""
    job = AbandonedSearches(spark, output or new_run_dir(spark, "stream"), wait)
    # Fall back to the event date when the load date is missing. Otherwise the row would sort
    # first and cause all other rows to be treated as late.
    event_time = parse_time("action_time")
    sort_keys = [
        F.greatest(parse_date("action_date"), F.to_date(event_time)),
        event_time,
    ]
    return job.catch_up(
        replay_table(spark, data_dir, ACTIONS, job.output, order=sort_keys)
    )
