"""Page conversion and navigation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import conversion, navigation
from shoptrail.period import Period
from shoptrail.plans.defaults import PAGE_FLOW, REPORT_PERIOD
from shoptrail.sources.actions import (
    filter_by_load_periods,
    filter_valid_session_actions,
)
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import read_table


def page_conversion(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    flow: Sequence[int] = PAGE_FLOW,
) -> DataFrame:
    """Compute the transition count and conversion rate for each step of a page flow."""
    return conversion.page_conversion(
        filter_by_load_periods(read_table(spark, data_dir, ACTIONS), period), flow
    )


def daily_conversion(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PAGE_FLOW
) -> DataFrame:
    """Compute daily conversion rates per step, dating each transition by its later action."""
    flow_col = conversion.flow_column(flow)
    views = conversion.page_views(read_table(spark, data_dir, ACTIONS))
    views_with_day = views.withColumn("day", F.to_date("action_time"))
    daily_counts = conversion.count_flow(views_with_day, flow_col, len(flow), ["day"])
    return conversion.step_conversion_rates(daily_counts, flow_col, ["day"])


def flow_transition_counts(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PAGE_FLOW
) -> DataFrame:
    """Count the transitions for each step of a page flow across the full clickstream."""
    step_metrics = conversion.page_conversion(
        read_table(spark, data_dir, ACTIONS), flow
    )
    return step_metrics.drop("base", "rate")


def start_page_views(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PAGE_FLOW
) -> DataFrame:
    """Count the views of a flow's first page at any position in a session."""
    start_page_actions = read_table(spark, data_dir, ACTIONS).filter(
        F.col("page_id") == flow[0]
    )
    return filter_valid_session_actions(start_page_actions).agg(
        F.count("*").alias("views")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transitions between consecutive page views within each session."""
    return conversion.transitions(read_table(spark, data_dir, ACTIONS))


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transitions by source and destination page."""
    return navigation.transition_matrix(read_table(spark, data_dir, ACTIONS))


def ordered_page_funnel(
    spark: SparkSession, data_dir: str, flow: Sequence[int] = PAGE_FLOW
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, starting from the first page.

    Other page views may occur between steps.
    """
    return navigation.ordered_funnel(read_table(spark, data_dir, ACTIONS), flow)


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits, bounces and dwell times per page."""
    return navigation.page_engagement(read_table(spark, data_dir, ACTIONS))


def paths_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by the page path leading up to their first order."""
    return navigation.paths_to_order(read_table(spark, data_dir, ACTIONS))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent page sequences as candidate conversion flows."""
    return navigation.frequent_flows(read_table(spark, data_dir, ACTIONS))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum click depth from the home page along frequently used links."""
    return navigation.click_depths(read_table(spark, data_dir, ACTIONS))


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually pays."""
    return navigation.payment_probabilities(read_table(spark, data_dir, ACTIONS))
