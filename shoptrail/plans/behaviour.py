"""Traffic, purchase, market basket and graph reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses import crawlers, networks, purchases, traffic
from shoptrail.plans.defaults import RUN_DATE
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import read_table


def today_and_yesterday(
    spark: SparkSession, data_dir: str, today: date | None = RUN_DATE
) -> DataFrame:
    """Compare each page's traffic on ``today`` and the previous day; None uses the current date."""
    return traffic.compare_with_yesterday(read_table(spark, data_dir, ACTIONS), today)


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions on inactivity gaps over 30 minutes, ignoring session IDs."""
    return traffic.sessionize_by_inactivity(read_table(spark, data_dir, ACTIONS))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour."""
    return traffic.peak_concurrency(read_table(spark, data_dir, ACTIONS))


def rapid_fire_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely crawler sessions, with 30 or more actions within one minute."""
    return traffic.high_rate_sessions(read_table(spark, data_dir, ACTIONS))


def crawler_session_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other sessions and users active during each crawler session."""
    return crawlers.crawler_overlap(read_table(spark, data_dir, ACTIONS))


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks, orders and payments attributed to each search keyword."""
    return purchases.search_attribution(read_table(spark, data_dir, ACTIONS))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that a user ordered but did not pay for within 24 hours."""
    return purchases.unpaid_orders(read_table(spark, data_dir, ACTIONS))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products most frequently ordered with each product."""
    return networks.products_ordered_together(read_table(spark, data_dir, ACTIONS))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories ordered together."""
    return networks.frequent_category_sets(read_table(spark, data_dir, ACTIONS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions."""
    return networks.linked_accounts(read_table(spark, data_dir, ACTIONS))


def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product-to-product navigation graph."""
    return networks.product_pagerank(read_table(spark, data_dir, ACTIONS))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that visitors browse together."""
    return networks.product_communities(read_table(spark, data_dir, ACTIONS))
