"""Reports based on approximate aggregation and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import estimates, spending
from shoptrail.jobs import visitor_counts
from shoptrail.runtime import new_run_dir
from shoptrail.sources.schemas import ACTIONS, ACTIVITY_LOG
from shoptrail.sources.tables import read_table


def unique_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and trailing-week distinct users per page, storing sketches in ``output``."""
    table = visitor_counts.sketch_table(
        spark, output or new_run_dir(spark, "visitor-sketches")
    )
    visitor_counts.add_actions(read_table(spark, data_dir, ACTIONS), table)
    return estimates.trailing_visitors(table.read())


def session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of session duration and action count."""
    return estimates.session_quantiles(read_table(spark, data_dir, ACTIONS))


def frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keywords by their share of all searches."""
    return estimates.frequent_keywords(read_table(spark, data_dir, ACTIONS))


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of categories."""
    return estimates.audience_overlap(read_table(spark, data_dir, ACTIONS))


def weighted_purchase_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = spending.AUDIT_SAMPLE_SIZE,
    seed: int = spending.AUDIT_SEED,
) -> DataFrame:
    """Draw a weighted audit sample of purchases for unbiased estimates of any group's spend."""
    return spending.audit_sample(read_table(spark, data_dir, ACTIVITY_LOG), size, seed)


def monthly_spend_estimates(
    spark: SparkSession,
    data_dir: str,
    size: int = spending.AUDIT_SAMPLE_SIZE,
    seed: int = spending.AUDIT_SEED,
) -> DataFrame:
    """Estimate monthly spend and its standard error from the audit sample."""
    sample = weighted_purchase_sample(spark, data_dir, size, seed)
    return spending.estimate_spend(
        sample, F.trunc("action_time", "month").alias("month")
    )
