"""Data preparation views: filtering, type casting, cleaning, record parsing and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import archive, quality
from shoptrail.analyses.mentions import explode_id_lists
from shoptrail.period import Period
from shoptrail.plans.defaults import REPORT_PERIOD
from shoptrail.sources.actions import is_action_kind, filter_by_load_periods
from shoptrail.sources.schemas import (
    ACTIONS,
    CITIES,
    PRODUCTS,
    SESSION_RECORDS,
    TASKS,
    USERS,
)
from shoptrail.sources.tables import Warehouse, read_table, read_tables
from shoptrail.sources.tasks import decode_tasks


def actions_by_date(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the raw actions loaded during the given period."""
    return filter_by_load_periods(read_table(spark, data_dir, ACTIONS), period)


def actions_of_kind(
    spark: SparkSession, data_dir: str, kind: str = "order"
) -> DataFrame:
    """Filter raw actions by kind: search, click, order or pay."""
    return read_table(spark, data_dir, ACTIONS).filter(is_action_kind(kind))


def catalog_table(spark: SparkSession, data_dir: str, table: str = USERS) -> DataFrame:
    """Read an input table by name from the Spark session catalog, as the jobs do."""
    return Warehouse.from_folder(spark, data_dir, [table]).table(table)


def row_count(spark: SparkSession, data_dir: str, table: str = ACTIONS) -> DataFrame:
    """Count the rows in an input table."""
    return read_table(spark, data_dir, table).agg(F.count("*").alias("row_count"))


def task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored task's parameters into typed columns and flag whether it is runnable."""
    return decode_tasks(read_table(spark, data_dir, TASKS)).drop(
        "task_status", "reject_reason"
    )


def normalized_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the clickstream's dates and timestamps and add an hour label to each action."""
    return quality.normalize_times(read_table(spark, data_dir, ACTIONS))


def tidied_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim stray commas and convert empty strings to null in the clickstream's text columns."""
    return quality.tidy_text(read_table(spark, data_dir, ACTIONS))


def id_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category and product ID lists of orders and payments into one row per ID."""
    return explode_id_lists(read_table(spark, data_dir, ACTIONS))


def unpacked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived session records into typed columns."""
    return archive.unpack_records(read_table(spark, data_dir, SESSION_RECORDS))


def refreshed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived session records with ``city`` updated to the user's current city."""
    return archive.refresh_profile_field(
        *read_tables(spark, data_dir, SESSION_RECORDS, USERS)
    )


def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late actions and references to unknown IDs per load date."""
    return quality.quality_report(
        *read_tables(spark, data_dir, ACTIONS, USERS, PRODUCTS, CITIES)
    )
