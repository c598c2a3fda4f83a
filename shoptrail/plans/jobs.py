"""Run batch jobs end to end and return their results. ``output`` defaults to a new directory."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import (
    action_load,
    activity_feed,
    area_products,
    audiences,
    erasure,
    exports,
    page_conversion,
    reconciliation,
    schema_drift,
    session_analysis,
    session_store,
    session_upsert,
    task_queue,
    task_runs,
    user_activity,
)
from shoptrail.jobs.user_activity import RankingPeriods
from shoptrail.period import Period
from shoptrail.plans.defaults import (
    AUDIENCE_PERIODS,
    COHORT,
    ERASURE_AGE_RANGE,
    RANKING_PERIODS,
    SALE_PERIOD,
    TASK_ID,
)
from shoptrail.runtime import new_run_dir, create_scratch_dir
from shoptrail.sinks.results import (
    AREA_PRODUCTS,
    PAGE_RATES,
    ResultStore,
    to_text_rows,
    get_result_schema,
)
from shoptrail.sources.database import Database
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    FEED_LINES,
    REGISTRATIONS,
    USERS,
)
from shoptrail.sources.tables import Warehouse, read_table, read_tables, get_table_path
from shoptrail.sources.tasks import Task


def create_result_store(spark: SparkSession, output: str | None) -> ResultStore:
    return ResultStore(spark, output or new_run_dir(spark, "results"))


def session_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Run the stored session tasks and summarize the five result tables in one row per task."""
    store = create_result_store(spark, output)
    warehouse = Warehouse.from_folder(spark, data_dir, session_analysis.INPUT_TABLES)
    return session_analysis.summarize(
        store, session_analysis.run(warehouse, store, task_ids)
    )


def page_conversion_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Run the stored page tasks and return each task's serialized step conversion rates."""
    store = create_result_store(spark, output)
    warehouse = Warehouse.from_folder(spark, data_dir, page_conversion.INPUT_TABLES)
    return store.read(PAGE_RATES, page_conversion.run(warehouse, store, task_ids))


def area_top_products_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Run the stored product tasks and return each task's top products per area."""
    store = create_result_store(spark, output)
    warehouse = Warehouse.from_folder(spark, data_dir, area_products.INPUT_TABLES)
    return store.read(AREA_PRODUCTS, area_products.run(warehouse, store, task_ids))


def task_queue_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the task queue and return each task's outcome and result row count."""
    warehouse = Warehouse.from_folder(spark, data_dir, task_queue.INPUT_TABLES)
    return task_queue.run(warehouse, create_result_store(spark, output)).drop(
        "reject_reason"
    )


def user_activity_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: RankingPeriods = RANKING_PERIODS,
) -> DataFrame:
    """Stage the activity log and registrations as JSON Lines, then rank users from those files."""
    output = output or new_run_dir(spark, "user-activity")
    tables = read_tables(spark, data_dir, ACTIVITY_LOG, REGISTRATIONS)
    paths = user_activity.write_json_inputs(*tables, create_scratch_dir(spark))
    return user_activity.run(spark, *paths, periods, output)


def _load_actions(spark: SparkSession, data_dir: str, output: str) -> tuple[str, str]:
    """Load the raw clickstream into ``output``; return the catalog table and quarantine path."""
    table = f"loaded_actions_{uuid.uuid5(uuid.NAMESPACE_URL, output).hex}"
    raw_actions = spark.read.parquet(get_table_path(data_dir, ACTIONS))
    action_load.run(
        raw_actions, table, f"{output}/quarantine", location=f"{output}/actions"
    )
    return table, f"{output}/quarantine"


def visit_action_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw clickstream and return the union of loaded and quarantined rows."""
    output = output or new_run_dir(spark, "action-load")
    return action_load.audit(spark, *_load_actions(spark, data_dir, output))


def loaded_action_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Load the clickstream, run the stored tasks on the typed table and return all result rows."""
    store = create_result_store(spark, output)
    table, quarantine_path = _load_actions(spark, data_dir, store.folder)
    table_names = Warehouse.from_folder(spark, data_dir, task_queue.INPUT_TABLES).names
    completed_ids = task_runs.run(
        Warehouse(spark, {**table_names, ACTIONS: table}),
        store,
        task_ids,
        quarantine_path,
    )
    return to_text_rows(
        {name: store.read(name, completed_ids) for name in task_queue.RESULT_TABLES}
    )


def task_results_database_publish(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    output: str | None = None,
    task_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Run stored tasks, publish to a database (in-process by default) and read the results back."""
    database = database or Database.in_process(spark)
    warehouse = Warehouse.from_folder(spark, data_dir, task_queue.INPUT_TABLES)
    task_runs.run(
        warehouse, create_result_store(spark, output), task_ids, publish_to=database
    )

    def read_published_table(table: str) -> DataFrame:
        partitioning = database.split_by(spark, table, "task_id")
        return database.read(spark, table, get_result_schema(table), partitioning)

    return to_text_rows(
        {table: read_published_table(table) for table in task_queue.RESULT_TABLES}
    )


def user_erasure_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Erase accounts (children's by default) from table copies and return row counts per user."""
    source_tables = dict(
        zip(erasure.TABLES, read_tables(spark, data_dir, *erasure.TABLES))
    )
    if accounts is None:
        accounts = source_tables[USERS].filter(F.col("age").between(*ERASURE_AGE_RANGE))
    target_tables = erasure.AccountTables(
        spark, output or new_run_dir(spark, "erasure")
    )
    target_tables.start_from(source_tables)
    erasure.erase(target_tables, accounts)
    return erasure.audit(source_tables, target_tables)


def search_suggestions_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The five most popular searches that complete any typed text, in ``search_suggestions``."""
    output = output or new_run_dir(spark, "searches")
    return exports.export_suggestions(read_table(spark, data_dir, ACTIONS), output)


def json_log_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw activity feed and return each line, either parsed or flagged as rejected."""
    output = output or new_run_dir(spark, "feed-load")
    return activity_feed.load(read_table(spark, data_dir, FEED_LINES), output)


def json_log_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw feed into a copy of the activity log and return the merged log."""
    activity_log, feed_lines = read_tables(spark, data_dir, ACTIVITY_LOG, FEED_LINES)
    table = activity_feed.merged_log(spark, output or new_run_dir(spark, "merged-log"))
    activity_feed.start_from(activity_log, table)
    activity_feed.merge(feed_lines, table)
    return table.read().drop("line_id")


def daily_session_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Upsert all load dates into a session table in up to ``runs`` batches and return the table."""
    actions = read_table(spark, data_dir, ACTIONS)
    table = session_upsert.session_table(
        spark, output or new_run_dir(spark, "sessions")
    )
    load_dates = session_upsert.available_days(actions)
    batch_size = max(1, math.ceil(len(load_dates) / runs))
    for offset in range(0, len(load_dates), batch_size):
        session_upsert.load_days(
            actions, table, load_dates[offset : offset + batch_size]
        )
    return table.read()


def session_detail_database_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export a cohort's actions to a database (in-process by default) and read them back."""
    database = database or Database.in_process(spark)
    actions, users = read_tables(spark, data_dir, ACTIONS, USERS)
    exports.export_detail(actions, users, Task(TASK_ID, SALE_PERIOD, COHORT), database)
    return exports.read_exported_detail(spark, database, SALE_PERIOD)


def pack_session_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each session and its user profile as one delimited key-value record."""
    output = output or new_run_dir(spark, "session-records")
    return exports.export_records(*read_tables(spark, data_dir, ACTIONS, USERS), output)


def json_schema_drift_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw feed without a schema; report each field's frequency and first occurrence."""
    output = output or new_run_dir(spark, "feed-profile")
    return schema_drift.run(read_table(spark, data_dir, FEED_LINES), output).report()


def session_store_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Write actions and summaries to catalog tables bucketed by session, then join the tables."""
    output = output or new_run_dir(spark, "session-store")
    name = name or f"store_{uuid.uuid5(uuid.NAMESPACE_URL, output).hex}"
    session_store.build(read_table(spark, data_dir, ACTIONS), name, output)
    action_columns = ["session_id", "user_id", "page_id", "action_time"]
    session_columns = ["session_user_id", "start_time", "visit_length", "step_length"]
    return session_store.actions_with_sessions(spark, name).select(
        *action_columns, *session_columns
    )


def log_reconciliation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the activity log before and after the feed upsert and return the differences."""
    output = output or new_run_dir(spark, "reconciliation")
    old_path = f"{output}/old_log"
    new_path = f"{output}/new_log"
    activity_log = read_table(spark, data_dir, ACTIVITY_LOG)
    activity_feed.start_from(activity_log, activity_feed.merged_log(spark, old_path))
    json_log_upsert(spark, data_dir, new_path)
    return reconciliation.run(spark, old_path, new_path, output)


def retargeting_audiences_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = AUDIENCE_PERIODS,
    required: Sequence[str] = ("click", "order"),
    excluded: Sequence[str] = ("pay",),
) -> DataFrame:
    """Write daily user sets and return the retargeting audience for each period and category.

    By default, an audience contains the users who clicked and ordered but did not pay.
    """
    output = output or new_run_dir(spark, "audiences")
    audiences.store_days(read_table(spark, data_dir, ACTIONS), output)
    user_sets = audiences.read_user_sets(spark, output)
    return audiences.audience_members(
        audiences.audience_sets(user_sets, periods, required, excluded)
    )


def session_purchase_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each session with its user's visit and purchase history as of the session start."""
    output = output or new_run_dir(spark, "session-histories")
    return exports.export_histories(
        *read_tables(spark, data_dir, ACTIONS, ACTIVITY_LOG), output
    )
