"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shoptrail import files, sql
from shoptrail.analyses import crawlers, spending
from shoptrail.analyses.mentions import STAGES
from shoptrail.analyses.sessions import MAX_SAMPLE_SIZE
from shoptrail.analyses.traffic import compare_with_yesterday
from shoptrail.jobs import (
    action_load,
    activity_feed,
    area_products,
    audiences,
    compaction,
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
from shoptrail.period import Period, parse_day
from shoptrail.plans.catalog import discover_reports
from shoptrail.plans.defaults import LOOKUP_COLUMNS, PAGE_FLOW
from shoptrail.runtime import build_session
from shoptrail.sinks.results import SESSION_DETAIL, ResultStore
from shoptrail.sources import schemas
from shoptrail.sources.database import Database
from shoptrail.sources.tables import Warehouse
from shoptrail.sources.tasks import TaskError, select_tasks
from shoptrail.streaming.blacklist import ClickBlacklist
from shoptrail.streaming.counts import (
    AreaTopProducts,
    HourlyCategoryCounts,
    KeywordTrends,
)
from shoptrail.streaming.feeds import read_parquet_stream
from shoptrail.streaming.searches import AbandonedSearches
from shoptrail.streaming.sessions import OrderPaymentMatch, PageConversion, SessionStats
from shoptrail.streaming.users import FeedUserTotals, FirstWeekTotals

Arguments = argparse.Namespace

# Job name -> (job class, streaming source table, static input tables).
_STREAMING_JOBS = {
    "session-stats": (SessionStats, schemas.ACTIONS, ()),
    "page-conversion": (PageConversion, schemas.ACTIONS, ()),
    "order-payments": (OrderPaymentMatch, schemas.ACTIONS, ()),
    "area-products": (
        AreaTopProducts,
        schemas.ACTIONS,
        (schemas.CITIES, schemas.PRODUCTS),
    ),
    "category-counts": (HourlyCategoryCounts, schemas.ACTIONS, ()),
    "keyword-trends": (KeywordTrends, schemas.ACTIONS, ()),
    "click-blacklist": (ClickBlacklist, schemas.ACTIONS, ()),
    "abandoned-searches": (AbandonedSearches, schemas.ACTIONS, ()),
    "user-totals": (FeedUserTotals, schemas.FEED_LINES, ()),
    "first-week": (FirstWeekTotals, schemas.ACTIVITY_LOG, (schemas.REGISTRATIONS,)),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list-reports":
        for name, report in discover_reports().items():
            print(f"{name}: {report.__doc__}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.command), args)
    except (TaskError, erasure.ErasureIncomplete) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _open_warehouse(spark: SparkSession, args: Arguments, *tables: str) -> Warehouse:
    table_mapping = dict(args.table)
    jdbc_tables = tuple(args.from_database)
    if jdbc_tables and not args.database:
        raise SystemExit("--from-database needs --database")
    if args.data_dir:
        parquet_tables = [
            table for table in tables if table not in (*table_mapping, *jdbc_tables)
        ]
        table_mapping.update(
            Warehouse.from_folder(spark, args.data_dir, parquet_tables).names
        )
    return Warehouse(spark, table_mapping, args.database, jdbc_tables)


def _read_inputs(spark: SparkSession, args: Arguments, *tables: str) -> list[DataFrame]:
    warehouse = _open_warehouse(spark, args, *tables)
    return [warehouse.table(table) for table in tables]


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=80)


def _publish_target(args: Arguments) -> Database | None:
    if args.publish and not args.database:
        raise SystemExit("--publish needs --database")
    return args.database if args.publish else None


def _run_tasks(job: ModuleType, spark: SparkSession, args: Arguments) -> None:
    store = ResultStore(spark, args.output)
    database = _publish_target(args)
    options = {"sample_budget": args.sample_budget} if job is session_analysis else {}
    warehouse = _open_warehouse(spark, args, *job.INPUT_TABLES)
    completed_ids = job.run(warehouse, store, args.task_ids or None, **options)
    if database:
        store.publish(job.RESULT_TABLES, completed_ids, database)
    print(f"wrote {', '.join(job.RESULT_TABLES)} for tasks {completed_ids}")


def _run_any_tasks(spark: SparkSession, args: Arguments) -> None:
    store = ResultStore(spark, args.output)
    database = _publish_target(args)
    warehouse = _open_warehouse(spark, args, *task_queue.INPUT_TABLES)
    completed_ids = task_runs.run(
        warehouse, store, args.task_ids or None, args.quarantine, database
    )
    print(f"ran tasks {completed_ids}")


def _run_queue(spark: SparkSession, args: Arguments) -> None:
    store = ResultStore(spark, args.output)
    database = _publish_target(args)
    warehouse = _open_warehouse(spark, args, *task_queue.INPUT_TABLES)
    _show(task_queue.run(warehouse, store, database).orderBy("task_id"), args)


def _erase_users(spark: SparkSession, args: Arguments) -> None:
    tables = erasure.AccountTables(spark, args.output)
    tables.start_from(
        dict(zip(erasure.TABLES, _read_inputs(spark, args, *erasure.TABLES)))
    )
    erasure.erase(tables, spark.read.parquet(args.accounts))


def _suggest_searches(spark: SparkSession, args: Arguments) -> None:
    exports.export_suggestions(*_read_inputs(spark, args, schemas.ACTIONS), args.output)


def _rank_users(spark: SparkSession, args: Arguments) -> None:
    date_ranges = (args.period, args.previous, args.current, args.registered)
    periods = user_activity.RankingPeriods(*[Period(*bounds) for bounds in date_ranges])
    rankings_df = user_activity.run(
        spark, args.log, args.registrations, periods, args.output
    )
    _show(rankings_df.orderBy("ranking", "rank"), args)


def _load_actions(spark: SparkSession, args: Arguments) -> None:
    action_load.run(
        spark.read.parquet(args.input), args.into, args.quarantine, args.location
    )


def _load_feed(spark: SparkSession, args: Arguments) -> None:
    lines_df = activity_feed.load(
        *_read_inputs(spark, args, schemas.FEED_LINES), args.output
    )
    _show(lines_df.groupBy("accepted").count(), args)


def _merge_feed(spark: SparkSession, args: Arguments) -> None:
    log_df, lines_df = _read_inputs(
        spark, args, schemas.ACTIVITY_LOG, schemas.FEED_LINES
    )
    table = activity_feed.merged_log(spark, args.output)
    activity_feed.start_from(log_df, table)
    activity_feed.merge(lines_df, table)


def _upsert_sessions(spark: SparkSession, args: Arguments) -> None:
    table = session_upsert.session_table(spark, args.output)
    session_upsert.load_days(
        *_read_inputs(spark, args, schemas.ACTIONS), table, args.days
    )
    print(f"{len(session_upsert.loaded_days(table))} days are loaded")


def _export_detail(spark: SparkSession, args: Arguments) -> None:
    if not args.database:
        raise SystemExit("export-detail needs --database")
    tasks_df, actions_df, users_df = _read_inputs(
        spark, args, *session_analysis.INPUT_TABLES
    )
    (task,) = select_tasks(tasks_df, session_analysis.TASK_TYPE, [args.task_id])
    exports.export_detail(actions_df, users_df, task, args.database, args.into)


def _export_records(spark: SparkSession, args: Arguments) -> None:
    exports.export_records(
        *_read_inputs(spark, args, schemas.ACTIONS, schemas.USERS), args.output
    )


def _profile_feed(spark: SparkSession, args: Arguments) -> None:
    if args.input:
        lines_df = schema_drift.read_numbered_lines(spark, args.input)
    else:
        (lines_df,) = _read_inputs(spark, args, schemas.FEED_LINES)
    previous_profile = schema_drift.latest_profile(spark, args.output)
    report_df = (schema_drift.extend if args.extend else schema_drift.run)(
        lines_df, args.output
    ).report()
    drift_df = (
        schema_drift.detect_drift(previous_profile.report(), report_df)
        if previous_profile
        else report_df
    )
    _show(drift_df.orderBy("path", "json_type"), args)


def _store_sessions(spark: SparkSession, args: Arguments) -> None:
    (actions_df,) = _read_inputs(spark, args, schemas.ACTIONS)
    session_store.build(actions_df, args.name, args.output, args.buckets)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    diff_df = reconciliation.run(spark, args.old, args.new, args.output)
    _show(diff_df.groupBy("change").count(), args)


def _store_audiences(spark: SparkSession, args: Arguments) -> None:
    period = args.period and Period(*args.period)
    audiences.store_days(
        *_read_inputs(spark, args, schemas.ACTIONS), args.output, period
    )


def _list_audiences(spark: SparkSession, args: Arguments) -> None:
    user_sets_df = audiences.read_user_sets(spark, args.sets)
    periods = [Period(*p) for p in args.period]
    audience_sets_df = audiences.audience_sets(
        user_sets_df, periods, args.did, args.did_not
    )
    audiences.audience_members(audience_sets_df).write.parquet(args.output)


def _compact(spark: SparkSession, args: Arguments) -> None:
    if args.input:
        files.write_once(
            spark,
            args.output,
            compaction.read_with_merged_schema(spark, args.input).write.parquet,
        )
    compaction.compact(spark, args.output, args.keys, args.files)


def _compact_deltas(spark: SparkSession, args: Arguments) -> None:
    compaction.deliver(
        compaction.read_with_merged_schema(spark, args.input), args.output, args.name
    )
    compaction.compact_deltas(spark, args.output)


def _export_session_histories(spark: SparkSession, args: Arguments) -> None:
    actions_df, log_df = _read_inputs(
        spark, args, schemas.ACTIONS, schemas.ACTIVITY_LOG
    )
    exports.export_histories(actions_df, log_df, args.output)


def _export_audit_sample(spark: SparkSession, args: Arguments) -> None:
    (log_df,) = _read_inputs(spark, args, schemas.ACTIVITY_LOG)
    spending.audit_sample(log_df, args.size, args.seed).write.parquet(args.output)


def _export_crawler_encounters(spark: SparkSession, args: Arguments) -> None:
    crawlers.crawler_encounters(
        *_read_inputs(spark, args, schemas.ACTIONS)
    ).write.parquet(args.output)


def _show_daily_traffic(spark: SparkSession, args: Arguments) -> None:
    traffic_df = compare_with_yesterday(
        *_read_inputs(spark, args, schemas.ACTIONS), args.date
    )
    _show(traffic_df.orderBy("page_id"), args)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    job_class, source_table, static_tables = _STREAMING_JOBS[args.job]
    options = {"flow": args.flow} if job_class is PageConversion else {}
    job = job_class(
        spark, args.output, *_read_inputs(spark, args, *static_tables), **options
    )
    stream_df = read_parquet_stream(
        spark, args.input, source_table, args.files_per_batch
    )
    if args.interval:
        job.start(stream_df, args.interval)
        spark.streams.awaitAnyTermination()
    else:
        _show(job.catch_up(stream_df), args)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    report = discover_reports()[args.name]
    if args.period and "period" not in inspect.signature(report).parameters:
        raise SystemExit(f"{args.name} takes no period")
    options = {"period": Period(*args.period)} if args.period else {}
    _write_or_show(report(spark, args.data_dir, **options), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    tables = [table for table in schemas.SCHEMAS if table in args.statement.lower()]
    _write_or_show(
        sql.query(_open_warehouse(spark, args, *tables), args.statement, tables), args
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args)


def _load_database_config(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, name = text.split("=", 1)
    return table, name


def _build_parser() -> argparse.ArgumentParser:
    input_opts = argparse.ArgumentParser(add_help=False)
    input_opts.add_argument(
        "--data-dir", help="read TABLE.parquet in this folder, not the catalog"
    )
    input_opts.add_argument(
        "--table",
        type=_parse_table_mapping,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="read an input from the table of another name",
    )
    input_opts.add_argument(
        "--database",
        type=_load_database_config,
        metavar="FILE",
        help="JSON with a JDBC url and options",
    )
    input_opts.add_argument(
        "--from-database",
        action="append",
        default=[],
        choices=schemas.SCHEMAS,
        metavar="TABLE",
        help="read an input from the database",
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    publish_opts = argparse.ArgumentParser(
        add_help=False, parents=[input_opts, output_opts]
    )
    publish_opts.add_argument(
        "--publish", action="store_true", help="also copy the results to the database"
    )
    show_opts = argparse.ArgumentParser(add_help=False)
    show_opts.add_argument(
        "--rows", type=int, default=60, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Web shop behaviour analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    for name, job in (
        ("session-analysis", session_analysis),
        ("page-conversion", page_conversion),
        ("area-products", area_products),
    ):
        add_arg = add_command(
            name, partial(_run_tasks, job), f"run {job.TASK_TYPE} tasks", publish_opts
        )
        add_arg("task_ids", type=int, nargs="*", help="by default all runnable tasks")
        if job is session_analysis:
            add_arg("--sample-budget", type=int, default=MAX_SAMPLE_SIZE)

    add_command(
        "task-queue", _run_queue, "run all unfinished tasks", publish_opts, show_opts
    )
    add_arg = add_command(
        "run-tasks", _run_any_tasks, "run tasks of any types and status", publish_opts
    )
    add_arg("task_ids", type=int, nargs="*", help="by default all runnable tasks")
    add_arg(
        "--quarantine",
        help="the load's quarantine, if the actions are a table of load-actions",
    )

    add_arg = add_command(
        "user-activity",
        _rank_users,
        "rank users from JSON Lines files",
        output_opts,
        show_opts,
    )
    add_arg("--log", required=True)
    add_arg("--registrations", required=True)
    for flag in ("--period", "--previous", "--current", "--registered"):
        add_arg(flag, type=parse_day, nargs=2, required=True, metavar=("START", "END"))

    add_arg = add_command(
        "load-actions", _load_actions, "load raw actions into a table divided by day"
    )
    add_arg("--input", required=True, help="raw actions as Parquet")
    add_arg("--into", required=True, help="the catalog table")
    add_arg("--quarantine", required=True, help="the folder for rejected rows")
    add_arg("--location", help="the folder for a new table")

    add_command(
        "load-feed",
        _load_feed,
        "type the raw activity feed",
        input_opts,
        output_opts,
        show_opts,
    )
    add_command(
        "merge-feed",
        _merge_feed,
        "merge the raw feed into the activity log",
        input_opts,
        output_opts,
    )
    add_arg = add_command(
        "upsert-sessions",
        _upsert_sessions,
        "update the session table",
        input_opts,
        output_opts,
    )
    add_arg("days", type=parse_day, nargs="+")
    add_arg = add_command(
        "export-detail",
        _export_detail,
        "send a cohort's actions to a database",
        input_opts,
    )
    add_arg("task_id", type=int, help="the session task that defines the cohort")
    add_arg("--into", default=SESSION_DETAIL, help="the database table")
    add_command(
        "export-records",
        _export_records,
        "pack sessions for the archive",
        input_opts,
        output_opts,
    )
    add_arg = add_command(
        "erase-users",
        _erase_users,
        "erase accounts from stored tables",
        input_opts,
        output_opts,
    )
    add_arg("--accounts", required=True, help="their user_id values as Parquet")
    add_command(
        "suggest-searches",
        _suggest_searches,
        "build the search suggestions",
        input_opts,
        output_opts,
    )
    add_arg = add_command(
        "daily-traffic",
        _show_daily_traffic,
        "compare today with yesterday",
        input_opts,
        show_opts,
    )
    add_arg("--date", type=parse_day, help="by default the current date")

    add_arg = add_command(
        "profile-feed",
        _profile_feed,
        "find a feed's fields",
        input_opts,
        output_opts,
        show_opts,
    )
    add_arg("--input", help="JSON Lines files to read in place of the activity feed")
    add_arg(
        "--extend",
        action="store_true",
        help="parse only the lines after those already profiled",
    )
    add_arg = add_command(
        "store-sessions",
        _store_sessions,
        "bucket actions by session",
        input_opts,
        output_opts,
    )
    add_arg("name", help="the catalog tables are NAME_actions and NAME_sessions")
    add_arg("--buckets", type=int, help="by default from the number of actions")
    add_arg = add_command(
        "reconcile",
        _reconcile,
        "compare two versions of the log",
        output_opts,
        show_opts,
    )
    add_arg("old", help="Parquet files, or the output of merge-feed")
    add_arg("new", help="likewise")
    add_arg = add_command(
        "store-audiences",
        _store_audiences,
        "store each day's users",
        input_opts,
        output_opts,
    )
    add_arg(
        "--period",
        type=parse_day,
        nargs=2,
        metavar=("START", "END"),
        help="by default all days",
    )
    add_arg = add_command(
        "list-audiences",
        _list_audiences,
        "list users from the stored sets",
        output_opts,
    )
    add_arg("--sets", required=True, help="the output of store-audiences")
    add_arg(
        "--period",
        type=parse_day,
        nargs=2,
        action="append",
        required=True,
        metavar="DAY",
    )
    add_arg("--did", nargs="+", choices=STAGES, required=True)
    add_arg("--did-not", nargs="+", choices=STAGES, default=[])
    add_arg = add_command(
        "compact", _compact, "rewrite a table into few files for lookups", output_opts
    )
    add_arg("--input", help="Parquet files to begin the table with, if it is new")
    add_arg(
        "--keys",
        nargs="+",
        default=LOOKUP_COLUMNS,
        help="the columns that are looked up",
    )
    add_arg("--files", type=int, default=compaction.MAX_FILES)
    add_arg = add_command(
        "deliver",
        _compact_deltas,
        "add and arrange rows in a compacted table",
        output_opts,
    )
    add_arg(
        "name",
        help="such as the load day; a name that was delivered before adds nothing",
    )
    add_arg("--input", required=True, help="the new rows as Parquet")
    add_command(
        "session-histories",
        _export_session_histories,
        "add past purchases",
        input_opts,
        output_opts,
    )
    add_arg = add_command(
        "audit-sample",
        _export_audit_sample,
        "sample purchases by amount",
        input_opts,
        output_opts,
    )
    add_arg("--size", type=int, default=spending.AUDIT_SAMPLE_SIZE)
    add_arg("--seed", type=int, default=spending.AUDIT_SEED)
    add_command(
        "crawler-encounters",
        _export_crawler_encounters,
        "list crawlers' company",
        input_opts,
        output_opts,
    )

    add_arg = add_command(
        "stream",
        _run_stream,
        "run or resume a stream job",
        input_opts,
        output_opts,
        show_opts,
    )
    add_arg("job", choices=_STREAMING_JOBS)
    add_arg("--input", required=True, help="the folder that Parquet files arrive in")
    add_arg(
        "--interval", help="such as '1 minute'; without it the job catches up and ends"
    )
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--flow",
        type=int,
        nargs="+",
        default=PAGE_FLOW,
        help="the pages for page-conversion",
    )

    add_arg = add_command("report", _run_report, "run a ready-made report", show_opts)
    add_arg("name", choices=discover_reports(), metavar="NAME")
    add_arg("--data-dir", required=True)
    add_arg("--period", type=parse_day, nargs=2, metavar=("START", "END"))
    add_arg("--output", help="write the result to this new Parquet folder")
    add_arg = add_command(
        "sql", _sql, "run SQL with the library's functions", input_opts, show_opts
    )
    add_arg("statement")
    add_arg("--output", help="write the result to this new Parquet folder")
    subparsers.add_parser("list-reports", help="list the ready-made reports")
    return parser
