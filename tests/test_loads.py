"""Loads, merges and exports are idempotent, incremental and recoverable after interruption."""

import json
import uuid
import shutil
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses import sessions
from shoptrail.jobs import activity_feed, session_upsert
from shoptrail.plans import jobs_sql
from shoptrail.runtime import settings
from shoptrail.sinks.versioned import KEY_SHARDS_SETTING, VersionedTable
from shoptrail.sources.database import Database
from shoptrail.sources.jsonlines import read_json_lines, write_json_lines
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    FEED_LINES,
    REGISTRATIONS,
    USERS,
)
from shoptrail.sources.tables import read_table, read_tables
from tests.support import (
    make_action,
    create_actions_df,
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    stopping_at_commit,
    touched_rows,
)


@pytest.fixture
def table_name() -> str:
    return f"actions_{uuid.uuid4().hex}"


def test_invalid_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    # The invalid lines are synthetic test data.
    record = {
        "logId": 1,
        "userId": 2,
        "actionTime": "2016-12-01 7:00:00",
        "actionType": 1,
    }
    invalid_lines = {
        "blank": " ",
        "malformed": json.dumps({**record, "purchaseMoney": "1.5"}),
        "missing_field": json.dumps({**record, "userId": None}),
        "bad_time": json.dumps({**record, "actionTime": "2016-12-01"}),
        "bad_amount": json.dumps({**record, "purchaseMoney": 1e12}),
    }
    lines = create_df(
        spark, FEED_LINES, enumerate([*invalid_lines.values(), json.dumps(record)])
    )
    for _ in range(2):
        loaded = activity_feed.load(lines, str(tmp_path))
        assert collect_sorted_rows(loaded.filter("accepted"), "line_id", "user_id") == [
            (5, 2)
        ]
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "feed_quarantine"))
        ) == [
            (line_id, text, reason)
            for line_id, (reason, text) in enumerate(invalid_lines.items())
        ]


def test_feed_merge_is_incremental_idempotent_and_recoverable(
    spark, awkward_dir, tmp_path
):
    log, lines = read_tables(spark, awkward_dir, ACTIVITY_LOG, FEED_LINES)

    def open_table():
        table = activity_feed.merged_log(spark, str(tmp_path))
        activity_feed.start_from(log, table)
        return table

    table = open_table()
    with stopping_at_commit(1), pytest.raises(InterruptedError):
        activity_feed.merge(lines, table)
    assert open_table().read().count() == log.count()

    for batch_filter in (
        "line_id < 500",
        "line_id >= 1200",
        "line_id < 1300",
        "line_id < 500",
    ):
        activity_feed.merge(lines.filter(batch_filter), open_table())
    assert_matches_sql(
        open_table().read().drop("line_id"), awkward_dir, jobs_sql.JSON_LOG_UPSERT
    )


def test_daily_loads_are_order_independent_idempotent_and_recoverable(
    spark, awkward_dir, tmp_path
):
    actions = read_table(spark, awkward_dir, ACTIONS)
    days = session_upsert.available_days(actions)

    def load(days_to_load):
        table = session_upsert.session_table(spark, str(tmp_path))
        session_upsert.load_days(actions, table, days_to_load)
        return table

    load([*days[1::2], date(2030, 1, 1)])
    with stopping_at_commit(1), pytest.raises(InterruptedError):
        load(days)
    load(days[5:])
    table = load(days)
    assert session_upsert.loaded_days(table) == set(days)
    assert load(days).version == table.version
    assert_matches_sql(table.read(), awkward_dir, jobs_sql.DAILY_SESSION_UPSERT)


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint, value string", "id div 10")
    table.append(spark.range(30).withColumn("value", F.lit("old")), step=1)
    snapshot = table.read()
    table.upsert(spark.range(28, 32).withColumn("value", F.lit("new")), ["id"])

    reopened = VersionedTable(spark, str(tmp_path), table.schema)
    assert collect_sorted_rows(reopened.read()) == [
        (n, "old" if n < 28 else "new") for n in range(32)
    ]
    assert reopened.notes == {"step": 1} and snapshot.count() == 30
    assert [path.rsplit("/")[-1] for path in reopened.unused_folders()] == ["part=2"]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first, second = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first.append(spark.range(2))
    with pytest.raises(FileExistsError):
        second.append(spark.range(5))
    assert VersionedTable(spark, str(tmp_path), "id bigint").read().count() == 2


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shoptrail.sinks.versioned._MAX_FOLDERS_PER_PART", 2)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(5)]
    assert len(table.read().inputFiles()) <= 2


@pytest.mark.parametrize("table", [ACTIVITY_LOG, REGISTRATIONS])
def test_json_lines_round_trip_preserves_values(spark, awkward_dir, tmp_path, table):
    path = str(tmp_path / "lines")
    write_json_lines(read_table(spark, awkward_dir, table), path, table)
    assert_matches_sql(
        read_json_lines(spark, path, table), awkward_dir, f"SELECT * FROM {table}"
    )


def test_failed_database_write_raises_and_rolls_back_partition(spark):
    derby = Database.in_process(spark)
    database = Database(
        derby.url, {"createTableColumnTypes": "id SMALLINT"}, batch_size=10
    )
    trailing_overflow_df = spark.range(32_700, 32_800, numPartitions=1)
    with pytest.raises(Py4JJavaError):
        database.append(trailing_overflow_df, "numbers")
    assert derby.read(spark, "numbers", "id bigint").isEmpty()


def test_database_replace_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    database = Database.in_process(spark)
    df = spark.range(5).withColumn("task_id", F.lit(1))
    database.append(df.withColumn("task_id", F.col("id") % 2), "numbers")
    original_append = Database.append
    pending_retries = [df.filter("id < 2")]

    def append_with_one_retried_task(self, batch_df, table):
        original_append(self, batch_df, table)
        if pending_retries and not batch_df.isEmpty():
            original_append(self, pending_retries.pop(), table)

    monkeypatch.setattr(Database, "append", append_with_one_retried_task)
    database.replace(df, "numbers", "task_id", [1])
    actual = collect_sorted_rows(
        database.read(spark, "numbers", "task_id int, id bigint")
    )
    assert not pending_retries and actual == [
        (0, 0),
        (0, 2),
        (0, 4),
        *[(1, n) for n in range(5)],
    ]


def test_failed_replace_preserves_existing_rows_in_all_tables(spark):
    database = Database.in_process(spark)
    old_df, new_df = (
        spark.range(n, n + 5).withColumn("task_id", F.lit(1)) for n in (0, 32_766)
    )
    smallint_database = Database(
        database.url, {"createTableColumnTypes": "id SMALLINT"}
    )
    database.replace(old_df, "wide", "task_id", [1])
    smallint_database.replace(old_df, "narrow", "task_id", [1])
    # The first writer fails while staging the rows, the second inside its transaction.
    for writer in (smallint_database, database):
        with pytest.raises(Py4JJavaError):
            writer.replace_together({"wide": new_df, "narrow": new_df}, "task_id", [1])
        for table in ("wide", "narrow"):
            assert collect_sorted_rows(
                database.read(spark, table, "id bigint, task_id int")
            ) == collect_sorted_rows(old_df)
    table_names = collect_sorted_rows(
        database.read(spark, "sys.systables", "tablename string")
    )
    assert not [name for (name,) in table_names if "STAGED" in name]


def test_late_arriving_action_touches_small_fraction_of_sessions(spark, tmp_path):
    with settings(spark, {KEY_SHARDS_SETTING: "32"}):
        table = session_upsert.session_table(spark, str(tmp_path))
        rows = [
            *(make_action(str(n)) for n in range(3200)),
            make_action("7", 9, action_date="2019-01-01"),
        ]
        session_upsert.load_days(
            create_actions_df(spark, rows), table, [date(2016, 10, 18)]
        )
    with stopping_at_commit(2), pytest.raises(InterruptedError):
        session_upsert.load_days(
            create_actions_df(spark, rows), table, [date(2019, 1, 1)]
        )
    with touched_rows() as row_counts:
        session_upsert.load_days(
            create_actions_df(spark, rows), table, [date(2019, 1, 1)]
        )
    assert max(row_counts) < 200 and table.read().count() == 3200
    assert collect_sorted_rows(
        table.read().filter("step_length > 1"), "session_id", "load_days"
    ) == [("7", 2)]
