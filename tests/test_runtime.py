"""Test intermediate table storage, predicate pushdown and column pruning."""

import re
from types import SimpleNamespace

import pytest

from shoptrail import files
from shoptrail.plans import (
    categories,
    jobs,
    pages,
    products,
    sessions,
    sessions_sql,
    users,
)
from shoptrail.runtime import (
    run_in_parallel,
    materialize,
    scratch_scope,
    settings,
    get_shared_dir,
)
from tests.support import assert_matches_sql, get_executed_plan, written_plans


def mock_cluster_session(checkpoint_dir: str | None):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_checkpoint_dir():
    assert get_shared_dir(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_materialize_writes_to_shared_dir(spark):
    materialized = materialize(spark.range(5))
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert materialized.count() == 5 and all(
        shared_dir in path for path in materialized.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(5)).inputFiles()[0]

    existing_path = write_scratch_file()
    with scratch_scope():
        scoped_paths = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file, write_scratch_file),
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, existing_path) and files.exists(
        spark, write_scratch_file()
    )


@pytest.mark.parametrize(
    ("report", "pushed", "unread"),
    [
        (sessions.session_stats, "In(action_date", "search_keyword"),
        (pages.page_conversion, "In(action_date", "user_id"),
        (
            products.area_top_products,
            "GreaterThanOrEqual(action_time,2016-10-03)",
            "session_id",
        ),
        (users.top_users_by_visits, "EqualTo(action_type,0)", "purchase_money"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_root, report, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        result = report(spark, str(data_root / "sf0.001"))
        plan = get_executed_plan(result)
    assert pushed in plan and unread not in plan


def test_day_boundaries_use_utc_regardless_of_session_time_zone(spark, awkward_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        result = sessions.session_sample(spark, awkward_dir)
        assert_matches_sql(result, awkward_dir, sessions_sql.SESSION_SAMPLE)


@pytest.mark.parametrize(
    "sql",
    [
        "VALUES ('a', 1.5), ('c', NULL)",
        "VALUES ('a', 1.5001), ('b', NULL)",
        "VALUES ('a', 1.5), ('b', 'NaN'::DOUBLE)",
        "VALUES ('a', NULL), ('b', 1.5)",
        "VALUES ('a', 1.5), ('b', NULL), ('b', NULL)",
    ],
)
def test_assert_matches_sql_detects_mismatches(spark, empty_dir, sql):
    result = spark.sql("VALUES ('b', NULL), ('a', 1.5D) AS t(name, amount)")
    sql_template = "SELECT name, amount::DOUBLE AS amount FROM ({}) t(name, amount)"
    assert_matches_sql(
        result, empty_dir, sql_template.format("VALUES ('a', 1.5), ('b', NULL)")
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(result, empty_dir, sql_template.format(sql))


def test_top_categories_scans_actions_once(spark, data_root, as_if_large):
    plan = get_executed_plan(
        categories.top_categories(spark, str(data_root / "sf0.001"))
    )
    assert len(re.findall(r"FileScan parquet \[action_date", plan)) == 1


def test_user_activity_rankings_scan_required_date_range_twice(
    spark, data_root, as_if_large
):
    with written_plans() as plans:
        jobs.user_activity_job(spark, str(data_root / "sf0.001"))
    *_, log_plan, rankings_plan = plans[None]
    assert ">= 2016-09-01" in log_plan and rankings_plan.count("FileScan parquet") == 2


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    def write_and_interrupt(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise InterruptedError("a stop made up for the test")

    first_version = files.write_once(spark, str(tmp_path), spark.range(1).write.parquet)
    with pytest.raises(InterruptedError):
        files.write_version(spark, str(tmp_path), write_and_interrupt)
    assert files.write_once(spark, str(tmp_path), write_and_interrupt) == first_version
    assert len(files.outdated_versions(spark, str(tmp_path))) == 1
