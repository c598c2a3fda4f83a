"""Test that each CLI subcommand dispatches to its job."""

import json
import shutil
from pathlib import Path

import pytest

from shoptrail.cli import main
from shoptrail.jobs import compaction, user_activity
from shoptrail.sources.database import Database
from shoptrail.sources.schemas import ACTIVITY_LOG, REGISTRATIONS
from shoptrail.sources.tables import read_tables
from tests.awkward import BIG_ID

MONTH = "2016-10-01 2016-10-31"
PERIOD_ARGS = (
    f"--period {MONTH} --current {MONTH} --registered {MONTH} --previous 2016-09-01"
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    def invoke(command: str, status: int = 0) -> str:
        io_args = f"--data-dir {awkward_dir} --output {tmp_path}/out"
        assert (
            main(command.format(data=awkward_dir, tmp=tmp_path, io=io_args).split())
            == status
        )
        return "".join(capsys.readouterr())

    return invoke


@pytest.mark.parametrize(
    ("command", "printed", "written"),
    [
        ("list-reports", "session_stats: A cohort's size", ""),
        ("report row_count --data-dir {data}", "row_count", ""),
        (
            "report session_stats --data-dir {data} --period 2020-01-01 2020-01-02",
            "NULL",
            "",
        ),
        ("report product_status {io}", "", "out/_SUCCESS"),
        (
            "session-analysis 0 --sample-budget 5 {io}",
            "[0]",
            "out/session_aggr_stat/task_id=0",
        ),
        ("area-products {io}", "[12, 13]", "out/area_top_products/task_id=12"),
        ("task-queue {io}", "bad_page_flow", "out/rejected_tasks"),
        ("run-tasks 7 12 {io}", "[7, 12]", "out/page_convert_rate/task_id=7"),
        (
            "erase-users --accounts {data}/user_info.parquet {io}",
            "",
            "out/user_info/_versions/2",
        ),
        ("suggest-searches {io}", "", "out/search_suggestions"),
        ("profile-feed {io}", "$.client.userId", "out/_versions/1"),
        ("profile-feed --extend {io}", "$.client.userId", "out/_versions/1"),
        ("store-sessions cli_store --buckets 2 {io}", "", "out/_versions/1"),
        ("session-histories {io}", "", "out/session_histories"),
        ("audit-sample --size 5 {io}", "", "out/_SUCCESS"),
        ("crawler-encounters {io}", "", "out/_SUCCESS"),
        (
            "compact --input {data}/user_info.parquet --keys age --output {tmp}",
            "",
            "_versions/2",
        ),
        ("load-feed {io}", "accepted", "out/feed_quarantine"),
        ("merge-feed {io}", "", "out/versions/2.json"),
        ("upsert-sessions 2016-10-18 2016-10-17 {io}", "2 days", "out/versions/1.json"),
        ("export-records {io}", "", "out/session_records"),
        ("daily-traffic --date 2016-10-18 --data-dir {data}", "yesterday_sessions", ""),
        (
            "load-actions --input {data}/user_visit_action.parquet --into cli_actions "
            "--quarantine {tmp}/bad",
            "",
            "bad/load_day=undated",
        ),
    ],
)
def test_command(run, tmp_path, command, printed, written):
    assert printed in run(command)
    assert (tmp_path / written).exists()


def test_commands_read_upstream_command_output(run, tmp_path):
    run("merge-feed {io}")
    assert "added" in run(
        "reconcile {data}/user_action_log.parquet {tmp}/out --output {tmp}/audit"
    )
    run("store-audiences {io}")
    run(
        f"list-audiences --sets {{tmp}}/out --period {MONTH} --did pay --output {{tmp}}/payers"
    )
    assert (tmp_path / "payers" / "_SUCCESS").exists()


def test_erase_users_fails_if_files_from_previous_run_remain(spark, run, tmp_path):
    for user in (1, 2):
        spark.range(user, user + 1).toDF("user_id").write.parquet(
            str(tmp_path / str(user))
        )
    run("erase-users --accounts {tmp}/1 {io}")
    assert "purge these folders" in run("erase-users --accounts {tmp}/2 {io}", status=1)


def test_sql_command_registers_tables_and_functions(spark, awkward_dir, capsys):
    assert (
        main(
            ["sql", "SELECT area_level(area) FROM city_info", "--data-dir", awkward_dir]
        )
        == 0
    )
    assert "C Level" in capsys.readouterr().out


def test_unknown_task_exits_with_error(run):
    assert "task 99 does not exist" in run("page-conversion 99 {io}", status=1)


def test_writes_results_and_details_to_database(spark, run, tmp_path):
    database = Database.in_process(spark)
    (tmp_path / "db.json").write_text(
        json.dumps({"url": database.url, "batch_size": 50})
    )
    run("page-conversion 7 8 --publish --database {tmp}/db.json {io}")
    run(f"export-detail {BIG_ID} --database {{tmp}}/db.json --data-dir {{data}}")
    assert database.read(spark, "page_convert_rate", "task_id bigint").count() == 2
    assert database.read(spark, "session_detail", "task_id bigint").first() == (BIG_ID,)


def test_user_activity_reads_files_and_rejects_invalid_dates(
    spark, run, awkward_dir, tmp_path
):
    tables = read_tables(spark, awkward_dir, ACTIVITY_LOG, REGISTRATIONS)
    log_path, registrations_path = user_activity.write_json_inputs(
        *tables, str(tmp_path)
    )
    path_args = (
        f"--log {log_path} --registrations {registrations_path} --output {tmp_path}"
    )
    command = f"user-activity {path_args} {PERIOD_ARGS}"
    assert "top_users_by_spend_growth" in run(f"{command} 2016-09-30")
    with pytest.raises(SystemExit):
        run(f"{command} 2016-09-31")


def test_stream_processes_available_files(run, awkward_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(awkward_dir) / f"{ACTIVITY_LOG}.parquet", tmp_path / "inbox")
    assert "first_purchase" in run("stream first-week --input {tmp}/inbox {io}")


def test_deliver_appends_to_compacted_table(spark, awkward_dir, tmp_path):
    io_args = ["--input", f"{awkward_dir}/user_info.parquet", "--output", str(tmp_path)]
    assert main(["compact", "--keys", "age", "--files", "2", *io_args]) == 0
    assert main(["deliver", "monday", *io_args]) == 0
    source_count = spark.read.parquet(io_args[1]).count()
    assert compaction.read(spark, str(tmp_path)).count() == 2 * source_count > 0
