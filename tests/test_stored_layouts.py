"""Tests for shuffle-free joins on the session store and data skipping on compacted tables."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import shoptrail
from shoptrail import files
from shoptrail.functions.times import parse_time
from shoptrail.jobs import compaction, session_store
from shoptrail.plans.defaults import LOOKUP_COLUMNS
from shoptrail.runtime import settings
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import read_table
from tests.support import (
    make_action,
    create_actions_df,
    get_executed_plan,
    collect_sorted_rows,
    stopping_at_commit,
)

# Uses an embedded Hive catalog. Builds the store if given input data, then runs the join.
HIVE_SCRIPT = """
import sys
from shoptrail import build_session
from shoptrail.jobs import session_store
from shoptrail.sources.tables import read_table

hive = {"spark.sql.catalogImplementation": "hive", "spark.sql.autoBroadcastJoinThreshold": "-1"}
spark = build_session("store", "local[2]", {**hive, "spark.sql.shuffle.partitions": "2"})
for data_dir, folder in zip(sys.argv[1:], sys.argv[2:]):
    session_store.build(read_table(spark, data_dir, "user_visit_action"), "kept", folder, 3)
joined = session_store.actions_with_sessions(spark, "kept")
print(joined.count())
joined.explain()
"""


def test_bucketed_tables_join_and_aggregate_without_shuffle(spark, data_root, tmp_path):
    actions = read_table(spark, str(data_root / "sf0.001"), ACTIONS)
    results = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for num_buckets in (3, 16):
            session_store.build(actions, "plain", str(tmp_path), num_buckets)
            joined = session_store.actions_with_sessions(spark, "plain")
            plan = get_executed_plan(joined.groupBy("session_id").agg(F.max("page_id")))
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            results.append(collect_sorted_rows(joined))
    assert results[0] == results[1] != []
    for table in session_store.open_tables(spark, "plain"):
        assert len(table.inputFiles()) == 16
        for file in table.inputFiles():
            session_ids = pq.read_table(file)["session_id"].to_pylist()
            assert session_ids == sorted(session_ids)


def test_bucket_count_scales_with_row_count(spark, tmp_path):
    num_buckets = 3 * spark.sparkContext.defaultParallelism
    rows = [make_action(str(n // 2), n) for n in range(200 * num_buckets)]
    with settings(spark, {"spark.shoptrail.task.rows": "200"}):
        session_store.build(create_actions_df(spark, rows), "grown", str(tmp_path))
    stored_actions, _ = session_store.open_tables(spark, "grown")
    row_counts = [pq.read_table(file).num_rows for file in stored_actions.inputFiles()]
    assert len(row_counts) == num_buckets and max(row_counts) < 400
    joined = session_store.actions_with_sessions(spark, "grown")
    assert collect_sorted_rows(joined, "visit_length", "step_length") == [(1, 2)] * len(
        rows
    )
    assert not spark.catalog.listTables(pattern="shoptrail_draft_*")


def test_skewed_session_is_split_across_partitions(spark, as_if_large, tmp_path):
    rows = [make_action("crawler" if n % 2 else str(n), n) for n in range(4000)]
    session_store.build(create_actions_df(spark, rows), "skewed", str(tmp_path), 8)
    joined = session_store.actions_with_sessions(spark, "skewed")
    assert "Exchange hashpartitioning" not in get_executed_plan(joined)
    result = joined.select("step_length", F.spark_partition_id()).collect()
    assert Counter(length for length, _ in result) == {1: 2000, 2000: 2000}
    assert max(Counter(partition_id for _, partition_id in result).values()) < 1000


def test_interrupted_build_keeps_previous_store_until_rerun(spark, tmp_path):
    def build_store(session_id: str) -> None:
        session_store.build(
            create_actions_df(spark, [make_action(session_id)]),
            "again",
            str(tmp_path),
            2,
        )

    def read_session_ids() -> list[tuple]:
        return collect_sorted_rows(
            session_store.actions_with_sessions(spark, "again"), "session_id"
        )

    build_store("first")
    with stopping_at_commit(2), pytest.raises(InterruptedError):
        build_store("second")
    assert read_session_ids() == [("first",)]
    build_store("second")
    spark.sql(
        "ALTER TABLE again_actions SET TBLPROPERTIES ('shoptrail.build' = 'another')"
    )
    with pytest.raises(RuntimeError, match="different builds"):
        read_session_ids()
    session_store.register_tables(spark, "again", str(tmp_path))
    assert read_session_ids() == [("second",)]


def test_build_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("theirs_sessions")
    with pytest.raises(ValueError, match="not part of a session store"):
        session_store.build(create_actions_df(spark, []), "theirs", str(tmp_path))
    assert spark.table("theirs_sessions").count() == 3


def test_store_persists_across_runs_in_hive_catalog(awkward_dir, tmp_path):
    env = {**os.environ, "PYTHONPATH": str(Path(shoptrail.__file__).parents[1])}

    def run_script(*args: str) -> list[str]:
        command = [sys.executable, "-c", HIVE_SCRIPT, *args]
        return subprocess.check_output(
            command, cwd=tmp_path, env=env, text=True
        ).split()

    first_output = run_script(awkward_dir, str(tmp_path / "store"))
    second_output = run_script()
    assert int(first_output[0]) == int(second_output[0]) > 0
    assert "SortMergeJoin" in second_output and "Exchange" not in second_output


def write_unclustered(df, table_dir: Path, num_files: int = 20) -> str:
    files.write_version(
        df.sparkSession, str(table_dir), df.repartition(num_files).write.parquet
    )
    return str(table_dir)


def mean_scan_fraction(table, column: str, by_row_group: bool) -> float:
    """Return the mean fraction of rows a lookup scans after min/max file or row group pruning."""
    chunks = []
    for file in map(
        pq.ParquetFile, (uri.removeprefix("file://") for uri in table.inputFiles())
    ):
        row_groups = [[n] for n in range(file.num_row_groups)]
        for indices in row_groups if by_row_group else [sum(row_groups, [])]:
            chunks.append(file.read_row_groups(indices, [column])[column])
    counts_and_values = [(len(chunk), chunk.drop_null().to_numpy()) for chunk in chunks]
    keys = np.unique(np.concatenate([values for _, values in counts_and_values]))
    mean_rows_scanned = sum(
        n * np.mean((v.min() <= keys) & (keys <= v.max()))
        for n, v in counts_and_values
        if len(v)
    )
    return mean_rows_scanned / sum(map(len, chunks))


@pytest.mark.parametrize(("scale", "max_files"), [("sf0.01", 32), ("sf0.1", 27)])
def test_user_and_product_lookups_skip_most_files(
    spark, data_root, tmp_path, scale, max_files
):
    actions = read_table(spark, str(data_root / scale), ACTIONS)
    table_dir = write_unclustered(actions, tmp_path)
    compaction.compact(spark, table_dir, LOOKUP_COLUMNS, max_files)
    table = compaction.read(spark, table_dir)
    assert table.exceptAll(actions).isEmpty() and table.count() == actions.count()
    row_counts = [
        pq.read_metadata(uri.removeprefix("file://")).num_rows
        for uri in table.inputFiles()
    ]
    assert len(row_counts) == max_files and max(row_counts) < 1.2 * min(row_counts)
    for column in LOOKUP_COLUMNS:
        assert mean_scan_fraction(table, column, by_row_group=False) < 0.35
        assert (
            scale == "sf0.01"
            or mean_scan_fraction(table, column, by_row_group=True) < 0.35 / 2
        )
        value = actions.select(column).dropna().first()[0]
        matches = compaction.lookup_rows(spark, table_dir, column, value)
        assert len(matches.inputFiles()) < max_files / 2
        assert collect_sorted_rows(matches) == collect_sorted_rows(
            actions.filter(F.col(column) == value)
        )
        assert compaction.lookup_rows(spark, table_dir, column, -(2**63)).isEmpty()


def test_compaction_preserves_rows(spark, any_dir, tmp_path):
    actions = read_table(spark, any_dir, ACTIONS).withColumns(
        {"a.map": F.create_map(F.lit(1), "page_id"), "time": parse_time("action_time")}
    )
    table_dir = write_unclustered(actions, tmp_path)
    compaction.compact(spark, table_dir, ["session_id", "time", "user_id"], 3)
    table = compaction.read(spark, table_dir)
    assert len(table.inputFiles()) <= 3
    assert Counter(map(str, table.collect())) == Counter(map(str, actions.collect()))


def test_interrupted_or_corrupt_compaction_keeps_original_files(
    spark, tmp_path, monkeypatch
):
    table_dir = write_unclustered(
        spark.range(500).withColumn("other", F.lit(None).cast("long")), tmp_path
    )
    with stopping_at_commit(2), pytest.raises(InterruptedError):
        compaction.compact(spark, table_dir, ["id"], 2)
    # Simulate data corruption by swapping two columns.
    swapped = compaction.read(spark, table_dir).selectExpr("other AS id", "id AS other")
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(compaction, "z_ordered", lambda *_: swapped)
        compaction.compact(spark, table_dir, ["id"], 2)
    assert len(compaction.read(spark, table_dir).inputFiles()) == 20
    assert collect_sorted_rows(compaction.lookup_rows(spark, table_dir, "id", 7)) == [
        (7, None)
    ]

    compaction.compact(spark, table_dir, ["id"], 2)
    compacted_files = compaction.read(spark, table_dir).inputFiles()
    compaction.compact(spark, table_dir, ["id"], 2)
    assert (
        compaction.read(spark, table_dir).inputFiles() == compacted_files
        and len(compacted_files) == 2
    )


def test_compaction_merges_file_schemas(spark, tmp_path):
    def write_mixed_schemas(path: str) -> None:
        for columns in ("1 AS id, 'a' AS early", "2 AS id, 'b' AS late"):
            spark.sql(f"SELECT {columns}").write.mode("append").parquet(path)

    files.write_version(spark, str(tmp_path), write_mixed_schemas)
    compaction.compact(spark, str(tmp_path), ["id"], 1)
    table = compaction.read(spark, str(tmp_path))
    assert collect_sorted_rows(table, "id", "early", "late") == [
        (1, "a", None),
        (2, None, "b"),
    ]


def test_deliveries_are_idempotent_and_compacted_incrementally(spark, tmp_path):
    table_dir = write_unclustered(spark.range(3000), tmp_path, 4)
    compaction.compact(spark, table_dir, ["id"], 2)
    base_files = set(compaction.read(spark, table_dir).inputFiles())
    delta = spark.range(0, 100, 1, 5).withColumn("note", F.lit("late"))
    with stopping_at_commit(1), pytest.raises(InterruptedError):
        compaction.deliver(delta, table_dir, "monday")
    assert set(compaction.read(spark, table_dir).inputFiles()) == base_files

    def redeliver_and_list_files() -> set[str]:
        compaction.deliver(delta, table_dir, "monday")
        assert collect_sorted_rows(
            compaction.lookup_rows(spark, table_dir, "id", 7)
        ) == [(7, None), (7, "late")]
        assert compaction.read(spark, table_dir).count() == 3100
        return set(compaction.read(spark, table_dir).inputFiles())

    assert len(redeliver_and_list_files() - base_files) == 5
    compaction.compact_deltas(spark, table_dir)
    compacted_files = redeliver_and_list_files()
    assert base_files < compacted_files and len(compacted_files) == 3
    compaction.compact(spark, table_dir, ["id"], 2)
    assert len(redeliver_and_list_files()) == 2
    with pytest.raises(ValueError, match="other types for note"):
        compaction.deliver(delta.withColumn("note", F.lit(1)), table_dir, "tuesday")
    with pytest.raises(ValueError, match="no plain name"):
        compaction.deliver(delta, table_dir, "../tuesday")
