"""Tests that the abandoned-search stream evicts old state without losing late-arriving rows."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from shoptrail.plans import streams
from shoptrail.plans.streams_sql import STREAM_ABANDONED_SEARCHES
from shoptrail.runtime import settings
from shoptrail.sources.schemas import ACTIONS
from shoptrail.streaming.feeds import replay_table, read_parquet_stream
from shoptrail.streaming.searches import AbandonedSearches
from tests.support import (
    make_action,
    create_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    write_tables,
)
from tests.test_streams import SECONDS_TO_MIDNIGHT, StreamHarness

HOUR = 3600


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def search(session: str, seconds: int, **columns) -> dict:
    return make_action(session, seconds, search_keyword="tea", **columns)


def click(session: str, seconds: int) -> dict:
    return make_action(session, seconds, click_category_id=0)


def test_late_rows_correct_reported_results_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ACTIONS, AbandonedSearches)
    end_of_day = SECONDS_TO_MIDNIGHT - 1

    def process_batch(*rows: dict, **kwargs) -> list[tuple]:
        return [
            (session, user) for session, _, _, user in harness.deliver(*rows, **kwargs)
        ]

    first_batch = [
        search(name, end_of_day, user_id=5)
        for name in ("in time", "too slow", "withdrawn")
    ]
    first_batch += [
        click("in time", end_of_day + 300),
        click("too slow", end_of_day + 301),
    ]
    first_batch += [
        search("own click", 0, click_category_id=1),
        click("answered long ago", SECONDS_TO_MIDNIGHT),
    ]
    abandoned = [("too slow", 5), ("withdrawn", 5)]
    assert (
        process_batch(*first_batch) == abandoned
        and harness.new_job().reported.read().isEmpty()
    )
    assert process_batch(click("much later", 100 * HOUR), stop_at_commit=2) == abandoned
    assert (
        collect_sorted_rows(harness.new_job().reported.read(), "session_id", "user_id")
        == abandoned
    )

    late_rows = [
        click("withdrawn", SECONDS_TO_MIDNIGHT),
        search("answered long ago", end_of_day),
        search("new", 0),
    ]
    late_rows += [search("too slow", end_of_day, user_id=3)]
    assert process_batch(*late_rows, stop_at_commit=3) == [("new", 1), ("too slow", 3)]
    assert harness.new_job().late.read().count() == len(late_rows)
    with pytest.raises(ValueError, match="another wait"):
        AbandonedSearches(spark, harness.new_job().output, wait=60)


def test_state_is_bounded_and_future_timestamp_does_not_advance_watermark(
    spark, tmp_path
):
    rows = [search(str(minute), 60 * minute) for minute in range(4000)]
    rows += [search("wrong clock", 0, action_time="9999-12-31 23:59:59")]
    data_dir = write_tables(tmp_path, {ACTIONS: rows})
    job = AbandonedSearches(spark, str(tmp_path / "output"))
    sort_columns = ["action_date", "action_time"]
    (query,) = job.start(
        replay_table(spark, data_dir, ACTIONS, job.output, 4, sort_columns)
    )
    query.awaitTermination()
    state_sizes = [
        sum(state.numRowsTotal for state in p.stateOperators)
        for p in query.recentProgress
    ]
    assert (
        len(state_sizes) >= 4
        and max(state_sizes) < 1500
        and state_sizes[-1] <= (HOUR + 300) / 60 + 1
    )
    assert collect_sorted_rows(job.late.read(), "session_id") == [("wrong clock",)]
    assert job.reported.read().count() > 3900
    assert_matches_sql(job.result(), data_dir, STREAM_ABANDONED_SEARCHES)


def test_state_stores_only_distinct_searches(spark, tmp_path):
    rows = [search(str(session), 7 * session) for session in range(100)] * 3
    rows += [click(str(session), 600 + n) for session in range(100) for n in range(20)]
    data_dir = write_tables(
        tmp_path, {ACTIONS: [*rows, click("much later", 2 * HOUR)]}, 2
    )
    job = AbandonedSearches(spark, str(tmp_path / "output"))
    (query,) = job.start(
        read_parquet_stream(spark, f"{data_dir}/{ACTIONS}.parquet", ACTIONS)
    )
    query.awaitTermination()
    state_metrics = [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]
    assert sum(state.numRowsUpdated for state in state_metrics) == 100
    assert job.reported.read().count() == sum(
        not 300 <= 7 * n < 620 for n in range(100)
    )
    assert_matches_sql(job.result(), data_dir, STREAM_ABANDONED_SEARCHES)


def test_sample_replay_has_few_late_rows(spark, data_root, tmp_path):
    streams.stream_abandoned_searches(spark, str(data_root / "sf0.01"), str(tmp_path))
    job = AbandonedSearches(spark, str(tmp_path))
    assert 0 < job.late.read().count() < job.history.read().count() / 50


def test_out_of_order_rows_near_watermark_match_batch_result(spark, tmp_path):
    rng = random.Random(0)
    rows = [search("before 1970", -(2 * 10**9))]
    for _ in range(3000):
        session = str(rng.randrange(400))
        seconds = SECONDS_TO_MIDNIGHT + 100 * rng.randrange(-12, 12)
        search_row = search(session, seconds, user_id=rng.choice([None, 1, 2]))
        rows.append(rng.choice([search_row, search_row, click(session, seconds)]))
    data_dir = write_tables(tmp_path, {ACTIONS: rows})
    ranked_rows = enumerate(sorted(rows, key=lambda row: row["action_time"]))
    arrivals = [
        row
        for _, row in sorted(ranked_rows, key=lambda p: p[0] + rng.expovariate(1 / 300))
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    job = AbandonedSearches(spark, str(tmp_path / "output"), lateness=100)
    (query,) = job.start(
        read_parquet_stream(spark, str(input_dir), ACTIONS), interval="10 milliseconds"
    )
    try:
        for offset in range(0, len(arrivals), 760):
            staging_file = tmp_path / f"{offset}.parquet"
            pq.write_table(
                create_arrow_table(ACTIONS, arrivals[offset : offset + 760]),
                staging_file,
            )
            staging_file.rename(input_dir / staging_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert 100 < job.late.read().count() < 2000
    assert_matches_sql(job.result(), data_dir, STREAM_ABANDONED_SEARCHES)
