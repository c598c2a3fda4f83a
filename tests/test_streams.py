"""Tests for streaming jobs: per-batch results, late data, corrections and failure recovery."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail import files
from shoptrail.plans import streams, streams_sql
from shoptrail.runtime import settings
from shoptrail.sinks.versioned import KEY_SHARDS_SETTING, VersionedTable
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    CITIES,
    FEED_LINES,
    PRODUCTS,
    REGISTRATIONS,
)
from shoptrail.sources.tables import read_table
from shoptrail.streaming.blacklist import ClickBlacklist
from shoptrail.streaming.counts import (
    AreaTopProducts,
    HourlyCategoryCounts,
    KeywordTrends,
)
from shoptrail.streaming.feeds import replay_table, read_parquet_stream
from shoptrail.streaming.sessions import OrderPaymentMatch, PageConversion, SessionStats
from shoptrail.streaming.users import FeedUserTotals, FirstWeekTotals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_action,
    create_arrow_table,
    assert_matches_sql,
    at,
    create_df,
    collect_sorted_rows,
    stopping_at_commit,
    touched_rows,
    write_tables,
)

DAY = date(2016, 10, 18)
SECONDS_TO_MIDNIGHT = 43_200


class StreamHarness:
    """Delivers one file at a time, recreating the job for each file to simulate a restart."""

    def __init__(self, spark, folder, table, job_class, *job_args):
        self.spark = spark
        self.table = table
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.new_job = lambda: job_class(spark, str(folder / "output"), *job_args)

    def deliver(self, *rows, stop_at_commit: int | None = None) -> list[tuple]:
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            create_arrow_table(self.table, rows), self.inbox / f"{file_index}.parquet"
        )
        stream = read_parquet_stream(self.spark, str(self.inbox), self.table)
        if stop_at_commit:
            with stopping_at_commit(stop_at_commit), pytest.raises(
                StreamingQueryException
            ):
                self.new_job().catch_up(stream)
        return collect_sorted_rows(self.new_job().catch_up(stream))

    def quarantine(self):
        return self.spark.read.parquet(self.new_job().quarantine_path)


@pytest.fixture
def deliveries(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda *args: StreamHarness(spark, tmp_path, *args)


def test_late_action_moves_session_to_earlier_day(deliveries):
    harness = deliveries(ACTIONS, SessionStats)
    assert harness.deliver(make_action("s", SECONDS_TO_MIDNIGHT)) == [
        (at(SECONDS_TO_MIDNIGHT), 1, 1, 1, 0)
    ]
    assert harness.deliver(make_action("s", 5), stop_at_commit=2) == [
        (at(0), 1, 2, 0, SECONDS_TO_MIDNIGHT - 5)
    ]


@pytest.mark.parametrize("commit", [1, 2])
def test_late_action_retracts_page_transition(deliveries, commit):
    harness = deliveries(ACTIONS, PageConversion, (1, 2))
    later_day = date(2016, 10, 21)
    initial_views = make_action("s", 0, page_id=1), make_action(
        "s", 3 * 86_400, page_id=2
    )
    initial_rates = harness.deliver(*initial_views, stop_at_commit=commit)
    assert initial_rates == [(DAY, 1, 0, 1, 0.0), (later_day, 1, 1, 0, None)]
    assert harness.deliver(make_action("s", 5, page_id=2)) == [
        (DAY, 1, 1, 1, 1.0),
        (later_day, 1, 0, 0, None),
    ]


def test_payment_matches_order_whichever_arrives_first(deliveries):
    harness = deliveries(ACTIONS, OrderPaymentMatch)
    order_seconds = SECONDS_TO_MIDNIGHT - 1
    order = make_action("s", order_seconds, order_category_ids="")
    assert (
        harness.deliver(make_action("s", order_seconds + 1800, pay_category_ids="1"))
        == []
    )
    matched = harness.deliver(order, order, stop_at_commit=1)
    assert matched == [("s", at(order_seconds), at(order_seconds + 1800), 1800)]
    earlier_payment = make_action("s", SECONDS_TO_MIDNIGHT, pay_category_ids="1")
    assert harness.deliver(earlier_payment) == [
        ("s", at(order_seconds), at(SECONDS_TO_MIDNIGHT), 1)
    ]


def test_product_reenters_top_n_with_cumulative_count(spark, deliveries):
    cities = create_df(spark, CITIES, [(1, "Aa", "North")])
    products = create_df(spark, PRODUCTS, [(1, "cup", None), (2, "pot", None)])
    harness = deliveries(ACTIONS, AreaTopProducts, cities, products, 1)
    cup_click, pot_click = (
        make_action(None, city_id=1, click_product_id=product_id)
        for product_id in (1, 2)
    )
    assert harness.deliver(cup_click, cup_click, pot_click) == [
        (DAY, "North", 1, 1, "cup", 2)
    ]
    assert harness.deliver(pot_click, pot_click, stop_at_commit=1) == [
        (DAY, "North", 1, 2, "pot", 3)
    ]
    assert harness.deliver(cup_click) == [(DAY, "North", 1, 1, "cup", 3)]


def test_late_search_counts_in_all_four_sliding_windows(deliveries):
    harness = deliveries(ACTIONS, KeywordTrends)
    search, later_search = (
        make_action("s", seconds, search_keyword="tea") for seconds in (0, 10**7)
    )
    harness.deliver(search, later_search)
    windows = harness.deliver(search, stop_at_commit=1)
    assert windows[:4] == [
        (at(hours * 3600), 1, "tea", 2) for hours in (-18, -12, -6, 0)
    ]


def test_rows_past_allowed_lateness_are_quarantined_once(deliveries):
    harness = deliveries(ACTIONS, HourlyCategoryCounts)
    dates = ("2016-10-19", "2016-10-20", None)
    rows = [
        make_action("s", click_category_id=1, pay_category_ids="1,1", action_date=d)
        for d in dates
    ]
    assert harness.deliver(*rows, stop_at_commit=1) == [(at(0), 1, 1, 0, 2)]
    assert harness.deliver(rows[0]) == [(at(0), 1, 2, 0, 4)]
    assert collect_sorted_rows(harness.quarantine(), "action_date") == [
        (None,),
        ("2016-10-20",),
    ]


def line(
    line_id: int, user_id: int, amount: float, log_id: int = 1, seconds: int = 0
) -> tuple:
    entry = {
        "logId": log_id,
        "userId": user_id,
        "actionTime": str(at(seconds)),
        "actionType": 1,
    }
    return line_id, json.dumps({**entry, "purchaseMoney": amount})


def test_timestamp_correction_recomputes_last_action(deliveries):
    harness = deliveries(FEED_LINES, FeedUserTotals)
    first_batch = line(1, 7, 1.0, log_id=2**24, seconds=5), line(2, 7, 1.0, seconds=9)
    assert harness.deliver(*first_batch) == [(7, 0, 2, 2.0, at(9))]
    assert harness.deliver(line(3, 7, 1.0), stop_at_commit=1) == [(7, 0, 2, 2.0, at(5))]


def test_correction_reassigns_entry_to_new_user(deliveries):
    harness = deliveries(FEED_LINES, FeedUserTotals)
    assert harness.deliver(line(1, 7, 1.5), (2, "")) == [(7, 0, 1, 1.5, at(0))]
    assert harness.deliver(line(9, 8, 2.5), stop_at_commit=2) == [(8, 0, 1, 2.5, at(0))]
    assert harness.deliver(line(5, 7, 4.0)) == [(8, 0, 1, 2.5, at(0))]
    assert collect_sorted_rows(harness.quarantine()) == [(2, "", "blank")]


def test_first_week_totals_apply_each_batch_exactly_once(spark, deliveries):
    registrations = create_df(spark, REGISTRATIONS, [(1, "ann", str(at(0)))])
    harness = deliveries(ACTIVITY_LOG, FirstWeekTotals, registrations)
    later_purchase, earlier_purchase = (
        (1, 1, str(at(seconds)), 1, 0.1) for seconds in (9, 5)
    )
    assert harness.deliver(later_purchase, later_purchase) == [(1, 2, 0.2, at(9))]
    assert harness.deliver(earlier_purchase, stop_at_commit=1) == [(1, 3, 0.3, at(5))]

    # A failure between the table update and Spark's checkpoint commit replays the batch.
    job = harness.new_job()
    job.apply(create_df(spark, ACTIVITY_LOG, [earlier_purchase]), batch_id=1)
    assert collect_sorted_rows(job.result()) == [(1, 3, 0.3, at(5))]


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_table_emits_all_rows_in_multiple_batches(spark, tmp_path, file_count):
    table_dir = tmp_path / f"{ACTIONS}.parquet"
    table_dir.mkdir()
    for file_index in range(file_count):
        rows = [
            make_action("s", seconds) for seconds in range(file_index, 60, file_count)
        ]
        pq.write_table(
            create_arrow_table(ACTIONS, rows), table_dir / f"{file_index}.parquet"
        )
    job = SessionStats(spark, str(tmp_path / "output"))
    (query,) = job.start(
        replay_table(spark, str(tmp_path), ACTIONS, job.output, batches=3)
    )
    query.awaitTermination()
    assert [progress.numInputRows > 0 for progress in query.recentProgress] == [
        True
    ] * 3
    assert collect_sorted_rows(job.result()) == [(at(0), 1, 60, 0, 59)]


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = SessionStats(spark, str(tmp_path / "output"))
    (query,) = job.start(
        read_parquet_stream(spark, str(input_dir), ACTIONS), interval="200 milliseconds"
    )
    try:
        for seconds, expected in ((0, (1, 1, 1, 0)), (7, (1, 2, 0, 7))):
            staged_file = tmp_path / f"{seconds}.parquet"
            pq.write_table(
                create_arrow_table(ACTIONS, [make_action("s", seconds)]), staged_file
            )
            staged_file.rename(input_dir / staged_file.name)
            query.processAllAvailable()
            assert collect_sorted_rows(job.result()) == [(at(0), *expected)]
    finally:
        query.stop()


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_late_click_blocks_previously_accepted_clicks(deliveries, commit):
    harness = deliveries(ACTIONS, ClickBlacklist, 2)
    next_day = date(2016, 10, 19)

    def make_click(seconds: int, product_id: int, user_id: int | None = 1) -> dict:
        return make_action(None, seconds, click_product_id=product_id, user_id=user_id)

    first_batch = [
        make_click(9, 7),
        make_click(9, 8),
        make_click(SECONDS_TO_MIDNIGHT, 7),
        *[make_click(20, 8, None)] * 3,
    ]
    assert harness.deliver(*first_batch) == [
        (DAY, 7, 1, 0),
        (DAY, 8, 4, 0),
        (next_day, 7, 1, 0),
    ]
    counts = harness.deliver(make_click(5, 7), make_click(10, 6), stop_at_commit=commit)
    assert counts == [
        (DAY, 6, 0, 1),
        (DAY, 7, 2, 0),
        (DAY, 8, 4, 0),
        (next_day, 7, 0, 1),
    ]
    assert collect_sorted_rows(harness.new_job().blacklist.read()) == [(1, at(9))]


@pytest.mark.parametrize("file_count", [1, 4])
def test_replayed_streams_recover_and_are_idempotent(
    spark, tmp_path, monkeypatch, file_count
):
    data_dir = write_tables(tmp_path / "shop", generate_edge_case_tables(), file_count)
    original_create_text = files.create_text
    interrupted_jobs = set()

    def fail_second_batch_once_per_job(session, path, text):
        job_name = path.split("/")[-4]
        if path.endswith("/versions/2.json") and job_name not in interrupted_jobs:
            interrupted_jobs.add(job_name)
            raise InterruptedError("a stop made up for the test")
        original_create_text(session, path, text)

    def check_recovery(name: str) -> None:
        session = spark.newSession()
        output_dir = str(tmp_path / name)
        session.conf.set("spark.sql.shuffle.partitions", "2")
        session.conf.set(KEY_SHARDS_SETTING, "2")
        with pytest.raises(StreamingQueryException):
            getattr(streams, name)(session, data_dir, output_dir)
        for _ in range(2):
            result = getattr(streams, name)(session, data_dir, output_dir)
            assert_matches_sql(result, data_dir, getattr(streams_sql, name.upper()))

    monkeypatch.setattr(files, "create_text", fail_second_batch_once_per_job)
    with ThreadPoolExecutor(5) as pool:
        list(
            pool.map(
                check_recovery,
                [name for name in vars(streams) if name.startswith("stream_")],
            )
        )
    for name, job_class, table in (
        ("stream_hourly_category_counts", HourlyCategoryCounts, ACTIONS),
        ("stream_json_user_totals", FeedUserTotals, FEED_LINES),
    ):
        job = job_class(spark, str(tmp_path / name))
        rejected = job.set_aside(read_table(spark, data_dir, table))
        assert (
            collect_sorted_rows(spark.read.parquet(job.quarantine_path))
            == collect_sorted_rows(rejected)
            != []
        )


@pytest.mark.parametrize(
    "job",
    [
        (SessionStats,),
        (PageConversion, (1, 2)),
        (OrderPaymentMatch,),
        (ClickBlacklist,),
    ],
)
def test_late_action_touches_small_fraction_of_daily_rows(spark, deliveries, job):
    harness = deliveries(ACTIONS, *job)
    action_fields = {"page_id": 1, "order_category_ids": "1", "click_product_id": 1}
    with settings(spark, {KEY_SHARDS_SETTING: "32"}):
        before = harness.deliver(
            *[make_action(str(n), user_id=n, **action_fields) for n in range(3200)]
        )
    with touched_rows() as row_counts:
        after = harness.deliver(make_action("7", -1, user_id=7, **action_fields))
    assert after != before and 0 < max(row_counts[:-1]) < 200


def test_retracting_last_action_touches_small_fraction_of_entries(spark, deliveries):
    harness = deliveries(FEED_LINES, FeedUserTotals)
    with settings(spark, {KEY_SHARDS_SETTING: "32"}):
        harness.deliver(
            *[line(n, n // 2, 1.0, log_id=n << 17, seconds=n) for n in range(3200)]
        )
    with touched_rows() as row_counts:
        totals = harness.deliver(line(9999, 0, 1.0, log_id=15 << 17, seconds=-1))
    assert totals[7] == (7, 0, 1, 1.0, at(14)) and 0 < max(row_counts[:-1]) < 300


def count_written_rows(folder) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_repeated_appends_have_bounded_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shoptrail.sinks.versioned._MAX_FOLDERS_PER_PART", 4)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for start_id in range(0, 100_000, 1000):
        table.append(spark.range(start_id, start_id + 1000, 1, 1))
    assert table.read().distinct().count() == table.read().count() == 100_000
    assert count_written_rows(tmp_path) < 100_000 * math.log2(100)
    assert len(table.read().inputFiles()) < 10


def test_batches_write_totals_only_for_affected_users(spark, tmp_path, monkeypatch):
    job = FeedUserTotals(spark, str(tmp_path))

    def apply_batch(batch_id: int, num_users: int, amount: float) -> None:
        lines = [
            line(batch_id * 10_000 + n, n, amount, log_id=n) for n in range(num_users)
        ]
        job.apply(job.changes(create_df(spark, FEED_LINES, lines)), batch_id)

    apply_batch(0, 5000, 1.0)
    apply_batch(1, 500, 2.0)
    apply_batch(2, 500, 3.0)
    apply_batch(3, 500, 4.0)
    assert count_written_rows(tmp_path / "user_totals") == count_written_rows(
        tmp_path / "entries"
    )
    assert count_written_rows(tmp_path / "entries") == 6500
    monkeypatch.setattr("shoptrail.sinks.versioned._MAX_FOLDERS_PER_PART", 4)
    apply_batch(4, 100, 5.0)
    assert max(job.totals.read().count(), job.entries.read().count()) <= 5600
    assert collect_sorted_rows(job.result().groupBy("spend").count()) == [
        (1.0, 4500),
        (4.0, 400),
        (5.0, 100),
    ]
