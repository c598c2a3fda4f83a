"""Test interval joins and crawler session overlaps against brute-force pairwise comparisons."""

from __future__ import annotations

import random

import pytest

from shoptrail.analyses import crawlers
from shoptrail.operators.intervals import containment_join, overlap_join
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted_rows, written_plans


def generate_intervals(seed: int, count: int) -> list[tuple]:
    """Generate intervals of widely varying length around zero, so many touch, nest or coincide."""
    rng = random.Random(seed)
    starts = [rng.randrange(-70, 70) for _ in range(count)]
    lengths = rng.choices([0, 0, 1, 3, 4, 15, 16, 17, 64], k=count)
    rows = [
        (i, start, start + length)
        for i, (start, length) in enumerate(zip(starts, lengths))
    ]
    return [*rows, (-1, -(10**10), 10**11), (-2, 500, 501)]


@pytest.mark.parametrize("is_large", [False, True])
def test_overlap_and_containment_joins_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    left_rows = generate_intervals(1, 60)
    right_rows = generate_intervals(2, 200) * 2
    invalid_rows = [(9, None, 3), (9, 1, None), (9, 5, 4)]
    left = spark.createDataFrame(
        left_rows + invalid_rows, "one int, a bigint, b bigint"
    )
    right = spark.createDataFrame(
        right_rows + invalid_rows, "other int, c bigint, d bigint"
    )
    pairs = sorted(
        (*left_row, *right_row) for left_row in left_rows for right_row in right_rows
    )
    overlap_df = overlap_join(left, ("a", "b"), right, ("c", "d"))
    assert collect_sorted_rows(overlap_df) == [
        p for p in pairs if p[1] <= p[5] and p[4] <= p[2]
    ]
    assert "NestedLoop" not in get_executed_plan(
        overlap_df
    ) and "Cartesian" not in get_executed_plan(overlap_df)
    containment_df = containment_join(left, ("a", "b"), right, ("c", "d"))
    assert collect_sorted_rows(containment_df) == [
        p for p in pairs if p[1] <= p[4] and p[5] <= p[2]
    ]
    assert overlap_join(left.limit(0), ("a", "b"), right, ("c", "d")).isEmpty()


def test_overlap_join_scales_without_cartesian_product(spark):
    left = spark.range(300_000).selectExpr(
        "id * 1000 AS a", "if(id = 0, 1e15, a + 10) AS b"
    )
    right = spark.range(300_000).selectExpr("id * 1000 + 5 AS c", "c + 900 AS d")
    assert overlap_join(left, ("a", "b"), right, ("c", "d")).count() == 599_999


def test_concurrent_session_stats_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (str(n), rng.choice([None, 1, 1, 1, *range(30)]), *span)
        for n, *span in generate_intervals(3, 250)
    ]
    rows += [("lonely", 1, -(10**10) - 9, -(10**10) - 1)]
    expected = []
    for session_id, _, start, end in sorted(rows):
        overlapping = [
            row
            for row in rows
            if row[0] != session_id and row[2] <= end and start <= row[3]
        ]
        overlap_seconds = sum(
            min(end, row[3]) - max(start, row[2]) for row in overlapping
        )
        expected.append(
            (
                session_id,
                len(overlapping),
                len({row[1] for row in overlapping} - {None}),
                overlap_seconds,
            )
        )
    sessions_df = spark.createDataFrame(
        rows, "session_id string, user_id long, start long, end long"
    )
    stats_df = crawlers.concurrent_session_stats(
        sessions_df.select("session_id"), sessions_df
    )
    assert collect_sorted_rows(stats_df.drop("start_time", "end_time")) == expected


def test_counts_mutually_overlapping_sessions_without_materializing_pairs(spark):
    sessions_df = spark.range(200_000).selectExpr(
        "string(id) AS session_id", "id div 2 AS user_id", "-id AS start", "id AS end"
    )
    with written_plans() as plans:
        stats_df = crawlers.concurrent_session_stats(
            sessions_df.select("session_id"), sessions_df
        )
    counts_df = stats_df.select("overlapping_sessions", "overlapping_users").distinct()
    assert collect_sorted_rows(counts_df) == [
        (199_999, 100_000)
    ] and "NestedLoop" not in "".join(plans[None])


def test_aggregated_crawler_encounters_match_overlap_stats(spark, awkward_dir):
    actions_df = read_table(spark, awkward_dir, ACTIONS)
    totals_df = spark.sql(
        "SELECT crawler_id, count(*), count(DISTINCT user_id), sum(shared_seconds) "
        "FROM {pairs} GROUP BY 1",
        pairs=crawlers.crawler_encounters(actions_df),
    )
    stats_df = crawlers.crawler_overlap(actions_df).filter("overlapping_sessions > 0")
    assert (
        collect_sorted_rows(totals_df)
        == collect_sorted_rows(stats_df.drop("start_time", "end_time"))
        != []
    )
