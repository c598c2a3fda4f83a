"""Test that sketch and sample estimates are within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations

from shoptrail.analyses.estimates import (
    audience_overlap,
    frequent_keywords,
    estimate_visitors,
)
from shoptrail.jobs import visitor_counts
from shoptrail.period import Period
from shoptrail.plans import estimates, sessions, skew
from shoptrail.plans.common_sql import ALL_SESSIONS_CTES
from tests.support import make_action, create_actions_df, query, collect_sorted_rows

KEYWORD_COUNTS_SQL = """
SELECT search_keyword, count(*) FROM user_visit_action WHERE search_keyword <> '' GROUP BY 1"""


def is_within_tolerance(estimate: float, exact: float) -> bool:
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_unique_visitors(spark, any_dir):
    daily_sql = f"""WITH {ALL_SESSIONS_CTES} SELECT action_time::DATE, page_id, list(user_id) FROM typed
        WHERE user_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
        GROUP BY ALL"""
    users = {(day, page): set(ids) for day, page, ids in query(any_dir, daily_sql)}
    rows = collect_sorted_rows(estimates.unique_visitors(spark, any_dir))
    assert [row[:2] for row in rows] == sorted(users)
    for day, page, daily_estimate, weekly_estimate in rows:
        weekly_users = set().union(
            *[users.get((day - timedelta(offset), page), ()) for offset in range(7)]
        )
        assert is_within_tolerance(
            daily_estimate, len(users[day, page])
        ) and is_within_tolerance(weekly_estimate, len(weekly_users))


def test_stored_sketches_handle_late_and_duplicate_actions(spark, tmp_path):
    table = visitor_counts.sketch_table(spark, str(tmp_path))
    for users in ([1, 2], [1, 2], [2, 3]):
        views = [make_action("s", user_id=user, page_id=1) for user in users]
        views += [
            make_action("s", 86_400, user_id=user + 1, page_id=1) for user in users
        ]
        visitor_counts.add_actions(create_actions_df(spark, views), table)
    for end, users in (("2016-10-18", 3), ("2016-10-30", 4)):
        period = Period.parse("2016-10-01", end)
        assert collect_sorted_rows(estimate_visitors(table.read(), period)) == [
            (1, users)
        ]


def test_session_quantiles(spark, any_dir):
    daily_sql = f"""WITH {ALL_SESSIONS_CTES} SELECT start_time::DATE, list_sort(list(visit_length)),
                list_sort(list(step_length)) FROM sessions GROUP BY 1"""
    metrics_by_day = {day: values for day, *values in query(any_dir, daily_sql)}
    rows = collect_sorted_rows(estimates.session_quantiles(spark, any_dir))
    assert [row[:2] for row in rows] == [
        (day, p) for day in sorted(metrics_by_day) for p in (50, 90, 99)
    ]
    for day, percentile, count, *quantiles in rows:
        for estimate, values in zip(quantiles, metrics_by_day[day]):
            assert count == len(values) and estimate in values
            assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count
            assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count


def assert_keyword_estimates(rows, counts: Counter) -> None:
    total = counts.total()
    assert {k for k, count in counts.items() if count > 0.002 * total} <= {
        row[0] for row in rows
    }
    for keyword, estimate, total_searches in rows:
        assert total_searches == total and counts[keyword] >= 0.001 * total
        assert abs(estimate - counts[keyword]) <= 0.001 * total


def test_frequent_keywords(spark, any_dir):
    counts = Counter(dict(query(any_dir, KEYWORD_COUNTS_SQL)))
    assert_keyword_estimates(
        collect_sorted_rows(estimates.frequent_keywords(spark, any_dir)), counts
    )


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    keyword_expr = "CASE WHEN id % 499 = 0 THEN 'in' WHEN id % 1009 = 1 THEN 'out' ELSE string(id) END"
    searches_df = spark.range(400_000).selectExpr(f"{keyword_expr} AS search_keyword")
    counts = Counter(searches_df.toArrow()["search_keyword"].to_pylist())
    assert_keyword_estimates(
        collect_sorted_rows(frequent_keywords(searches_df)), counts
    )


def assert_overlap_estimates(rows, audiences: dict) -> None:
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, jaccard_estimate in rows:
        union_size = len(audiences[a] | audiences[b])
        assert is_within_tolerance(union_estimate, union_size)
        assert (
            abs(jaccard_estimate - len(audiences[a] & audiences[b]) / union_size)
            <= 0.05
        )


def test_audience_overlap(spark, any_dir):
    audiences_sql = """SELECT click_category_id, list(user_id) FROM user_visit_action
                  WHERE click_category_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""
    audiences = {
        category: set(users) for category, users in query(any_dir, audiences_sql)
    }
    assert_overlap_estimates(
        collect_sorted_rows(estimates.category_audience_overlap(spark, any_dir)),
        audiences,
    )


def test_audience_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    clicks_df = spark.range(300_000).selectExpr(
        "id % 3 AS click_category_id", "id div 3 + 60000 * (id % 3) AS user_id"
    )
    audiences = {n: set(range(60_000 * n, 60_000 * n + 100_000)) for n in range(3)}
    assert_overlap_estimates(
        collect_sorted_rows(audience_overlap(clicks_df)), audiences
    )


def test_ten_percent_sample_keeps_complete_sessions(spark, any_dir):
    sessions_sql = f"""WITH {ALL_SESSIONS_CTES}
        SELECT session_id, user_id, start_time, step_length FROM sessions"""
    population = query(any_dir, sessions_sql)
    sample = collect_sorted_rows(sessions.sample_fraction(spark, any_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    for get_stratum in (lambda s: "all", lambda s: s[1], lambda s: s[2].date()):
        sample_counts = Counter(map(get_stratum, sample))
        for key, size in Counter(map(get_stratum, population)).items():
            assert abs(sample_counts[key] - size / 10) <= 1.5 * math.sqrt(size) + 5


def test_busiest_user_is_identified_from_sample(spark, any_dir):
    busiest_user_sql = f"""WITH {ALL_SESSIONS_CTES} SELECT user_id, count(*) FROM sessions
                  WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC LIMIT 1"""
    pairs = zip(
        collect_sorted_rows(skew.busiest_user(spark, any_dir)),
        query(any_dir, busiest_user_sql),
        strict=True,
    )
    for (actual_user, estimate), (expected_user, count) in pairs:
        assert actual_user == expected_user and abs(estimate - count) <= 10 * math.sqrt(
            count
        )


def test_salted_counts_are_exact_and_evenly_distributed(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_sorted_rows(skew.salted_key_counts(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(query(data_dir, KEYWORD_COUNTS_SQL))
    hot_key_rows = [row for row in rows if row[1] >= 1000]
    assert hot_key_rows and all(
        num_salts == 10 and 5 * max_per_salt <= count
        for _, count, num_salts, max_per_salt in hot_key_rows
    )


def test_salted_key_prefixes_keyword_with_digit(spark, awkward_dir):
    rows = collect_sorted_rows(
        skew.salted_searches(spark, awkward_dir), "search_keyword", "salted_key"
    )
    assert Counter(keyword for keyword, _ in rows) == dict(
        query(awkward_dir, KEYWORD_COUNTS_SQL)
    )
    assert all(key[0].isdigit() and key[1:] == f"_{keyword}" for keyword, key in rows)
