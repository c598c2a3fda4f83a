"""Tests that sort parallelism scales with row count, regardless of the shuffle partition setting."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shoptrail.analyses.conversion import page_views
from shoptrail.plans import pages, pages_sql
from shoptrail.runtime import settings
from shoptrail.sources.schemas import ACTIONS
from tests.support import (
    make_action,
    create_actions_df,
    assert_matches_sql,
    get_executed_plan,
    write_tables,
)

SMALL_TASK_SETTINGS = {"spark.shoptrail.task.rows": "100"}


def test_sort_partitions_stay_near_target_size(spark, as_if_large):
    rows = [make_action(str(n // 2), n, page_id=n % 2) for n in range(4000)]
    with settings(spark, SMALL_TASK_SETTINGS):
        views = page_views(create_actions_df(spark, rows))
    result = views.select("from_page", F.spark_partition_id()).collect()
    assert Counter(page for page, _ in result) == {None: 2000, 0: 2000}
    assert max(Counter(partition_id for _, partition_id in result).values()) < 200


def test_transition_matrix_aggregates_non_skewed_sessions_before_union(
    spark, as_if_large, tmp_path
):
    rows = [
        make_action("crawler" if n % 2 else str(n // 16), n, page_id=n % 3)
        for n in range(4000)
    ]
    data_dir = write_tables(tmp_path, {ACTIONS: rows})
    with settings(spark, SMALL_TASK_SETTINGS):
        matrix = pages.page_transition_matrix(spark, data_dir)
    plan_after_union, _ = get_executed_plan(matrix).split("Union")
    assert "session_id" not in plan_after_union
    assert_matches_sql(matrix, data_dir, pages_sql.PAGE_TRANSITION_MATRIX)


def test_repeated_scans_share_one_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with settings(spark, {"spark.shoptrail.task.rows": "2000"}):
        funnel = pages.ordered_page_funnel(spark, data_dir)
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(session_id#\d+, (\d+)\)", get_executed_plan(funnel)
    )
    assert int(num_partitions) > 15
    assert_matches_sql(funnel, data_dir, pages_sql.ORDERED_PAGE_FUNNEL)
