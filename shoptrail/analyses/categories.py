"""Category rankings by clicks, orders and payments, and the top sessions per category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.mentions import STAGES, mentions
from shoptrail.cohort import Cohort
from shoptrail.functions.columns import all_of
from shoptrail.functions.numbers import rounded_ratio
from shoptrail.operators.ranking import rank_all, top_k
from shoptrail.operators.skew import broadcast_if_small, skew_join
from shoptrail.sources.actions import find_hot_users, filter_valid_session_actions
from shoptrail.sources.tasks import Task, for_each_task, loaded_for

COUNT_COLUMNS = tuple(f"{stage}_count" for stage in STAGES)
TOP_COUNT = 10


def _stage_count_aggs() -> list[Column]:
    return [
        F.count_if(F.col("stage") == stage).alias(f"{stage}_count") for stage in STAGES
    ]


def category_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per category with activity, in one scan without joins."""
    return (
        mentions(actions, "category", by)
        .groupBy(*by, "category_id")
        .agg(*_stage_count_aggs())
    )


def select_cohort_activity(
    actions: DataFrame, users: DataFrame, cohort: Cohort
) -> DataFrame:
    """Select the cohort's sessions and compute their ``cohort_activity`` in a single scan.

    The cohort's session predicates are evaluated in the same aggregation as the counts per
    session and category.
    """
    predicates = {
        f"test_{i}": predicate for i, predicate in enumerate(cohort.session_tests())
    }
    input_columns = ["session_id", "user_id", "search_keyword", "click_category_id"]
    counts = (
        mentions(
            filter_valid_session_actions(actions),
            "category",
            input_columns,
            every_action=True,
        )
        .groupBy("session_id", "category_id")
        .agg(
            *_stage_count_aggs(),
            F.min("user_id").alias("user_id"),
            *[predicate.alias(name) for name, predicate in predicates.items()],
        )
    )
    session_window = Window.partitionBy("session_id")
    matching_counts = counts.withColumns(
        {
            "user_id": F.min("user_id").over(session_window),
            "accepted": all_of(
                F.bool_or(name).over(session_window) for name in predicates
            ),
        }
    ).filter("accepted AND category_id IS NOT NULL")
    cohort_users = users.filter(cohort.accepts_user()).select("user_id")
    cohort_counts = skew_join(
        matching_counts, cohort_users, find_hot_users(actions), "left_semi"
    )
    return cohort_counts.select("session_id", "category_id", *COUNT_COLUMNS)


def cohort_activity(
    actions: DataFrame, sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``category_counts`` for each session in ``sessions``.

    Aggregating before the join limits its input to one row per session and category.
    """
    keys = [*by, "session_id"]
    return category_counts(filter_valid_session_actions(actions), keys).join(
        sessions, keys, "left_semi"
    )


def task_activity(
    actions: DataFrame, cohorts: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Compute ``cohort_activity`` for multiple tasks from one shared aggregation.

    Counts per session, category and load date are joined once to each session's task list, and
    fan out by task only after that shuffle.
    """
    valid_actions = filter_valid_session_actions(loaded_for(actions, tasks))
    daily_counts = category_counts(valid_actions, ["session_id", "action_date"])
    session_tasks = cohorts.groupBy("session_id").agg(
        F.collect_list("task_id").alias("accepting")
    )
    task_counts = for_each_task(daily_counts.join(session_tasks, "session_id"), tasks)
    return _sum_counts(
        task_counts.filter("array_contains(accepting, task_id)"),
        ["task_id", "session_id"],
    )


def _sum_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by, "category_id").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS]
    )


def top_categories(
    activity: DataFrame, k: int = TOP_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` categories by clicks, then orders, then payments, then smallest id."""
    ranked = top_k(
        _sum_counts(activity, by), k, [*map(F.desc, COUNT_COLUMNS), "category_id"], by
    )
    return ranked.select(*by, "rank", "category_id", *COUNT_COLUMNS)


def session_clicks(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the nonzero click counts per category and session."""
    with_clicks = activity.filter(F.col("click_count") > 0)
    return with_clicks.select(*by, "category_id", "session_id", "click_count")


def filter_by_categories(
    df: DataFrame, categories: DataFrame, max_categories: int, by: Sequence[str] = ()
) -> DataFrame:
    """Filter ``df`` to ``categories``, which has at most ``max_categories`` rows."""
    keys = [*by, "category_id"]
    return df.join(
        broadcast_if_small(categories.select(*keys), max_categories), keys, "left_semi"
    )


def top_sessions(
    activity: DataFrame, k: int = TOP_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` sessions by clicks in each category. Short lists are not padded."""
    order_by = [F.desc("click_count"), "session_id"]
    ranked = top_k(session_clicks(activity, by), k, order_by, [*by, "category_id"])
    return ranked.select(*by, "category_id", "rank", "session_id", "click_count")


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add a rank and stage-to-stage conversion rates to every row of ``category_counts``."""
    return rank_all(counts, COUNT_COLUMNS, "category_id").select(
        "rank",
        "category_id",
        *COUNT_COLUMNS,
        rounded_ratio("order_count", "click_count").alias("order_rate"),
        rounded_ratio("pay_count", "order_count").alias("pay_rate"),
    )
