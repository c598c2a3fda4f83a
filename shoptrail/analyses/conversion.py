"""Page-to-page conversion along a flow.

A step's count is the number of times its two pages appear in consecutive actions of a session,
regardless of the earlier path. Its rate is that count divided by the previous step's count or, for
the first step, by all views of the first page. This is not a strict funnel, so a rate can exceed 1;
for a funnel see ``navigation.ordered_funnel``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import switch
from shoptrail.functions.numbers import format_ratio, rounded_ratio
from shoptrail.functions.text import concat_ordered
from shoptrail.operators.ordered import (
    with_window_features,
    preceding_max,
    previous,
    scan_groups,
)
from shoptrail.sources.actions import find_hot_sessions, filter_valid_session_actions
from shoptrail.sources.tasks import Task, loaded_for, task_id_table

# Sort order of actions within a session. Page id breaks ties within the same second.
PATH_ORDER = ("action_time", "page_id")

Finalizer = Callable[[DataFrame], DataFrame]


def page_views(actions: DataFrame, finalize: Finalizer = lambda df: df) -> DataFrame:
    """Return each session action with the previous action's ``from_page`` and ``from_time``.

    ``finalize`` is applied separately to regular and hot sessions. Regular sessions are still
    partitioned by session at that point, so it can aggregate them without another shuffle.
    """
    lag_features = {
        "from_page": previous("page_id"),
        "from_time": previous("action_time"),
    }
    return scan_groups(
        filter_valid_session_actions(actions).select("session_id", *PATH_ORDER),
        find_hot_sessions(actions),
        lambda df, scan: finalize(scan(df, ["session_id"], PATH_ORDER, lag_features)),
    )


def page_views_by_subset(
    actions: DataFrame, key_column: str, subsets: Mapping[int, Column]
) -> DataFrame:
    """Compute ``page_views`` independently for each subset, with its key in ``key_column``.

    The actions are shuffled and sorted only once, even if the subsets overlap.
    """
    subset_flags = [
        condition.alias(f"in_{i}") for i, condition in enumerate(subsets.values())
    ]
    views = filter_valid_session_actions(actions).select(
        "session_id", *PATH_ORDER, *subset_flags
    )
    sort_key = ", ".join(PATH_ORDER)
    previous_in_subset = {
        f"last_{i}": preceding_max(F.expr(f"if(in_{i}, struct({sort_key}), NULL)"))
        for i in range(len(subsets))
    }
    stack_args = ", ".join(
        f"{key}L, in_{i}, last_{i}.page_id" for i, key in enumerate(subsets)
    )
    stack_expr = f"stack({len(subsets)}, {stack_args})"
    return (
        with_window_features(
            views, find_hot_sessions(actions), PATH_ORDER, **previous_in_subset
        )
        .selectExpr(*PATH_ORDER, f"{stack_expr} AS ({key_column}, member, from_page)")
        .filter("member")
    )


def transitions(actions: DataFrame, finalize: Finalizer = lambda df: df) -> DataFrame:
    """Return pairs of consecutive actions that both have a page id.

    An action with a null page id breaks the sequence. See ``page_views`` for ``finalize``.
    """

    def to_transitions(views: DataFrame) -> DataFrame:
        views = views.withColumnRenamed("page_id", "to_page")
        return finalize(views.filter("from_page IS NOT NULL AND to_page IS NOT NULL"))

    return page_views(actions, to_transitions)


def flow_column(flow: Sequence[int]) -> Column:
    if len(flow) < 2:
        raise ValueError("a page flow needs two or more pages")
    return F.lit(list(flow)).cast("array<bigint>")


def count_flow(
    views: DataFrame, flow: Column, max_length: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a ``counts`` array per group: first-page views, then transitions for each step.

    ``flow`` is an array of at most ``max_length`` pages and may differ between groups.
    """
    page = F.col("page_id")
    from_page = F.col("from_page")
    pages = [F.get(flow, index) for index in range(max_length)]
    step_conditions = [(from_page == a) & (page == b) for a, b in zip(pages, pages[1:])]
    counts = F.array(
        *[F.count_if(condition) for condition in (page == pages[0], *step_conditions)]
    )
    return views.groupBy(*by).agg(counts.alias("counts"))


def step_conversion_rates(
    flow_counts: DataFrame, flow: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``count_flow`` group and step, including steps with no transitions."""
    step = F.col("step")

    def count_at(index: Column) -> Column:
        return F.coalesce(F.get("counts", index), F.lit(0))

    steps = flow_counts.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.size(flow) - 1))
    )
    return steps.select(
        *by,
        step.cast("bigint").alias("step"),
        F.get(flow, step - 1).alias("from_page"),
        F.get(flow, step).alias("to_page"),
        count_at(step).alias("transitions"),
        count_at(step - 1).alias("base"),
    ).withColumn("rate", rounded_ratio("transitions", "base"))


def page_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Return ``step, from_page, to_page, transitions, base, rate`` for each step of the flow."""
    pages = flow_column(flow)
    return step_conversion_rates(
        count_flow(page_views(actions), pages, len(flow)), pages
    )


def task_conversions(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Compute ``page_conversion`` for all tasks in one scan, using each task's dates and flow."""
    pages = switch(
        "task_id", {task.task_id: flow_column(task.page_flow) for task in tasks}
    )
    date_filters = {
        task.task_id: task.period.holds_date("action_date") for task in tasks
    }
    views = page_views_by_subset(loaded_for(actions, tasks), "task_id", date_filters)
    flow_counts = count_flow(
        views, pages, max(len(task.page_flow) for task in tasks), ["task_id"]
    )
    all_tasks = task_id_table(actions.sparkSession, [task.task_id for task in tasks])
    return step_conversion_rates(
        all_tasks.join(flow_counts, "task_id", "left"), pages, ["task_id"]
    )


def format_conversion_rates(steps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format a flow's rates as a ``convert_rate`` string, such as ``1,2=0.25|2,3=1.5|3,4=null``."""
    entry = F.format_string(
        "%d,%d=%s", "from_page", "to_page", format_ratio("transitions", "base")
    )
    packed = concat_ordered(entry, "step", separator="|")
    return steps.groupBy(*by).agg(packed.alias("convert_rate"))
