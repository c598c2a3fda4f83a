"""Sessions: their summaries, cohorts, statistics, samples and actions.

A session is all actions with one ``session_id``. Neither a pause nor midnight splits it, but a
date filter applied beforehand clips it. A ``by`` argument names columns, such as ``task_id``,
whose groups are analysed apart from each other in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.cohort import Cohort
from shoptrail.functions.columns import all_of, switch
from shoptrail.functions.numbers import rounded_ratio
from shoptrail.functions.text import concat_distinct, null_if_empty
from shoptrail.functions.times import seconds_between
from shoptrail.operators.buckets import Buckets
from shoptrail.operators.sampling import sample_by_hour, sample_keys
from shoptrail.operators.skew import (
    broadcast_if_small,
    top_keys_by_count,
    salted_join,
    skew_join,
)
from shoptrail.sources.actions import (
    find_hot_sessions,
    find_hot_users,
    is_action_kind,
    filter_valid_session_actions,
    parse_time_column,
)
from shoptrail.sources.tasks import Task, for_each_task, loaded_for

# The reporting buckets, in seconds and in actions. Some bounds differ from their labels, and a
# session of zero seconds is in no duration bucket.
VISIT_LENGTH_BUCKETS = Buckets(
    "visit_length",
    {
        "1s_3s": (1, 3),
        "4s_6s": (4, 6),
        "7s_9s": (7, 9),
        "10s_30s": (10, 30),
        "30s_60s": (31, 60),
        "1m_3m": (61, 180),
        "3m_10m": (181, 600),
        "10m_30m": (601, 1800),
        "30m": (1801, None),
    },
)
STEP_LENGTH_BUCKETS = Buckets(
    "step_length",
    {
        "1_3": (1, 3),
        "4_6": (4, 6),
        "7_9": (7, 9),
        "10_30": (10, 30),
        "30_60": (31, 60),
        "60": (61, None),
    },
)
_BUCKET_NAMES = [
    f"{b.column}_{label}"
    for b in (VISIT_LENGTH_BUCKETS, STEP_LENGTH_BUCKETS)
    for label in b.ranges
]
STATS_SCHEMA = ", ".join(
    ["session_count bigint", *[f"{n}_ratio double" for n in _BUCKET_NAMES]]
)

DETAIL_SCHEMA = (
    "user_id bigint, session_id string, page_id bigint, action_time timestamp, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string"
)
DETAIL_COLUMNS = tuple(column.split()[0] for column in DETAIL_SCHEMA.split(", "))
SUMMARY_COLUMNS = (
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
)
PROFILE_COLUMNS = ("age", "professional", "city", "sex")
MAX_SAMPLE_SIZE = 100
SAMPLE_SEED = 9


def summarize(actions: DataFrame, by: Sequence[str] = (), **extra: Column) -> DataFrame:
    """One row per session: its smallest user, its times and lengths, and ``extra`` aggregates."""
    single_steps = filter_valid_session_actions(actions).selectExpr(
        "*", "action_time AS start_time", "action_time AS end_time", "1 AS step_length"
    )
    return merge_summaries(single_steps, by, **extra)


def merge_summaries(
    pieces: DataFrame, by: Sequence[str] = (), **extra: Column
) -> DataFrame:
    """Merge the summaries of pieces of sessions, such as their days, into one row per session."""
    return pieces.groupBy(*by, "session_id").agg(
        F.expr("min(user_id) AS user_id"),
        F.expr("min(start_time) AS start_time"),
        F.expr("max(end_time) AS end_time"),
        seconds_between(F.min("start_time"), F.max("end_time")).alias("visit_length"),
        F.expr("sum(step_length) AS step_length"),
        *[aggregate.alias(name) for name, aggregate in extra.items()],
    )


def rollup(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``summarize`` with each session's distinct keywords and clicked categories as comma lists."""
    return summarize(
        actions,
        by,
        search_keywords=concat_distinct(null_if_empty("search_keyword")),
        click_category_ids=concat_distinct("click_category_id"),
    )


def select_cohort(actions: DataFrame, users: DataFrame, cohort: Cohort) -> DataFrame:
    """The summaries of the cohort's sessions."""
    sessions = summarize(actions, accepted=all_of(cohort.session_tests())).filter(
        "accepted"
    )
    members = users.filter(cohort.accepts_user()).select("user_id")
    return skew_join(sessions, members, find_hot_users(actions), "left_semi").select(
        *SUMMARY_COLUMNS
    )


def select_task_cohorts(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """``select_cohort`` for many tasks, each with its own dates and filters.

    The actions are summarized once per session and load date. Only those rows multiply by task.
    """
    actions = loaded_for(actions, tasks)
    tests, accepted = {}, {}
    for task in tasks:
        own = {
            f"test_{len(tests) + n}": test
            for n, test in enumerate(task.cohort.session_tests())
        }
        tests.update(own)
        accepted[task.task_id] = all_of(F.bool_or(name) for name in own)
    days = for_each_task(summarize(actions, ["action_date"], **tests), tasks)
    sessions = merge_summaries(days, ["task_id"], accepted=switch("task_id", accepted))
    known = skew_join(
        sessions.filter("accepted"), select_profiles(users), find_hot_users(actions)
    )
    is_member = switch(
        "task_id", {task.task_id: task.cohort.accepts_user() for task in tasks}
    )
    return known.filter(is_member).select("task_id", *SUMMARY_COLUMNS)


def bucket_counts(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``session_count`` and the sessions in each duration and action-count bucket."""
    total = F.count("*").alias("session_count")
    return sessions.groupBy(*by).agg(
        total, *VISIT_LENGTH_BUCKETS.counts(), *STEP_LENGTH_BUCKETS.counts()
    )


def session_statistics(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``session_count`` and each bucket's share of it. No sessions give null shares."""
    shares = [
        rounded_ratio(n, "session_count").alias(f"{n}_ratio") for n in _BUCKET_NAMES
    ]
    return bucket_counts(sessions, by).select(*by, "session_count", *shares)


def stratified_sample(
    sessions: DataFrame,
    budget: int = MAX_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """The ids of at most ``budget`` sessions, spread evenly over days and by traffic over hours."""
    starts = sessions.select(*by, "session_id", "start_time")
    return sample_by_hour(starts, "session_id", "start_time", budget, seed, by).drop(
        "start_time"
    )


def filter_actions_broadcast(
    actions: DataFrame, sessions: DataFrame, at_most: int
) -> DataFrame:
    """The actions of ``at_most`` sessions, found without shuffling the actions."""
    ids = broadcast_if_small(sessions.select("session_id"), at_most)
    return filter_valid_session_actions(actions.join(ids, "session_id", "left_semi"))


def filter_actions_skewed(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """The actions of any number of sessions. A very long session is spread over many tasks."""
    ids = sessions.select("session_id")
    return skew_join(
        filter_valid_session_actions(actions),
        ids,
        find_hot_sessions(actions),
        "left_semi",
    )


def format_action_detail(actions: DataFrame, *leading: str) -> DataFrame:
    """Actions as analysts read them: without load date and city, and with id lists as text."""
    types = dict(actions.dtypes)
    return actions.select(
        *leading,
        *[
            (
                F.array_join(name, ",").alias(name)
                if types[name].startswith("array")
                else name
            )
            for name in DETAIL_COLUMNS
        ],
    )


def select_profiles(users: DataFrame) -> DataFrame:
    return users.select("user_id", *PROFILE_COLUMNS)


def with_profiles_and_hot_flag(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Every action of a known user with the profile; ``is_hot`` marks the user with most rows.

    That user's rows are spread over many tasks. The others pass through the same join unsalted,
    and adaptive execution splits any further busy accounts.
    """
    hottest = [row.user_id for row in top_keys_by_count(actions, "user_id").collect()]
    rows = actions.select(
        "user_id",
        "session_id",
        "page_id",
        parse_time_column(actions).alias("action_time"),
    )
    is_hot = F.col("user_id").isin(hottest)
    joined = salted_join(
        rows, select_profiles(users), ["user_id"], only=is_hot, spread_by=rows.columns
    )
    return joined.withColumn("is_hot", is_hot)


def estimate_busiest_users(
    actions: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED, k: int = 1
) -> DataFrame:
    """The ``k`` users with most sessions, judged by a sample that is drawn before any shuffle."""
    sampled = summarize(sample_keys(actions, "session_id", fraction, seed))
    estimate = (
        F.round(F.col("count") / fraction).cast("bigint").alias("estimated_sessions")
    )
    return top_keys_by_count(sampled, "user_id", k).select("user_id", estimate)


def statistics_by_segment(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Session lengths and payment for every combination of sex, age decade and profession.

    ``rolled_up`` adds 4, 2 and 1 where those attributes are left out, so 7 is the grand total.
    Sessions are totalled per user first, which removes both the skew and a distinct count.
    """
    per_user = (
        summarize(actions, paid=F.bool_or(is_action_kind("pay")))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("user_sessions"),
            F.count_if("paid").alias("paying"),
            F.sum("visit_length").alias("seconds"),
            F.sum("step_length").alias("steps"),
        )
    )
    segments = users.withColumn("age_decade", F.floor(F.col("age") / 10) * 10)
    attributes = ["sex", "age_decade", "professional"]
    measures = {
        "sessions": F.sum("user_sessions"),
        "users": F.count("*"),
        "paying_sessions": F.sum("paying"),
        "avg_visit_length": F.sum("seconds") / F.sum("user_sessions"),
        "avg_step_length": F.sum("steps") / F.sum("user_sessions"),
    }
    return (
        per_user.join(segments, "user_id")
        .cube(*attributes)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *[m.alias(n) for n, m in measures.items()],
        )
        .select("rolled_up", *attributes, *measures)
    )
