"""Session reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses import sessions
from shoptrail.cohort import Cohort
from shoptrail.jobs.exports import cohort_detail
from shoptrail.operators import sampling
from shoptrail.period import Period
from shoptrail.plans.defaults import (
    CATEGORY_IDS,
    COHORT,
    HOME_CITIES,
    REPORT_PERIOD,
    SALE_PERIOD,
    TASK_ID,
)
from shoptrail.sources.actions import filter_by_load_periods
from shoptrail.sources.schemas import ACTIONS, TASKS, USERS, create_empty_df
from shoptrail.sources.tables import read_table, read_tables
from shoptrail.sources.tasks import Task, in_passes, select_tasks


def read_cohort(
    spark: SparkSession, data_dir: str, period: Period | None, cohort: Cohort
) -> tuple[DataFrame, DataFrame]:
    """Return the actions loaded in ``period`` (all if None) and the cohort's sessions in them."""
    actions, users = read_tables(spark, data_dir, ACTIONS, USERS)
    if period:
        actions = filter_by_load_periods(actions, period)
    return actions, sessions.select_cohort(actions, users, cohort)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, times, lengths, keywords and clicked categories."""
    return sessions.rollup(read_table(spark, data_dir, ACTIONS))


def filter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort sessions for every runnable session task."""
    stored_tasks, actions, users = read_tables(spark, data_dir, TASKS, ACTIONS, USERS)
    cohorts = create_empty_df(
        spark,
        "task_id bigint, session_id string, user_id bigint, start_time timestamp, "
        "visit_length bigint, step_length bigint",
    )
    for task_batch in in_passes(select_tasks(stored_tasks, "session")):
        batch_cohorts = sessions.select_task_cohorts(actions, users, task_batch)
        cohorts = cohorts.union(batch_cohorts.select(cohorts.columns))
    return cohorts


def sessions_by_age(
    spark: SparkSession,
    data_dir: str,
    low: int = 10,
    high: int = 50,
    period: Period | None = None,
) -> DataFrame:
    """Return the sessions of users aged ``low`` to ``high``, inclusive."""
    return read_cohort(spark, data_dir, period, Cohort(start_age=low, end_age=high))[1]


def sessions_by_home_city(
    spark: SparkSession,
    data_dir: str,
    cities: tuple[str, ...] = HOME_CITIES,
    period: Period | None = None,
) -> DataFrame:
    """Return the sessions of users whose home city is in ``cities``."""
    return read_cohort(spark, data_dir, period, Cohort(cities=cities))[1]


def sessions_by_category(
    spark: SparkSession,
    data_dir: str,
    category_ids: tuple[str, ...] = CATEGORY_IDS,
    period: Period | None = None,
) -> DataFrame:
    """Return known users' sessions that include a click on any of the given categories."""
    return read_cohort(spark, data_dir, period, Cohort(category_ids=category_ids))[1]


def sessions_by_sex(
    spark: SparkSession,
    data_dir: str,
    sex: str = "female",
    period: Period | None = None,
) -> DataFrame:
    """Return the sessions of users whose profile matches ``sex`` exactly."""
    return read_cohort(spark, data_dir, period, Cohort(sex=sex))[1]


def session_stats(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
) -> DataFrame:
    """Compute a cohort's session count and its distribution by duration and by action count."""
    return sessions.session_statistics(read_cohort(spark, data_dir, period, cohort)[1])


def session_bucket_counts(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
) -> DataFrame:
    """Return the per-bucket session counts used to compute ``session_stats``."""
    return sessions.bucket_counts(read_cohort(spark, data_dir, period, cohort)[1])


def visit_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to a bucket by duration."""
    summaries = sessions.summarize(read_table(spark, data_dir, ACTIONS))
    bucket = sessions.VISIT_LENGTH_BUCKETS.label().alias("bucket")
    return summaries.select("session_id", "visit_length", bucket)


def step_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to a bucket by action count."""
    summaries = sessions.summarize(read_table(spark, data_dir, ACTIONS))
    bucket = sessions.STEP_LENGTH_BUCKETS.label().alias("bucket")
    return summaries.select("session_id", "step_length", bucket)


def session_stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session length and payment metrics over a cube of sex, age decade and profession."""
    return sessions.statistics_by_segment(*read_tables(spark, data_dir, ACTIONS, USERS))


def sessions_per_hour(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
) -> DataFrame:
    """Count a cohort's sessions by start date and hour."""
    _, cohort_sessions = read_cohort(spark, data_dir, period, cohort)
    return sampling.count_per_hour(cohort_sessions, "start_time").withColumnRenamed(
        "count", "sessions"
    )


def sample_quotas(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
    budget: int = 1000,
) -> DataFrame:
    """Allocate hourly sampling quotas for a cohort, totaling at most ``budget`` sessions."""
    counts = sampling.count_per_hour(
        read_cohort(spark, data_dir, period, cohort)[1], "start_time"
    )
    return sampling.allocate_hourly_quotas(counts, budget).withColumnRenamed(
        "count", "sessions"
    )


def sample_per_hour(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
    budget: int = 1000,
) -> DataFrame:
    """Sample session summaries according to ``sample_quotas``."""
    _, cohort_sessions = read_cohort(spark, data_dir, period, cohort)
    seed = sessions.SAMPLE_SEED
    return sampling.sample_by_hour(
        cohort_sessions, "session_id", "start_time", budget, seed
    )


def session_sample_detail(
    spark: SparkSession,
    data_dir: str,
    period: Period = SALE_PERIOD,
    cohort: Cohort = COHORT,
    budget: int = sessions.MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Return all actions for the sessions in ``session_sample``."""
    actions, cohort_sessions = read_cohort(spark, data_dir, period, cohort)
    sampled_sessions = sessions.stratified_sample(cohort_sessions, budget)
    return sessions.format_action_detail(
        sessions.filter_actions_broadcast(actions, sampled_sessions, budget)
    )


def session_sample(
    spark: SparkSession,
    data_dir: str,
    period: Period = SALE_PERIOD,
    cohort: Cohort = COHORT,
    budget: int = sessions.MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Sample a cohort deterministically, stratified evenly by day and proportionally by hour."""
    sampled_sessions = sessions.rollup(
        session_sample_detail(spark, data_dir, period, cohort, budget)
    )
    return sampled_sessions.select(
        "session_id", "start_time", "search_keywords", "click_category_ids"
    )


def sample_fraction(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = sessions.SAMPLE_SEED,
) -> DataFrame:
    """Deterministically sample a fraction of whole sessions for low-cost exploration."""
    sampled_actions = sampling.sample_keys(
        read_table(spark, data_dir, ACTIONS), "session_id", fraction, seed
    )
    return sessions.summarize(sampled_actions).select(
        "session_id", "user_id", "start_time", "step_length"
    )


def cohort_actions(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
) -> DataFrame:
    """Return all actions for a cohort's sessions."""
    return sessions.filter_actions_skewed(*read_cohort(spark, data_dir, period, cohort))


def cohort_session_detail(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    cohort: Cohort = COHORT,
) -> DataFrame:
    """Return a cohort's actions with the schema of the ``session_detail`` table."""
    actions, users = read_tables(spark, data_dir, ACTIONS, USERS)
    return cohort_detail(actions, users, Task(TASK_ID, period, cohort))
