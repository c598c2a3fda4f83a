"""Traffic analyses: day-over-day comparison, sessionization, concurrency and burst detection.

These reports bucket events into time slots and pre-aggregate before applying window functions. This
bounds each window partition to one row per second within a slot, or one row per slot overall,
regardless of user or session skew.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import filter_actions_skewed, summarize
from shoptrail.functions.text import null_if_empty
from shoptrail.functions.times import hour_start, seconds_between, time_slot
from shoptrail.runtime import materialize
from shoptrail.sources.actions import (
    parse_load_date,
    filter_by_load_dates,
    filter_valid_time,
    filter_has_user,
)


def compare_with_yesterday(actions: DataFrame, today: date | None = None) -> DataFrame:
    """Count actions and sessions per page for load date ``today`` and the previous day.

    ``today`` defaults to the current UTC date.
    """
    today = today or datetime.now(UTC).date()
    page_actions = filter_by_load_dates(actions, [today - timedelta(1), today]).filter(
        F.col("page_id").isNotNull()
    )
    day_label = F.when(
        parse_load_date(page_actions) == today.isoformat(), "today"
    ).otherwise("yesterday")
    daily_counts = page_actions.groupBy("page_id", day_label.alias("day")).agg(
        F.count("*").alias("actions"),
        F.count_distinct(null_if_empty("session_id")).alias("sessions"),
    )
    return daily_counts.groupBy("page_id").agg(
        *[
            F.sum(F.when(F.col("day") == day, F.col(metric)).otherwise(0)).alias(
                f"{day}_{metric}"
            )
            for metric in ("actions", "sessions")
            for day in ("today", "yesterday")
        ]
    )


def sessionize_by_inactivity(
    actions: DataFrame, timeout_seconds: int = 1800
) -> DataFrame:
    """Split each user's actions into numbered visits at gaps longer than ``timeout_seconds``.

    Such a gap cannot occur within a slot of that length, so only gaps between slots are checked.
    """
    partial_visits = materialize(
        filter_valid_time(filter_has_user(actions))
        .groupBy(
            "user_id",
            time_slot("action_time", timeout_seconds).alias("slot"),
            "session_id",
        )
        .agg(
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count("*").alias("actions"),
        )
    )
    time_range_aggs = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = seconds_between(F.lag("end_time").over(user_window), "start_time")
    visit_numbers = (
        partial_visits.groupBy("user_id", "slot")
        .agg(*time_range_aggs)
        .withColumn("begins", F.coalesce(gap_seconds > timeout_seconds, F.lit(True)))
        .select(
            "user_id",
            "slot",
            F.count_if("begins").over(user_window).alias("visit_number"),
        )
    )
    return (
        partial_visits.join(visit_numbers, ["user_id", "slot"])
        .groupBy("user_id", "visit_number")
        .agg(
            *time_range_aggs,
            F.sum("actions").alias("actions"),
            F.count_distinct(null_if_empty("session_id")).alias("site_sessions"),
        )
    )


def peak_concurrency(actions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per hour, measured at session start times.

    A session is active from its first through its last second, inclusive. Hours in which no
    session starts are omitted.
    """
    start_event = F.struct(F.col("start_time").alias("time"), F.lit(1).alias("step"))
    end_event = F.struct(
        F.expr("end_time + INTERVAL 1 SECOND").alias("time"), F.lit(-1).alias("step")
    )
    deltas_by_second = (
        summarize(actions)
        .select(F.inline(F.array(start_event, end_event)))
        .groupBy("time")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") == 1).alias("started"),
        )
        .withColumn("hour_start", hour_start("time"))
    )
    running_delta = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("time")
    )
    peak_sort_key = F.when(
        F.col("started") > 0, F.struct((-F.col("rise")).alias("fall"), "time")
    )
    hourly_stats = (
        deltas_by_second.withColumn("rise", running_delta)
        .groupBy("hour_start")
        .agg(
            F.sum("started").alias("sessions_started"),
            F.sum("change").alias("change"),
            F.min(peak_sort_key).alias("peak"),
        )
    )
    active_before_hour = F.sum("change").over(Window.orderBy("hour_start")) - F.col(
        "change"
    )
    return hourly_stats.select(
        "hour_start",
        "sessions_started",
        (active_before_hour - F.col("peak.fall")).alias("peak_sessions"),
        F.col("peak.time").alias("peak_time"),
    ).filter(F.col("sessions_started") > 0)


def high_rate_sessions(
    actions: DataFrame, min_actions: int = 30, window_seconds: int = 60
) -> DataFrame:
    """Find likely crawler sessions: at least ``min_actions`` within any ``window_seconds``."""
    candidate_sessions = summarize(actions).filter(F.col("step_length") >= min_actions)
    action_counts = materialize(
        filter_actions_skewed(
            actions, materialize(candidate_sessions.select("session_id"))
        )
        .groupBy(
            "session_id",
            "user_id",
            "page_id",
            F.unix_seconds("action_time").alias("second"),
        )
        .count()
    )
    session_totals = action_counts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sum("count").alias("step_length"),
        F.count_distinct("page_id").alias("distinct_pages"),
    )
    peak_second = F.min_by("second", F.struct(-F.col("recent"), "second"))
    peaks = (
        _with_rolling_action_count(action_counts, window_seconds)
        .filter(F.col("recent") >= min_actions)
        .groupBy("session_id")
        .agg(
            F.max("recent").alias("peak_actions"),
            F.timestamp_seconds(peak_second).alias("peak_time"),
        )
    )
    return session_totals.join(peaks, "session_id")


def _with_rolling_action_count(
    action_counts: DataFrame, window_seconds: int
) -> DataFrame:
    """Count actions in the trailing ``window_seconds`` for each ``session_id, second``."""
    slot_seconds = 60 * window_seconds
    second = F.col("second")
    event_slot = F.floor(second / slot_seconds)
    # Replicate rows near the end of a slot into the next, so frames spanning the boundary are complete.
    target_slots = F.sequence(
        event_slot, F.floor((second + (window_seconds - 1)) / slot_seconds)
    )
    rolling_window = (
        Window.partitionBy("session_id", "slot")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        action_counts.groupBy("session_id", "second")
        .agg(F.sum("count").alias("count"))
        .withColumn("slot", F.explode(target_slots))
        .withColumn("recent", F.sum("count").over(rolling_window))
        .filter(F.col("slot") == event_slot)
    )
