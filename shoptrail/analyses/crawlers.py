"""Sessions and users that overlap in time with crawler sessions.

On a busy site each crawler overlaps millions of sessions, so the counts avoid materializing those
pairs. Session counts and shared seconds are differences of per-second running totals. Users are
counted by merging their overlapping sessions into active intervals: a user with ``n`` intervals
during a crawl has ``n - 1`` gaps fully contained in it, and only those gaps need a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import summarize
from shoptrail.analyses.traffic import high_rate_sessions
from shoptrail.operators.intervals import containment_join, overlap_join
from shoptrail.operators.ordered import (
    with_window_features,
    following,
    preceding_max,
    scan_in_slices,
    preceding_sum,
)
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import run_in_parallel, materialize
from shoptrail.sources.actions import find_hot_users, filter_has_user

_SPAN_COLUMNS = ("start", "end")
_EVENT_COLUMNS = ("opened", "closed", "arrived", "left")
_TOTAL_COLUMNS = (*_EVENT_COLUMNS, "moment")


def crawler_overlap(actions: DataFrame) -> DataFrame:
    """Compute ``concurrent_session_stats`` for crawler-like sessions."""
    return concurrent_session_stats(*_crawlers_and_sessions(actions))


def crawler_encounters(actions: DataFrame) -> DataFrame:
    """Pair each ``crawler_id`` with every other session it overlaps, with their shared seconds."""
    crawlers, sessions = _crawlers_and_sessions(actions)
    crawler_spans = sessions.join(crawlers, "session_id", "left_semi").select(
        "session_id", *_SPAN_COLUMNS
    )
    pairs = overlap_join(
        crawler_spans.toDF("crawler_id", "from", "to"),
        ("from", "to"),
        sessions,
        _SPAN_COLUMNS,
    )
    shared_seconds = F.least("end", "to") - F.greatest("start", "from")
    return pairs.filter("crawler_id <> session_id").select(
        "crawler_id", "session_id", "user_id", shared_seconds.alias("shared_seconds")
    )


def concurrent_session_stats(target_ids: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count other concurrent sessions, their users and shared seconds per target ``session_id``.

    ``sessions`` has ``session_id, user_id`` and inclusive ``start`` and ``end`` bounds in seconds.
    """
    user_sessions = _with_adjacent_sessions(filter_has_user(sessions))
    is_isolated = F.col("arrives") & ~F.coalesce(
        F.col("next_start") <= F.col("end"), F.lit(False)
    )
    targets = materialize(
        sessions.join(target_ids, "session_id", "left_semi").join(
            user_sessions.join(target_ids, "session_id", "left_semi")
            .filter(is_isolated)
            .select("session_id", F.lit(1).alias("own_user")),
            "session_id",
            "left",
        )
    )
    spans = materialize(targets.select(*_SPAN_COLUMNS).distinct())
    gaps = (
        user_sessions.filter("seen < start")
        .groupBy("seen", F.col("start").alias("back"))
        .count()
    )
    gap_counts = (
        containment_join(spans, _SPAN_COLUMNS, materialize(gaps), ("seen", "back"))
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.sum("count").alias("returns"))
    )
    timeline = _running_totals(sessions, user_sessions)
    before = F.col("before")
    through = F.col("through")
    counts = (
        spans.join(timeline.select(F.col("second").alias("start"), "before"), "start")
        .join(timeline.select(F.col("second").alias("end"), "through"), "end")
        .join(gap_counts, list(_SPAN_COLUMNS), "left")
        .select(
            *_SPAN_COLUMNS,
            (through["opened"] - before["closed"]).alias("sessions"),
            (
                through["arrived"] - before["left"] - F.coalesce("returns", F.lit(0))
            ).alias("users"),
            (
                _cumulative_open_seconds(through, "end")
                - _cumulative_open_seconds(before, "start")
            ).alias("seconds"),
        )
    )
    return skew_join(
        targets, materialize(counts), HotKeys(targets, *_SPAN_COLUMNS)
    ).selectExpr(
        "session_id",
        "timestamp_seconds(start) AS start_time",
        "timestamp_seconds(end) AS end_time",
        "sessions - 1 AS overlapping_sessions",
        "users - coalesce(own_user, 0) AS overlapping_users",
        "bigint(seconds - (end - start)) AS shared_seconds",
    )


def _crawlers_and_sessions(actions: DataFrame) -> list[DataFrame]:
    bounds = [F.unix_seconds(f"{bound}_time").alias(bound) for bound in _SPAN_COLUMNS]
    return run_in_parallel(
        actions.sparkSession,
        lambda: materialize(high_rate_sessions(actions).select("session_id")),
        lambda: materialize(
            summarize(actions).select("session_id", "user_id", *bounds)
        ),
    )


def _with_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    """Add columns that relate each session to the same user's other sessions.

    ``seen`` is the latest end of any preceding session, ``next_start`` is the start of the next
    one, and ``arrives`` flags the start of a new active interval.
    """
    features = {"seen": preceding_max("end"), "next_start": following("start")}
    windowed = with_window_features(
        sessions, find_hot_users(sessions), [*_SPAN_COLUMNS, "session_id"], **features
    )
    return materialize(
        windowed.withColumn("arrives", F.expr("seen IS NULL OR seen < start"))
    )


def _running_totals(sessions: DataFrame, user_sessions: DataFrame) -> DataFrame:
    """Compute exclusive (``before``) and inclusive (``through``) totals at each event ``second``.

    ``moment`` is the running sum of session start times minus that of session end times.
    """
    interval_ends = user_sessions.withColumn("end", F.greatest("end", "seen"))
    interval_ends = interval_ends.filter("next_start IS NULL OR next_start > end")
    events = (
        sessions.selectExpr(
            "stack(2, start, 'opened', end, 'closed') AS (second, event)"
        )
        .union(user_sessions.filter("arrives").selectExpr("start", "'arrived'"))
        .union(interval_ends.selectExpr("end", "'left'"))
    )
    counts = [F.count_if(F.col("event") == name).alias(name) for name in _EVENT_COLUMNS]
    moment = (F.col("opened") - F.col("closed")) * F.col("second").cast("decimal(12)")
    per_second = events.groupBy("second").agg(*counts).withColumn("moment", moment)
    prefix_sums = {f"{name}_before": preceding_sum(name) for name in _TOTAL_COLUMNS}
    before = [F.col(f"{name}_before").alias(name) for name in _TOTAL_COLUMNS]
    through = [
        (F.col(f"{name}_before") + F.col(name)).alias(name) for name in _TOTAL_COLUMNS
    ]
    return materialize(
        scan_in_slices(per_second, [], ["second"], prefix_sums).select(
            "second",
            F.struct(*before).alias("before"),
            F.struct(*through).alias("through"),
        )
    )


def _cumulative_open_seconds(totals: Column, time_column: str) -> Column:
    """Return the total seconds that all sessions have been open as of ``time_column``."""
    open_sessions = totals["opened"] - totals["closed"]
    return open_sessions * F.col(time_column).cast("decimal(12)") - totals["moment"]
