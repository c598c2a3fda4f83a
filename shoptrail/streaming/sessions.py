"""Streaming session statistics, page conversion and payment matching, corrected for late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import conversion
from shoptrail.analyses.purchases import matched_orders, order_events, with_next_payment
from shoptrail.analyses.sessions import summarize
from shoptrail.functions.times import hour_start
from shoptrail.operators.skew import skew_join
from shoptrail.sinks.versioned import partition_by_day_and_key
from shoptrail.sources.actions import find_hot_sessions, filter_valid_session_actions
from shoptrail.streaming.job import StreamJob, is_batch_pending


def _collect_action_dates() -> Column:
    return F.collect_set(F.to_date("action_time"))


def _compute_hourly_deltas(sessions: DataFrame, sign: int) -> DataFrame:
    """Return each session's contribution to the hourly statistics, multiplied by ``sign``."""
    metrics = ("1", "step_length", "int(step_length = 1)", "visit_length")
    return sessions.select(
        hour_start("start_time"), *[sign * F.expr(metric) for metric in metrics]
    )


class SessionStats(StreamJob):
    """Aggregates session counts, action counts and total visit length by session start hour.

    The state holds each session's summary and action dates. A late action can only move the session
    start within those dates, so a batch reads and rewrites only its sessions' partitions for them.
    It retracts those sessions' previous contributions to the hourly totals and adds the new ones.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.sessions = self.table(
            "sessions",
            "session_id string, start_time timestamp, visit_length bigint, step_length bigint",
            partition_by_day_and_key(spark, "start_time", "session_id"),
        )
        self.hours = self.table(
            "hourly_stats",
            "hour_start timestamp, sessions bigint, actions bigint, single_action_sessions bigint, "
            "total_visit_length bigint",
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return summarize(stream, days=_collect_action_dates())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.sessions, batch_id):
            return
        partitions = self.sessions.parts_of(
            batch.withColumn("start_time", F.explode("days"))
        )
        stored = self.sessions.read(partitions)
        current = batch.select(stored.columns)
        # Update the hourly stats first, because they need the pre-batch state of the sessions.
        if is_batch_pending(self.hours, batch_id):
            previous = stored.join(current, "session_id", "left_semi")
            combined = (
                self.hours.read()
                .union(_compute_hourly_deltas(previous, -1))
                .union(_compute_hourly_deltas(current, 1))
            )
            hourly_stats = combined.groupBy("hour_start").sum().toDF(*combined.columns)
            self.hours.overwrite(hourly_stats.filter("sessions > 0"), batch=batch_id)
        unchanged = stored.join(current, "session_id", "left_anti")
        self.sessions.replace(partitions, unchanged.union(current), batch=batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class PageConversion(StreamJob):
    """Computes daily conversion for a page flow, dating each transition by its later action.

    An out-of-order action between two others invalidates their transition, so all page views are
    retained. A batch retracts its sessions' previous counts and adds the new ones. The state holds
    each session's action dates, so only the page view partitions for those sessions and dates are
    read.
    """

    def __init__(self, spark: SparkSession, output: str, flow: Sequence[int]):
        super().__init__(spark, output)
        self.flow = list(flow)
        self.views = self.table(
            "page_views",
            "session_id string, action_time timestamp, page_id bigint",
            partition_by_day_and_key(spark, "action_time", "session_id"),
        )
        self.counts = self.table("daily_counts", "day date, counts array<bigint>")
        if self.counts.notes.get("flow", self.flow) != self.flow:
            raise ValueError(
                f"{output} holds the counts of the flow {self.counts.notes['flow']}"
            )

    def changes(self, stream: DataFrame) -> DataFrame:
        views = filter_valid_session_actions(stream).select(
            "session_id", *conversion.PATH_ORDER
        )
        sessions = views.groupBy("session_id").agg(
            _collect_action_dates().alias("days")
        )
        return views.unionByName(sessions, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_views = batch.filter(F.col("days").isNull()).drop("days")
        # Update the counts first, because they need the pre-batch state of the page views.
        if is_batch_pending(self.counts, batch_id):
            updated_sessions = batch.filter(F.col("days").isNotNull()).select(
                "session_id", "days"
            )
            self.counts.overwrite(
                self._recount(new_views, updated_sessions),
                batch=batch_id,
                flow=self.flow,
            )
        if is_batch_pending(self.views, batch_id):
            self.views.append(new_views, batch=batch_id)

    def _recount(self, new_views: DataFrame, updated_sessions: DataFrame) -> DataFrame:
        partitions = self.views.parts_of(
            updated_sessions.withColumn("action_time", F.explode("days"))
        )
        stored = self.views.read(partitions)
        previous_views = skew_join(
            stored, updated_sessions, find_hot_sessions(stored), "left_semi"
        )
        all_views = previous_views.withColumn("stored", F.lit(True)).unionByName(
            new_views, True
        )
        filters_by_sign = {-1: F.col("stored"), 1: F.lit(True)}
        views = conversion.page_views_by_subset(all_views, "sign", filters_by_sign)
        deltas = conversion.count_flow(
            views.withColumn("day", F.to_date("action_time")),
            conversion.flow_column(self.flow),
            len(self.flow),
            by=["day", "sign"],
        )
        totals = [
            F.sum(F.expr(f"sign * counts[{index}]")) for index in range(len(self.flow))
        ]
        signed_counts = deltas.unionByName(
            self.counts.read().withColumn("sign", F.lit(1))
        )
        return signed_counts.groupBy("day").agg(F.array(*totals).alias("counts"))

    def result(self) -> DataFrame:
        pages = conversion.flow_column(self.flow)
        steps = conversion.step_conversion_rates(self.counts.read(), pages, ["day"])
        return steps.drop("from_page", "to_page")


class OrderPaymentMatch(StreamJob):
    """Matches each order to its session's next payment within ``wait_seconds``, or leaves it open.

    A payment may arrive before its order, so both are retained. A batch reads and rewrites only
    its sessions' partitions for the days within ``wait_seconds`` of its rows.
    """

    def __init__(self, spark: SparkSession, output: str, wait_seconds: int = 1800):
        super().__init__(spark, output)
        self.wait_seconds = wait_seconds
        self.events = self.table(
            "order_events",
            "session_id string, action_time timestamp, ordered boolean, paid boolean, "
            "pay_time timestamp",
            partition_by_day_and_key(spark, "action_time", "session_id"),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return order_events(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.events, batch_id):
            return
        action_time = F.col("action_time")
        wait = F.expr(f"INTERVAL {self.wait_seconds:d} SECONDS")
        window_dates = F.explode(
            F.sequence(F.to_date(action_time - wait), F.to_date(action_time + wait))
        )
        partitions = self.events.parts_of(batch.withColumn("action_time", window_dates))
        stored = self.events.read(partitions)
        # Preserve existing matches whose payment is in a partition that this batch does not read.
        cross_day_matches = stored.filter("to_date(pay_time) > to_date(action_time)")
        payments = cross_day_matches.selectExpr(
            "session_id", "pay_time", "false", "true"
        )
        events = stored.drop("pay_time").unionByName(batch).union(payments)
        matched = with_next_payment(events, self.wait_seconds)
        updated_events = matched.filter(F.expr(self.events.part_rule).isin(partitions))
        self.events.replace(partitions, updated_events, batch=batch_id)

    def result(self) -> DataFrame:
        return matched_orders(self.events.read())
