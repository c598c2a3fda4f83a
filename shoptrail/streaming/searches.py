"""Detect searches with no follow-up click, using watermarks to evict streaming state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import null_if_empty
from shoptrail.functions.times import time_slot
from shoptrail.sinks.versioned import (
    PARTITIONS_PER_DAY,
    VersionedTable,
    partition_by_day_and_key,
    partition_by_days,
)
from shoptrail.sources.actions import is_action_kind, filter_valid_session_actions
from shoptrail.streaming.job import StreamJob, is_batch_pending

WAIT_SECONDS = 300
LATENESS_SECONDS = 3600

_SECONDS_PER_DAY = 86_400
_SEARCH_KEY = ("session_id", "action_time", "search_keyword")
_SEARCH_SCHEMA = (
    "session_id string, action_time timestamp, search_keyword string, user_id bigint"
)
_EVENT_SCHEMA = f"{_SEARCH_SCHEMA}, is_click boolean, batch bigint"


class AbandonedSearches(StreamJob):
    """Finds searches with no click in the same session within ``wait`` seconds (bounds inclusive).

    Each distinct search stays in state only until it is ``wait + lateness`` seconds older than the
    latest action. It is then checked against subsequent clicks and added to ``reported`` if none
    matches. Clicks are kept out of state because they make up most rows and state is accessed row
    by row. Instead, all searches and clicks go to ``history`` on disk, which is read in bulk.

    Rows that are at least ``lateness`` seconds behind are also written to ``late`` and correct the
    result: a late click retracts a search, and a late search is evaluated immediately. Future-dated
    rows are handled the same way, so clock skew in one source cannot make all other rows late.
    """

    output_mode = "append"
    # The watermark must advance for searches even when only clicks arrive.
    stream_settings = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        wait: int = WAIT_SECONDS,
        lateness: int = LATENESS_SECONDS,
    ):
        super().__init__(spark, output)
        self.wait, self.lateness = wait, lateness
        partition_expr = partition_by_day_and_key(spark, "action_time", "session_id")
        self.history = self.table("history", _EVENT_SCHEMA, partition_expr)
        self.late = self.table(
            "late_rows", _EVENT_SCHEMA, partition_by_days("action_time")
        )
        self.reported = self.table(
            "abandoned_searches", _SEARCH_SCHEMA, partition_by_days("action_time")
        )
        if self.reported.notes.get("limits", [wait, lateness]) != [wait, lateness]:
            raise ValueError(f"{output} was begun with another wait or lateness")

    def changes(self, stream: DataFrame) -> DataFrame:
        is_future = F.col("action_time") > F.current_timestamp() + _interval_seconds(
            self.lateness
        )
        events = filter_valid_session_actions(
            stream.filter(is_action_kind("search") | is_action_kind("click"))
        ).select(
            "session_id",
            "action_time",
            null_if_empty("search_keyword").alias("search_keyword"),
            "user_id",
            is_action_kind("click").alias("is_click"),
            F.when(is_future, "ahead").otherwise("arrived").alias("status"),
        )
        watermark_delay = f"{self.wait + self.lateness} seconds"
        searches = events.filter("status = 'arrived' AND search_keyword IS NOT NULL")
        expired = _deduplicate_searches(
            searches.withWatermark("action_time", watermark_delay)
        )
        event_time = F.expr("if(status = 'arrived', action_time, timestamp_seconds(0))")
        passthrough = (
            events.withColumn("clock", event_time)
            .withWatermark("clock", watermark_delay)
            .drop("clock")
        )
        return passthrough.unionByName(
            expired.withColumn("status", F.lit("expired")), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.reported, batch_id):
            return
        # Spark's own watermark, below which it may drop searches, lags this one by `wait` seconds.
        watermark = self.reported.notes.get("watermark", 0)
        event_seconds = F.unix_seconds("action_time")
        is_expired = F.col("status") == "expired"
        is_late = (F.col("status") == "ahead") | (event_seconds <= watermark)
        new_events = batch.filter(~is_expired).withColumn("batch", F.lit(batch_id))
        for table, df in (
            (self.history, new_events),
            (self.late, new_events.filter(is_late)),
        ):
            if is_batch_pending(table, batch_id):
                table.append(df, batch=batch_id)

        is_due = F.col("search_keyword").isNotNull() & (is_expired | is_late)
        max_event_seconds, min_due_seconds = batch.agg(
            F.max(F.when(F.col("status") == "arrived", event_seconds)),
            F.min(F.when(is_due, event_seconds)),
        ).first()
        due_searches = batch.filter(is_due)
        history = self.history.read(
            _get_partitions_in_window(self.history, due_searches, 0, self.wait)
        )
        newly_abandoned = self._unanswered(
            due_searches, history.filter(event_seconds >= (min_due_seconds or 0))
        )
        partitions = _get_partitions_in_window(self.reported, batch, -self.wait, 0)
        still_abandoned = self._unanswered(self.reported.read(partitions), new_events)
        self.reported.replace(
            partitions,
            _deduplicate_searches(still_abandoned.union(newly_abandoned)),
            batch=batch_id,
            limits=[self.wait, self.lateness],
            decided_before=watermark - self.wait,
            watermark=max(watermark, (max_event_seconds or 0) - self.lateness),
        )

    def result(self) -> DataFrame:
        """Return the reported searches plus pending searches with no matching click yet."""
        metadata = self.reported.notes
        cutoff = metadata.get("decided_before", 0)
        is_evaluated = F.unix_seconds("action_time") < cutoff
        partitions = [
            p
            for p in self.history.parts
            if p // PARTITIONS_PER_DAY >= cutoff // _SECONDS_PER_DAY
        ]
        is_applied = F.col("batch") <= metadata.get("batch", -1)
        recent_events = self.history.read(partitions).filter(~is_evaluated & is_applied)
        pending = _deduplicate_searches(self._unanswered(recent_events, recent_events))
        searches = self.reported.read().filter(is_evaluated).union(pending)
        return searches.withColumnRenamed("action_time", "search_time")

    def _unanswered(
        self, search_events: DataFrame, click_events: DataFrame
    ) -> DataFrame:
        """Return the searches in ``search_events`` with no matching click in ``click_events``.

        The join key is session and time slot, so even a crawler's session is spread over many
        tasks. A slot is ``wait`` seconds long, so only two clicks need checking per search: the
        last one in its own slot and the first one in the next.
        """
        action_time = F.col("action_time")
        event_slot = time_slot("action_time", max(self.wait, 1))
        searches = search_events.filter("search_keyword IS NOT NULL").select(
            *_SEARCH_KEY, "user_id"
        )
        is_same_slot = F.col("slot") == event_slot
        clicks = (
            click_events.filter("is_click")
            .withColumn("slot", F.explode(F.array(event_slot - 1, event_slot)))
            .groupBy("session_id", "slot")
            .agg(
                F.max(F.when(is_same_slot, action_time)).alias("last_click"),
                F.min(F.when(~is_same_slot, action_time)).alias("next_click"),
            )
        )
        deadline = action_time + _interval_seconds(self.wait)
        has_click = (F.col("last_click") >= action_time) | (
            F.col("next_click") <= deadline
        )
        return (
            searches.withColumn("slot", event_slot)
            .join(clicks.hint("merge"), ["session_id", "slot"], "left")
            .filter(~has_click.eqNullSafe(True))
            .select(*searches.columns)
        )


def _interval_seconds(count: int) -> Column:
    return F.expr(f"INTERVAL {count} SECONDS")


def _get_partitions_in_window(
    table: VersionedTable, df: DataFrame, start_offset: int, end_offset: int
) -> list[int]:
    """Return the partitions covering an inclusive offset range, in seconds from each row's time."""
    offsets = F.array(
        *map(
            _interval_seconds,
            [*range(start_offset, end_offset, _SECONDS_PER_DAY), end_offset],
        )
    )
    exploded = df.withColumn("move", F.explode(offsets))
    return table.parts_of(
        exploded.withColumn("action_time", F.col("action_time") + F.col("move"))
    )


def _deduplicate_searches(searches: DataFrame) -> DataFrame:
    return searches.groupBy(*_SEARCH_KEY).agg(F.min("user_id").alias("user_id"))
