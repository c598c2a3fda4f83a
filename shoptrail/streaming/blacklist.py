"""Block clicks from users who click a single product excessively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import skew_join
from shoptrail.runtime import materialize
from shoptrail.sinks.versioned import (
    PARTITIONS_PER_DAY,
    partition_by_day_and_key,
    partition_by_key,
)
from shoptrail.sources.actions import find_hot_users, filter_valid_time, filter_has_user
from shoptrail.streaming.job import StreamJob, is_batch_pending

CLICK_LIMIT = 10


class ClickBlacklist(StreamJob):
    """Maintains a user ``blacklist`` and daily accepted and blocked click counts per product.

    A user is blacklisted at their ``limit``-th click on one product within a calendar day, and all
    their later clicks are blocked. A late click can make that time earlier, so clicks are retained.
    Each batch reads its users' partitions for the days it covers, and reads later days only when a
    blacklist time changes.
    """

    def __init__(self, spark: SparkSession, output: str, limit: int = CLICK_LIMIT):
        super().__init__(spark, output)
        self.limit = limit
        self.clicks = self.table(
            "clicks",
            "user_id bigint, product_id bigint, action_time timestamp",
            partition_by_day_and_key(spark, "action_time", "user_id"),
        )
        self.blacklist = self.table(
            "blacklist",
            "user_id bigint, blacklisted_at timestamp",
            partition_by_key(spark, "user_id"),
        )
        self.counts = self.table(
            "daily_clicks",
            "day date, product_id bigint, accepted_clicks bigint, blocked_clicks bigint",
            partition_by_day_and_key(spark, "day", "product_id"),
        )
        if self.counts.notes.get("limit", limit) != limit:
            raise ValueError(
                f"{output} was counted with the limit {self.counts.notes['limit']}"
            )

    def changes(self, stream: DataFrame) -> DataFrame:
        clicks = filter_valid_time(stream.filter(F.col("click_product_id").isNotNull()))
        return clicks.selectExpr(
            "user_id", "click_product_id AS product_id", "action_time"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.clicks, batch_id):
            return
        # Write order matters: each update reads the pre-batch state of the tables written after it.
        if is_batch_pending(self.blacklist, batch_id):
            blacklist_updates = materialize(
                self._blacklisted_earlier(filter_has_user(batch))
            )
            if is_batch_pending(self.counts, batch_id):
                self._recount(batch, blacklist_updates, batch_id)
            self.blacklist.upsert(blacklist_updates, ["user_id"], batch=batch_id)
        self.clicks.append(filter_has_user(batch), batch=batch_id)

    def _blacklisted_earlier(self, batch: DataFrame) -> DataFrame:
        """Return users with a new or earlier ``blacklisted_at``; ``former`` holds the old value."""
        stored = self.clicks.read(self.clicks.parts_of(batch))
        previous_clicks = skew_join(
            stored, batch.select("user_id").distinct(), find_hot_users(stored)
        )
        clicks = previous_clicks.unionByName(batch).withColumn(
            "day", F.to_date("action_time")
        )
        return (
            top_k(
                clicks, self.limit, ["action_time"], by=["user_id", "product_id", "day"]
            )
            .filter(F.col("rank") == self.limit)
            .groupBy("user_id")
            .agg(F.min("action_time").alias("blacklisted_at"))
            .join(self.blacklist.read().toDF("user_id", "former"), "user_id", "left")
            .filter("former IS NULL OR blacklisted_at < former")
        )

    def _recount(
        self, batch: DataFrame, blacklist_updates: DataFrame, batch_id: int
    ) -> None:
        """Count the batch against the previous blacklist, then reclassify newly blocked clicks."""
        joined = skew_join(batch, self.blacklist.read(), find_hot_users(batch), "left")
        blocked = _is_after("blacklisted_at").cast("int")
        clicks = self.clicks.read(self._parts_from(blacklist_updates)).unionByName(
            batch
        )
        newly_blocked = skew_join(
            clicks, blacklist_updates, find_hot_users(clicks)
        ).filter(_is_after("blacklisted_at") & ~_is_after("former"))
        keys = [F.to_date("action_time").alias("day"), "product_id"]
        batch_counts = joined.select(
            *keys, (1 - blocked).alias("accepted"), blocked.alias("blocked")
        )
        deltas = materialize(
            _sum_daily_product_counts(
                batch_counts.union(newly_blocked.select(*keys, F.lit(-1), F.lit(1)))
            )
        )
        partitions = self.counts.parts_of(deltas)
        totals = _sum_daily_product_counts(self.counts.read(partitions).union(deltas))
        self.counts.replace(partitions, totals, batch=batch_id, limit=self.limit)

    def _parts_from(self, blacklist_updates: DataFrame) -> list[int]:
        """Return the partitions that may hold the users' clicks on or after their blacklist day."""
        start_partitions = self.clicks.parts_of(
            blacklist_updates.withColumnRenamed("blacklisted_at", "action_time")
        )
        first_by_shard = {
            p % PARTITIONS_PER_DAY: p for p in sorted(start_partitions, reverse=True)
        }
        return [
            p
            for p in self.clicks.parts
            if p >= first_by_shard.get(p % PARTITIONS_PER_DAY, p + 1)
        ]

    def result(self) -> DataFrame:
        return self.counts.read()


def _is_after(time_column: str) -> Column:
    return F.coalesce(F.col("action_time") > F.col(time_column), F.lit(False))


def _sum_daily_product_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("day", "product_id")
        .sum(*counts.columns[2:])
        .toDF(*counts.columns)
    )
