"""Streaming per-user aggregates over the activity log and its raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.user_rankings import (
    NEW_USER_DAYS,
    filter_first_days,
    is_purchase,
    total_spend,
)
from shoptrail.functions.numbers import money
from shoptrail.runtime import cached, materialize
from shoptrail.sinks.versioned import (
    partition_by_days,
    partition_by_id_range,
    partition_by_key,
)
from shoptrail.sources.actions import filter_has_user
from shoptrail.sources.jsonlines import (
    LOG_ENTRY_SCHEMA,
    select_accepted_lines,
    latest_entries,
    parse_feed,
    select_rejected_lines,
)
from shoptrail.sources.schemas import VISIT
from shoptrail.streaming.job import StreamJob, is_batch_pending


class FeedUserTotals(StreamJob):
    """Maintain each user's visits, purchases, spend and last action, deduplicated by log ID.

    The latest version of each entry is stored so that a batch can retract the entries it replaces
    and add its own. A maximum timestamp cannot be retracted by subtraction, so every added and
    retracted timestamp is also appended to a changelog partitioned by user. A user's changelog
    partition is read only when their last action is itself retracted.

    Writes are append-only: a batch appends its entries and its users' updated totals, and reads
    take the latest row per key. Superseded rows are removed when the tables are compacted.
    """

    _SUMS = ("entries", "visits", "purchases", "spend")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.entries = self.table(
            "entries",
            f"{LOG_ENTRY_SCHEMA}, line_id bigint",
            partition_by_id_range("log_id"),
        )
        self.totals = self.table(
            "user_totals",
            "user_id bigint, entries bigint, visits bigint, purchases bigint, "
            "spend decimal(28,2), last_action timestamp, batch bigint",
            partition_by_key(spark, "user_id"),
        )
        self.times = self.table(
            "action_times",
            "user_id bigint, action_time timestamp, sign int",
            partition_by_key(spark, "user_id"),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return select_accepted_lines(parse_feed(stream))

    def set_aside(self, stream: DataFrame) -> DataFrame:
        return select_rejected_lines(parse_feed(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.entries, batch_id):
            return
        partitions = self.entries.parts_of(batch)
        incoming = latest_entries(batch)
        existing = latest_entries(
            self.entries.read(partitions).join(incoming, "log_id", "left_semi")
        )
        upserts = latest_entries(existing.unionByName(incoming)).withColumn(
            "sign", F.lit(1)
        )
        with cached(
            upserts.unionByName(existing.withColumn("sign", F.lit(-1)))
        ) as changelog:
            # Write entries last: computing the retractions requires their pre-batch state.
            if is_batch_pending(self.times, batch_id):
                self.times.append(changelog, batch=batch_id)
            if is_batch_pending(self.totals, batch_id):
                self._add_to_totals(changelog, batch_id)
            self.entries.append(
                changelog.filter("sign = 1"), latest_entries, batch=batch_id
            )

    def _add_to_totals(self, changelog: DataFrame, batch_id: int) -> None:
        sign = F.col("sign")
        action_time = F.col("action_time")
        deltas = changelog.groupBy("user_id").agg(
            F.sum(sign).alias("entries"),
            F.sum(F.when(F.col("action_type") == VISIT, sign).otherwise(0)).alias(
                "visits"
            ),
            F.sum(F.when(is_purchase(), sign).otherwise(0)).alias("purchases"),
            F.sum(money(F.when(is_purchase(), sign * F.col("purchase_money")))).alias(
                "spend"
            ),
            F.max(F.when(sign > 0, action_time)).alias("last_action"),
            F.max(F.when(sign < 0, action_time)).alias("withdrawn"),
        )
        stored = self.totals.read(self.totals.parts_of(changelog)).join(
            deltas, "user_id", "semi"
        )
        updates = deltas.withColumn("added", F.col("last_action"))
        is_retracted = (
            "max(withdrawn) = max(last_action) AND NOT max(added) <=> max(last_action)"
        )
        totals = materialize(
            updates.unionByName(_get_latest_totals(stored), allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                *[F.sum(name).alias(name) for name in self._SUMS],
                F.max("last_action").alias("last_action"),
                F.expr(is_retracted).alias("is_withdrawn"),
            )
        )
        users_to_recompute = totals.filter("is_withdrawn AND entries > 0")
        recomputed_last_actions = (
            self.times.read(self.times.parts_of(users_to_recompute))
            .groupBy("user_id", "action_time")
            .agg(F.sum(sign).alias("standing"))
            .filter("standing > 0")
            .groupBy("user_id")
            .agg(F.max(action_time).alias("found"))
            .join(users_to_recompute, "user_id", "left_semi")
        )
        corrected = totals.join(recomputed_last_actions, "user_id", "left").withColumns(
            {
                "last_action": F.coalesce("found", "last_action"),
                "batch": F.lit(batch_id),
            }
        )
        last_action = F.when(F.col("entries") > 0, F.col("last_action"))
        self.totals.append(
            corrected.withColumn("last_action", last_action),
            _get_latest_totals,
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        totals = (
            _get_latest_totals(self.totals.read())
            .filter("entries > 0")
            .drop("entries", "batch")
        )
        return totals.withColumn("spend", F.col("spend").cast("double"))


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    agg_exprs = [
        F.max_by(name, "batch").alias(name)
        for name in totals.columns
        if name != "user_id"
    ]
    return totals.groupBy("user_id").agg(*agg_exprs)


class FirstWeekTotals(StreamJob):
    """Maintain each user's action count, spend and first purchase within ``days`` of registering.

    The output table also serves as the aggregation state. It is partitioned by registration date,
    so a batch of live data rewrites only the partitions of recently registered users.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        registrations: DataFrame,
        days: int = NEW_USER_DAYS,
    ):
        super().__init__(spark, output)
        self.registrations = registrations
        self.days = days
        self.totals = self.table(
            "first_week_totals",
            "user_id bigint, regist_time timestamp, action_count bigint, spend decimal(28,2), "
            "first_purchase timestamp",
            partition_by_days("regist_time", 28),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return filter_has_user(stream).drop("log_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.totals, batch_id):
            return
        batch_totals = (
            filter_first_days(batch, self.registrations, days=self.days)
            .groupBy("user_id", "regist_time")
            .agg(
                F.count("*").alias("action_count"),
                total_spend().alias("spend"),
                F.min(F.when(is_purchase(), F.col("action_time"))).alias(
                    "first_purchase"
                ),
            )
        )
        with cached(batch_totals):
            partitions = self.totals.parts_of(batch_totals)
            merged = (
                self.totals.read(partitions)
                .unionByName(batch_totals)
                .groupBy("user_id", "regist_time")
                .agg(
                    F.sum("action_count").alias("action_count"),
                    F.sum("spend").alias("spend"),
                    F.min("first_purchase").alias("first_purchase"),
                )
            )
            self.totals.replace(partitions, merged, batch=batch_id)

    def result(self) -> DataFrame:
        totals = self.totals.read().drop("regist_time")
        return totals.withColumn("spend", F.col("spend").cast("double"))
