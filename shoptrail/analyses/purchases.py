"""Search attribution and order-to-payment matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.mentions import STAGES, mentions
from shoptrail.functions.times import seconds_between, time_slot
from shoptrail.operators.ordered import with_window_features, preceding_min
from shoptrail.operators.skew import HotKeys
from shoptrail.runtime import materialize
from shoptrail.sources.actions import (
    find_hot_sessions,
    is_action_kind,
    filter_valid_session_actions,
    filter_valid_time,
    filter_has_user,
)


def search_attribution(actions: DataFrame) -> DataFrame:
    """Count searches, sessions and attributed clicks, orders and payments per keyword.

    Uses last-touch attribution: an action is attributed to the latest search in its session at or
    before its timestamp. Ties within the same second go to the smallest keyword.
    """
    # An action that is both a search and an outcome explodes into two events; searches sort first.
    outcome_flags = F.array(
        F.when(is_action_kind("search"), False),
        F.when(
            is_action_kind("click") | is_action_kind("order") | is_action_kind("pay"),
            True,
        ),
    )
    is_outcome = F.col("is_outcome")
    events = (
        filter_valid_session_actions(actions)
        .withColumn("is_outcome", F.explode(outcome_flags))
        .filter(is_outcome.isNotNull())
        .select(
            "session_id",
            "action_time",
            "is_outcome",
            F.when(~is_outcome, F.col("search_keyword")).alias("keyword"),
            *[(is_outcome & is_action_kind(stage)).alias(stage) for stage in STAGES],
        )
    )
    search_sort_key = F.when(
        ~is_outcome, F.struct(-F.unix_seconds("action_time"), "keyword")
    )
    order_by = ["action_time", "is_outcome"]
    attributed = with_window_features(
        events,
        find_hot_sessions(actions),
        order_by,
        search=preceding_min(search_sort_key),
    )
    return (
        attributed.withColumn("search_keyword", F.coalesce("keyword", "search.keyword"))
        .filter(F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(
            F.count_if(~is_outcome).alias("searches"),
            F.count_distinct("session_id").alias("sessions"),
            *[F.count_if(stage).alias(f"{stage}_count") for stage in STAGES],
        )
    )


def unpaid_orders(actions: DataFrame, grace_seconds: int = 86_400) -> DataFrame:
    """Return ordered products the user did not pay for, in any session, within the grace period.

    ``late_pay_time`` is the first payment after the grace period, or null if there is none.
    """
    actions_without_clicks = filter_valid_time(filter_has_user(actions)).withColumn(
        "click_product_id", F.lit(None).cast("bigint")
    )
    product_events = materialize(
        mentions(actions_without_clicks, "product", ["user_id", "action_time"])
        .groupBy("user_id", "product_id", "action_time")
        .agg(
            F.bool_or(F.col("stage") == "order").alias("ordered"),
            F.bool_or(F.col("stage") == "pay").alias("paid"),
        )
        .withColumn("newest_first", -F.unix_seconds("action_time"))
    )
    events_with_payment = with_window_features(
        product_events,
        HotKeys(product_events, "user_id", "product_id"),
        ["newest_first"],
        late_pay_time=preceding_min(F.when(F.col("paid"), F.col("action_time"))),
    )
    payment_delay = seconds_between("action_time", "late_pay_time")
    is_unpaid = (
        F.col("ordered")
        & ~F.col("paid")
        & (payment_delay.isNull() | (payment_delay > grace_seconds))
    )
    return events_with_payment.filter(is_unpaid).select(
        "user_id",
        "product_id",
        F.col("action_time").alias("order_time"),
        "late_pay_time",
    )


def order_events(actions: DataFrame) -> DataFrame:
    """Return ``session_id, action_time, ordered, paid`` for order and payment actions."""
    return filter_valid_session_actions(
        actions.filter(is_action_kind("order") | is_action_kind("pay"))
    ).select(
        "session_id",
        "action_time",
        is_action_kind("order").alias("ordered"),
        is_action_kind("pay").alias("paid"),
    )


def with_next_payment(events: DataFrame, wait_seconds: int) -> DataFrame:
    """Aggregate ``order_events`` per second and add the next ``pay_time`` within ``wait_seconds``.

    Events are bucketed into time slots of ``wait_seconds``, and each payment is replicated to the
    preceding slot. This bounds each window partition to one row per second across two slots.
    """
    events_by_second = events.groupBy("session_id", "action_time").agg(
        F.bool_or("ordered").alias("ordered"), F.bool_or("paid").alias("paid")
    )
    event_slot = time_slot("action_time", wait_seconds)
    target_slots = F.sequence(event_slot - F.col("paid").cast("int"), event_slot)
    slot_window_desc = Window.partitionBy("session_id", "slot").orderBy(
        F.desc("action_time")
    )
    next_payment = F.min(F.when(F.col("paid"), F.col("action_time"))).over(
        slot_window_desc
    )
    is_paid_in_time = seconds_between("action_time", "pay_time") <= wait_seconds
    return (
        events_by_second.withColumn("slot", F.explode(target_slots))
        .withColumn("pay_time", next_payment)
        .filter(F.col("slot") == event_slot)
        .withColumn("pay_time", F.when(is_paid_in_time, F.col("pay_time")))
        .drop("slot")
    )


def matched_orders(events: DataFrame) -> DataFrame:
    """Select the orders from ``with_next_payment`` output.

    ``pay_time`` and ``wait_seconds`` are null for orders with no matching payment.
    """
    return events.filter("ordered").select(
        "session_id",
        F.col("action_time").alias("order_time"),
        "pay_time",
        seconds_between("action_time", "pay_time").alias("wait_seconds"),
    )
