"""Top-user rankings from the activity log: by visits, spend, growth and first-week activity.

Duplicate rows and duplicate log ids are all counted. Ties are broken by ascending user id.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import money
from shoptrail.operators.ranking import top_k
from shoptrail.operators.skew import skew_join
from shoptrail.period import Period
from shoptrail.sources.actions import (
    find_hot_users,
    filter_valid_time,
    filter_by_time_period,
    filter_has_user,
)
from shoptrail.sources.schemas import PURCHASE, VISIT

TOP_COUNT = 10
NEW_USER_DAYS = 7


def is_purchase() -> Column:
    return F.col("action_type") == PURCHASE


def total_spend() -> Column:
    """Aggregate purchase amounts, including refunds, into an exact sum; 0 if there are none."""
    return F.sum(money(F.when(is_purchase(), F.col("purchase_money"))))


def filter_by_action_type(log_df: DataFrame, action_type: int | None) -> DataFrame:
    return (
        log_df
        if action_type is None
        else log_df.filter(F.col("action_type") == action_type)
    )


def user_totals(log_df: DataFrame, *user_cols: str) -> DataFrame:
    """Compute ``action_count`` and exact ``spend`` per user, retaining ``user_cols``."""
    return (
        filter_has_user(log_df)
        .groupBy("user_id", *user_cols)
        .agg(F.count("*").alias("action_count"), total_spend().alias("spend"))
    )


def leaders(totals_df: DataFrame, metric: str, k: int, *user_cols: str) -> DataFrame:
    """Return the top ``k`` users by ``metric``. Decimals are cast to double only after ranking."""
    is_decimal = dict(totals_df.dtypes)[metric].startswith("decimal")
    output_col = F.col(metric).cast("double") if is_decimal else F.col(metric)
    ranked_df = top_k(totals_df, k, [F.desc(metric), "user_id"])
    return ranked_df.select("rank", "user_id", *user_cols, output_col.alias(metric))


def _top_registered_users(
    df: DataFrame, registrations_df: DataFrame, metric: str, k: int
) -> DataFrame:
    # Aggregate to one row per user first so that very active accounts cannot skew the join.
    totals_df = user_totals(df).join(registrations_df, "user_id")
    return leaders(totals_df, metric, k, "username")


def by_visits(
    log_df: DataFrame, registrations_df: DataFrame, period: Period, k: int = TOP_COUNT
) -> DataFrame:
    """Return the top registered users by visit count in the period."""
    visits_df = filter_by_time_period(filter_by_action_type(log_df, VISIT), period)
    return _top_registered_users(visits_df, registrations_df, "action_count", k)


def by_spend(
    log_df: DataFrame, registrations_df: DataFrame, period: Period, k: int = TOP_COUNT
) -> DataFrame:
    """Return the top registered users by spend in the period."""
    return _top_registered_users(
        filter_by_time_period(filter_by_action_type(log_df, PURCHASE), period),
        registrations_df,
        "spend",
        k,
    )


def with_period_sign(log_df: DataFrame, previous: Period, current: Period) -> DataFrame:
    """Union both periods in a single scan, with ``sign`` -1 for previous and +1 for current.

    A row in both periods appears once with each sign, so it nets to zero.
    """
    df = filter_by_time_period(log_df, Period.covering([previous, current]))
    signs = F.array(
        F.when(previous.holds_time("action_time"), -1),
        F.when(current.holds_time("action_time"), 1),
    )
    return df.withColumn("sign", F.explode(signs)).filter(F.col("sign").isNotNull())


def _top_users_by_growth(
    df: DataFrame, delta: Column, metric: str, k: int
) -> DataFrame:
    return leaders(
        filter_has_user(df).groupBy("user_id").agg(F.sum(delta).alias(metric)),
        metric,
        k,
    )


def by_visit_growth(
    log_df: DataFrame, previous: Period, current: Period, k: int = TOP_COUNT
) -> DataFrame:
    """Return the top users, registered or not, by visit growth (a difference, not a rate)."""
    visits_df = with_period_sign(
        filter_by_action_type(log_df, VISIT), previous, current
    )
    return _top_users_by_growth(visits_df, F.col("sign"), "visit_growth", k)


def by_spend_growth(
    log_df: DataFrame, previous: Period, current: Period, k: int = TOP_COUNT
) -> DataFrame:
    """Return the top users, registered or not, by spend growth."""
    purchases_df = with_period_sign(
        filter_by_action_type(log_df, PURCHASE), previous, current
    )
    return _top_users_by_growth(
        purchases_df, F.col("sign") * money("purchase_money"), "spend_growth", k
    )


def filter_since_registration(
    log_df: DataFrame, registrations_df: DataFrame
) -> DataFrame:
    """Keep rows at or after registration, adding its columns and a zero-based ``life_day``."""
    joined_df = skew_join(
        filter_valid_time(log_df),
        filter_valid_time(registrations_df, "regist_time"),
        find_hot_users(log_df),
    )
    filtered_df = joined_df.filter(F.col("action_time") >= F.col("regist_time"))
    return filtered_df.withColumn("life_day", F.datediff("action_time", "regist_time"))


def filter_first_days(
    log_df: DataFrame,
    registrations_df: DataFrame,
    registration_period: Period | None = None,
    days: int = NEW_USER_DAYS,
) -> DataFrame:
    """Keep log rows from registration through the user's first ``days`` calendar days.

    If ``registration_period`` is set, only users who registered in that period are included.
    """
    if registration_period:
        registrations_df = filter_by_time_period(
            registrations_df, registration_period, "regist_time"
        )
        log_df = filter_by_time_period(
            log_df,
            Period(
                registration_period.start, registration_period.end + timedelta(days - 1)
            ),
        )
    return filter_since_registration(log_df, registrations_df).filter(
        F.col("life_day") < days
    )


def new_by_activity(
    log_df: DataFrame,
    registrations_df: DataFrame,
    registration_period: Period,
    k: int = TOP_COUNT,
    days: int = NEW_USER_DAYS,
    action_type: int | None = None,
) -> DataFrame:
    """Return the top new users by action count in their first days, optionally for one type."""
    df = filter_first_days(
        filter_by_action_type(log_df, action_type),
        registrations_df,
        registration_period,
        days,
    )
    return leaders(user_totals(df, "username"), "action_count", k, "username")


def new_by_spend(
    log_df: DataFrame,
    registrations_df: DataFrame,
    registration_period: Period,
    k: int = TOP_COUNT,
    days: int = NEW_USER_DAYS,
) -> DataFrame:
    """Return the top new users by spend in their first days."""
    df = filter_first_days(
        filter_by_action_type(log_df, PURCHASE),
        registrations_df,
        registration_period,
        days,
    )
    return leaders(user_totals(df, "username"), "spend", k, "username")
