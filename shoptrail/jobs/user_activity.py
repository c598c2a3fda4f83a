"""Compute the six user rankings from the activity log and registrations in JSON Lines format."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses import user_rankings as rank
from shoptrail.functions.numbers import money
from shoptrail.operators.ranking import top_k
from shoptrail.period import Period
from shoptrail.runtime import materialize, scratch_scope
from shoptrail.sinks.partitions import overwrite_table
from shoptrail.sources.actions import filter_by_time_period, filter_has_user
from shoptrail.sources.jsonlines import read_json_lines, write_json_lines
from shoptrail.sources.schemas import (
    ACTIVITY_LOG,
    REGISTRATIONS,
    VISIT,
    conform_to_schema,
)

RANKINGS_SCHEMA = (
    "ranking string, rank bigint, user_id bigint, username string, measure double"
)


@dataclass(frozen=True)
class RankingPeriods:
    """Date ranges for the rankings.

    ``totals`` is for visits and spend; growth compares ``current`` with ``previous``.
    """

    totals: Period
    previous: Period
    current: Period
    registered: Period

    def span(self) -> Period:
        """Return the period covering all log rows that can contribute to a ranking."""
        last_day = self.registered.end + timedelta(rank.NEW_USER_DAYS - 1)
        new_user_period = Period(self.registered.start, last_day)
        return Period.covering(
            [self.totals, self.previous, self.current, new_user_period]
        )


def write_json_inputs(
    log: DataFrame, registrations: DataFrame, folder: str
) -> tuple[str, str]:
    """Write both tables as JSON Lines under ``folder`` and return their paths."""
    log_path = f"{folder}/{ACTIVITY_LOG}"
    registrations_path = f"{folder}/{REGISTRATIONS}"
    write_json_lines(log, log_path, ACTIVITY_LOG)
    write_json_lines(registrations, registrations_path, REGISTRATIONS)
    return log_path, registrations_path


def all_rankings(
    log: DataFrame, registrations: DataFrame, periods: RankingPeriods
) -> DataFrame:
    """Return the six top-ten rankings in one table, with the ranked metric in ``measure``.

    One per-user aggregation feeds the four period rankings, and another the two new-user rankings.
    A metric is null for a user with no qualifying rows, which excludes them from that ranking.
    """
    visit = F.when(F.col("action_type") == VISIT, 1)
    amount = F.when(rank.is_purchase(), money("purchase_money"))

    def total(value: Column) -> Column:
        return F.sum(F.when(periods.totals.holds_time("action_time"), value))

    def growth(value: Column) -> Column:
        in_previous, in_current = (
            p.holds_time("action_time") for p in (periods.previous, periods.current)
        )
        return F.sum(
            F.when(
                in_previous | in_current,
                (in_current.cast("int") - in_previous.cast("int")) * value,
            )
        )

    def aggregate_and_unpivot(grouped: GroupedData, **metrics: Column) -> DataFrame:
        aggregated = grouped.agg(
            *[col.cast("decimal(30,2)").alias(name) for name, col in metrics.items()]
        )
        keys = [name for name in aggregated.columns if name not in metrics]
        return aggregated.unpivot(keys, list(metrics), "ranking", "measure").dropna(
            subset=["measure"]
        )

    period_metrics = aggregate_and_unpivot(
        filter_by_time_period(filter_has_user(log), periods.span()).groupBy("user_id"),
        top_users_by_visits=total(visit),
        top_users_by_spend=total(amount),
        top_users_by_visit_growth=growth(visit),
        top_users_by_spend_growth=growth(amount),
    )
    # Growth rankings include all users and omit the username; the others require a registration.
    is_growth = F.col("ranking").endswith("growth")
    registered_users = registrations.select(
        "user_id", "username", F.lit(True).alias("is_registered")
    )
    with_usernames = (
        period_metrics.join(registered_users, "user_id", "left")
        .filter(is_growth | F.col("is_registered"))
        .select("user_id", F.when(~is_growth, F.col("username")), "ranking", "measure")
    )
    new_user_metrics = aggregate_and_unpivot(
        rank.filter_first_days(log, registrations, periods.registered).groupBy(
            "user_id", "username"
        ),
        top_new_users_by_activity=F.count("*"),
        top_new_users_by_spend=F.sum(amount),
    )
    sort_order = [F.desc("measure"), "user_id"]
    ranked = top_k(
        new_user_metrics.union(with_usernames),
        rank.TOP_COUNT,
        sort_order,
        by=["ranking"],
    )
    return conform_to_schema(ranked, RANKINGS_SCHEMA)


@scratch_scope()
def run(
    spark: SparkSession,
    log_path: str,
    registrations_path: str,
    periods: RankingPeriods,
    output: str,
) -> DataFrame:
    """Compute the rankings, overwrite ``<output>/user_rankings`` and return the table."""
    # Parsing JSON is expensive, so the days the rankings need are parsed once and materialized.
    log = filter_by_time_period(
        filter_has_user(read_json_lines(spark, log_path, ACTIVITY_LOG)), periods.span()
    )
    registrations = read_json_lines(spark, registrations_path, REGISTRATIONS)
    rankings = all_rankings(materialize(log.drop("log_id")), registrations, periods)
    return overwrite_table(rankings, output, "user_rankings")
