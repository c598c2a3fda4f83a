"""Forecast each sales area's hourly sessions from weekly and daily seasonality.

A forecast is the product of the area's weekly baseline, the weekday's share of a week, the hour's
share of a day and recent global growth. Medians make it robust to outliers such as sale days, and
the shares of small areas are smoothed toward the global ones. All history is used, weighted by
recency.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.products import with_non_null_area
from shoptrail.functions.times import hour_start, start_of_day
from shoptrail.period import Period
from shoptrail.runtime import materialize
from shoptrail.sources.actions import filter_valid_session_actions

HALF_LIFE_DAYS = 28
# Smoothing strength: at this many sessions, an area's shares and the global shares weigh equally.
_PRIOR_SESSIONS = 5000
# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000


def count_hourly_traffic(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the distinct active ``sessions`` per area and clock hour."""
    return (
        with_non_null_area(filter_valid_session_actions(actions), cities)
        .groupBy("area", hour_start("action_time").alias("hour_start"))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )


def fill_missing_hours(
    traffic: DataFrame, areas: DataFrame, period: Period
) -> DataFrame:
    """Return the traffic of ``areas`` for every hour in ``period``, filling gaps with 0."""
    last_hour = start_of_day(period.end, days_later=1) - F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(start_of_day(period.start), last_hour, F.expr("INTERVAL 1 HOUR"))
    grid = areas.withColumn("hour_start", F.explode(hours))
    return grid.join(traffic, ["area", "hour_start"], "left").selectExpr(
        "area",
        "hour_start",
        "weekday(hour_start) AS weekday",
        "hour(hour_start) AS hour",
        "coalesce(sessions, 0) AS sessions",
    )


def _smoothed_share(season_col: str) -> Column:
    """Return a weekday's or hour's share of area ``sessions``, smoothed toward the global share."""

    def sum_sessions(*partition_cols: str) -> Column:
        return F.sum("sessions").over(Window.partitionBy(*partition_cols))

    global_share = F.try_divide(sum_sessions(season_col), sum_sessions())
    return (F.col("sessions") + global_share * _PRIOR_SESSIONS) / (
        sum_sessions("area") + _PRIOR_SESSIONS
    )


def _weight_days_by_recency(history: DataFrame) -> DataFrame:
    """Return each area's ``sessions`` and ``weight`` for every logged day in its date range.

    The weight halves every ``HALF_LIFE_DAYS`` before the area's last day. Days with less than half
    the average global traffic probably have incomplete data and are down-weighted.
    """
    area_daily = history.groupBy("area", "day").agg(F.sum("sessions").alias("sessions"))
    date_ranges = area_daily.groupBy("area").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    global_daily = area_daily.groupBy("day").agg(F.sum("sessions").alias("in_shop"))
    decay = F.pow(0.5, F.datediff("last", "day") / HALF_LIFE_DAYS)
    avg_global_sessions = F.avg("in_shop").over(Window.partitionBy("area"))
    coverage = F.least(F.lit(1.0), 2 * F.col("in_shop") / avg_global_sessions)
    return (
        date_ranges.withColumn("day", F.explode(F.sequence("first", "last")))
        .join(global_daily, "day")
        .join(area_daily, ["area", "day"], "left")
        .select(
            "area",
            "day",
            F.weekday("day").alias("weekday"),
            F.coalesce("sessions", F.lit(0)).alias("sessions"),
            (1 + F.floor(decay * coverage * _WEIGHT_SCALE)).alias("weight"),
        )
    )


def train(history: DataFrame, cutoff: date) -> DataFrame:
    """Fit ``area, weekday, hour, forecast`` on ``count_hourly_traffic`` rows before ``cutoff``."""
    history = history.withColumns(
        {"day": F.to_date("hour_start"), "hour": F.hour("hour_start")}
    )
    weighted_median = F.percentile("sessions", 0.5, F.col("weight"))
    weekday_baseline = weighted_median.over(Window.partitionBy("area", "weekday"))
    weighted_days = materialize(
        _weight_days_by_recency(history).withColumn("typical", weekday_baseline)
    )
    last_week = Period(cutoff - timedelta(7), cutoff - timedelta(1))
    (growth,) = (
        weighted_days.filter(last_week.holds_date("day"))
        .groupBy("day")
        .agg(F.try_divide(F.sum("sessions"), F.sum("typical")).alias("ratio"))
        .agg(F.median("ratio"))
        .first()
    )
    weekly_forecast = F.sum("sessions").over(Window.partitionBy("area")) * (
        growth or 1.0
    )
    daily_forecasts = (
        weighted_days.groupBy("area", "weekday")
        .agg(F.max("typical").alias("sessions"))
        .select(
            "area",
            "weekday",
            (weekly_forecast * _smoothed_share("weekday")).alias("in_day"),
        )
    )
    hourly_shares = (
        history.join(weighted_days.select("area", "day", "weight"), ["area", "day"])
        .groupBy("area", "hour")
        .agg(
            (F.sum(F.col("sessions") * F.col("weight")) / _WEIGHT_SCALE).alias(
                "sessions"
            )
        )
        .select("area", "hour", _smoothed_share("hour").alias("share"))
    )
    return daily_forecasts.join(hourly_shares, "area").selectExpr(
        "area", "weekday", "hour", "in_day * share AS forecast"
    )


def forecast(
    actions: DataFrame, cities: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` sessions from ``cutoff`` for areas with history."""
    traffic = materialize(count_hourly_traffic(actions, cities))
    history = traffic.filter(F.col("hour_start") < start_of_day(cutoff))
    areas = history.select("area").distinct()
    model = train(history, cutoff)
    actuals = fill_missing_hours(
        traffic, areas, Period(cutoff, cutoff + timedelta(horizon_days - 1))
    )
    return actuals.join(model, ["area", "weekday", "hour"], "left").selectExpr(
        "area", "hour_start", "sessions AS actual", "coalesce(forecast, 0D) AS forecast"
    )
