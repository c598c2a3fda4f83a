"""Train models on historical data and score later data. ``output`` defaults to a new directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    churn,
    next_page,
    recommendations,
    segments,
    session_payment,
    traffic_forecast,
)
from shoptrail.plans.defaults import THIS_MONTH, TRAINING_CUTOFF
from shoptrail.runtime import new_run_dir
from shoptrail.sinks.partitions import overwrite_table
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    CITIES,
    PRODUCTS,
    REGISTRATIONS,
    USERS,
)
from shoptrail.sources.tables import read_table, read_tables


def _resolve_model_dir(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output}/{name}" if output else new_run_dir(spark, name)


def session_payment_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each holdout session's payment probability from its first minute of activity."""
    model_dir = _resolve_model_dir(spark, output, "session-payment-model")
    actions, users = read_tables(spark, data_dir, ACTIONS, USERS)
    return session_payment.train_and_score(actions, users, cutoff, model_dir)


def next_page_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the next page at each step of the holdout sessions."""
    model_dir = _resolve_model_dir(spark, output, "next-page-model")
    return next_page.train_and_score(
        read_table(spark, data_dir, ACTIONS), cutoff, model_dir
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten unseen products per user and write them to the ``recommendations`` table."""
    output = output or new_run_dir(spark, "recommendations")
    actions, products = read_tables(spark, data_dir, ACTIONS, PRODUCTS)
    clicks = recommendations.get_training_clicks(actions, products, cutoff)
    return overwrite_table(recommendations.recommend(clicks), output, "recommendations")


def october_churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the November churn probability of each user active in October 2016."""
    model_dir = _resolve_model_dir(spark, output, "churn-model")
    activity_log, registrations = read_tables(
        spark, data_dir, ACTIVITY_LOG, REGISTRATIONS
    )
    predictions = churn.train_and_score(
        activity_log, registrations, THIS_MONTH, model_dir
    )
    return predictions.withColumnRenamed("actions", "october_actions")


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each user to one of five segments based on browsing and purchase behavior."""
    model_dir = _resolve_model_dir(spark, output, "segments")
    return segments.train_and_assign(read_table(spark, data_dir, ACTIONS), model_dir)


def area_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly session counts per sales area for the next week."""
    return traffic_forecast.forecast(
        *read_tables(spark, data_dir, ACTIONS, CITIES), cutoff
    )
