"""Predict from a session's first minute whether it will result in a payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.conversion import PATH_ORDER
from shoptrail.analyses.sessions import summarize
from shoptrail.functions.times import start_of_day, seconds_between
from shoptrail.models import classifier
from shoptrail.operators.skew import skew_join
from shoptrail.runtime import materialize
from shoptrail.sources.actions import (
    find_hot_sessions,
    find_hot_users,
    is_action_kind,
    filter_valid_session_actions,
)

EARLY_WINDOW_SECONDS = 60
_NUMERIC_FEATURES = ("actions", "searches", "clicks", "orders", "seconds")
_CATEGORICAL_FEATURES = ("first_page", "last_page", "age_decade", "sex")


def build_early_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each session's ``start_time``, ``paid`` label and features from its early window only.

    Sessions with a payment in the first ``EARLY_WINDOW_SECONDS`` are excluded.
    """
    first_payment = F.min(F.when(is_action_kind("pay"), F.col("action_time")))
    seconds_to_payment = seconds_between("start_time", "first_payment")
    sessions = (
        summarize(actions, first_payment=first_payment)
        .filter(
            seconds_to_payment.isNull() | (seconds_to_payment > EARLY_WINDOW_SECONDS)
        )
        .select(
            "session_id", "start_time", seconds_to_payment.isNotNull().alias("paid")
        )
    )
    action_flags = [
        is_action_kind(kind).alias(kind) for kind in ("search", "click", "order")
    ]
    events = filter_valid_session_actions(actions).select(
        "session_id", "user_id", *PATH_ORDER, *action_flags
    )
    elapsed_seconds = seconds_between("start_time", "action_time")
    features = (
        skew_join(events, sessions, find_hot_sessions(actions))
        .filter(elapsed_seconds <= EARLY_WINDOW_SECONDS)
        .groupBy("session_id", "start_time", "paid")
        .agg(
            F.min("user_id").alias("user_id"),
            F.log1p(F.count("*")).alias("actions"),
            F.log1p(F.count_if("search")).alias("searches"),
            F.log1p(F.count_if("click")).alias("clicks"),
            F.log1p(F.count_if("order")).alias("orders"),
            F.max(elapsed_seconds).alias("seconds"),
            F.min(F.struct(*PATH_ORDER))["page_id"].alias("first_page"),
            F.max(F.struct(*PATH_ORDER))["page_id"].alias("last_page"),
        )
    )
    profiles = users.select(
        "user_id", F.floor(F.col("age") / 10).alias("age_decade"), "sex"
    )
    return skew_join(features, profiles, find_hot_users(actions), "left")


def train_and_score(
    actions: DataFrame, users: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on sessions that start before ``cutoff``, save the model and score the rest."""
    examples = materialize(build_early_session_features(actions, users))
    is_train = F.col("start_time") < start_of_day(cutoff)
    model = classifier.train(
        examples.filter(is_train), "paid", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )
    model_path = files.write_version(actions.sparkSession, model_dir, model.save)
    scored = classifier.score(examples.filter(~is_train), model_path)
    return scored.select("session_id", "paid", "probability")
