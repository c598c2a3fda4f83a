"""Predict a visitor's next page with a Markov model that backs off to shorter contexts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.conversion import PATH_ORDER
from shoptrail.functions.times import start_of_day
from shoptrail.operators.ordered import (
    with_window_features,
    following,
    preceding_min,
    previous,
    rows_before,
)
from shoptrail.operators.skew import broadcast_if_small
from shoptrail.runtime import materialize
from shoptrail.sources.actions import find_hot_sessions, filter_valid_session_actions

MODEL_SCHEMA = "context int, from_page bigint, page_id bigint, guess bigint"
# Below this support, a two-page context is less predictive than the current page alone.
MIN_PAIR_SUPPORT = 100


def build_path_steps(actions: DataFrame) -> DataFrame:
    """Return each non-final page view with its position, adjacent pages and session start time."""
    page_views = filter_valid_session_actions(
        actions.filter(F.col("page_id").isNotNull())
    )
    steps = with_window_features(
        page_views.select("session_id", *PATH_ORDER),
        find_hot_sessions(actions),
        PATH_ORDER,
        earlier=rows_before(),
        first_time=preceding_min("action_time"),
        from_page=previous("page_id"),
        next_page=following("page_id"),
    )
    return steps.filter(F.col("next_page").isNotNull()).selectExpr(
        "session_id",
        "earlier + 1 AS position",
        "from_page",
        "page_id",
        "next_page",
        "coalesce(first_time, action_time) AS start_time",
    )


def train(steps: DataFrame) -> DataFrame:
    """Return the most frequent next page for each ``context`` of the last 2, 1 and 0 pages."""
    context_length = (2 - F.grouping("page_id") - F.grouping("from_page")).alias(
        "context"
    )
    grouping_sets = [
        ["from_page", "page_id", "next_page"],
        ["page_id", "next_page"],
        ["next_page"],
    ]
    transition_counts = (
        steps.groupBy(*grouping_sets[0])
        .count()
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(context_length, F.sum("count").alias("seen"))
    )
    return (
        transition_counts.groupBy("context", "from_page", "page_id")
        .agg(
            F.min_by("next_page", F.struct(-F.col("seen"), "next_page")).alias("guess"),
            F.sum("seen").alias("support"),
        )
        .filter((F.col("context") < 2) | (F.col("support") >= MIN_PAIR_SUPPORT))
        .drop("support")
    )


def predict(steps: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_page`` using the longest matching context in the saved model."""
    model = steps.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    row_count, fallback_page = model.agg(
        F.count("*"), F.max(F.expr("if(context = 0, guess, NULL)"))
    ).first()
    pair_lookup = model.filter("context = 2").selectExpr(
        "from_page AS first", "page_id AS second", "guess AS pair_guess"
    )
    page_lookup = model.filter("context = 1").selectExpr(
        "page_id", "guess AS page_guess"
    )
    join_condition = F.expr("from_page <=> first AND page_id = second")
    joined = steps.join(
        broadcast_if_small(pair_lookup, row_count), join_condition, "left"
    ).join(broadcast_if_small(page_lookup, row_count), "page_id", "left")
    prediction = F.coalesce("pair_guess", "page_guess", F.lit(fallback_page))
    return joined.select(*steps.columns, prediction.alias("predicted_page"))


def train_and_score(actions: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on sessions that start before ``cutoff``, save the model and score the rest."""
    steps = materialize(build_path_steps(actions))
    is_train = F.col("start_time") < start_of_day(cutoff)
    model = train(steps.filter(is_train))
    model_path = files.write_version(
        actions.sparkSession, model_dir, model.write.parquet
    )
    return predict(steps.filter(~is_train), model_path).drop("from_page", "start_time")
