"""Page navigation analyses: transitions, funnels, engagement and paths."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.analyses.conversion import PATH_ORDER, page_views, transitions
from shoptrail.functions.text import comma_join, concat_ordered
from shoptrail.functions.times import seconds_between
from shoptrail.operators.graph import shortest_paths
from shoptrail.operators.ordered import (
    Scan,
    with_window_features,
    following,
    preceding_min,
    previous,
    scan_groups,
    preceding_sum,
)
from shoptrail.operators.ranking import top_k
from shoptrail.operators.sequences import find_frequent_sequences
from shoptrail.operators.skew import skew_join
from shoptrail.operators.walks import absorption_probabilities
from shoptrail.runtime import materialize
from shoptrail.sources.actions import (
    find_hot_sessions,
    is_action_kind,
    filter_valid_session_actions,
)

HOME_PAGE = 1


def _has_page() -> Column:
    return F.col("page_id").isNotNull()


def transition_matrix(actions: DataFrame) -> DataFrame:
    """Compute the count, distinct sessions, share and average seconds of each page transition."""

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("from_page", "to_page").agg(
            F.count("*").alias("transitions"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum(seconds_between("from_time", "action_time").cast("double")).alias(
                "seconds"
            ),
        )

    # Hot and regular sessions are disjoint, so their distinct counts can be summed too.
    pairs = (
        transitions(actions, aggregate_pairs)
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("transitions").alias("transitions"),
            F.sum("sessions").alias("sessions"),
            (F.sum("seconds") / F.sum("transitions")).alias("avg_seconds"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_page")
    )
    return pairs.select(
        "from_page",
        "to_page",
        "transitions",
        "sessions",
        share.alias("share"),
        "avg_seconds",
    )


def ordered_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each funnel step in order, allowing other pages in between."""
    page, second = F.col("page_id"), F.col("second")
    views = filter_valid_session_actions(actions.filter(page.isin(*flow))).select(
        "session_id", F.unix_seconds("action_time").alias("second"), "page_id"
    )
    steps = range(1, len(flow) + 1)

    def compute_step_times(df: DataFrame, scan: Scan) -> DataFrame:
        # at_<step> is the view's timestamp if the view completes that step, otherwise null.
        df = df.withColumn("at_1", F.when(page == flow[0], second))
        for step in steps[1:]:
            features = {"earlier": preceding_min(f"at_{step - 1}")}
            df = scan(df, ["session_id"], ["second", "page_id"], features)
            completes_step = (page == flow[step - 1]) & F.col("earlier").isNotNull()
            df = df.withColumn(f"at_{step}", F.when(completes_step, second))
        return df.groupBy("session_id").agg(
            *[F.min(f"at_{s}").alias(f"at_{s}") for s in steps]
        )

    def build_step_stats(step: int) -> Column:
        previous_count = F.count(f"at_{step - 1}") if step > 1 else F.lit(0)
        return F.struct(
            F.lit(step).cast("bigint").alias("step"),
            F.lit(flow[step - 1]).cast("bigint").alias("page_id"),
            F.count(f"at_{step}").alias("sessions"),
            F.try_divide(F.count(f"at_{step}"), previous_count).alias("rate"),
            F.avg(F.col(f"at_{step}") - F.col("at_1")).alias("avg_seconds"),
        )

    step_times = scan_groups(views, find_hot_sessions(actions), compute_step_times)
    return step_times.agg(F.array(*map(build_step_stats, steps)).alias("steps")).select(
        F.inline("steps")
    )


def page_engagement(actions: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounces and exact dwell time quantiles for each page.

    Quantiles come from a histogram of whole seconds, which avoids sorting a busy page's views.
    """
    views = with_window_features(
        filter_valid_session_actions(actions).select("session_id", *PATH_ORDER),
        find_hot_sessions(actions),
        PATH_ORDER,
        came=previous("action_time"),
        left=following("action_time"),
    )
    histogram = (
        views.filter(_has_page())
        .groupBy("page_id", seconds_between("action_time", "left").alias("dwell"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("came").isNull()).alias("firsts"),
        )
    )
    is_exit = F.col("dwell").isNull()
    dwell_count = F.sum(F.when(~is_exit, F.col("count")))
    page_window = Window.partitionBy("page_id")
    cumulative = histogram.withColumns(
        {
            "through": dwell_count.over(page_window.orderBy("dwell")),
            "dwells": dwell_count.over(page_window),
        }
    )

    def dwell_quantile(decile: int) -> Column:
        return F.min(
            F.when(F.col("through") * 10 >= F.col("dwells") * decile, F.col("dwell"))
        )

    return cumulative.groupBy("page_id").agg(
        F.sum("count").alias("views"),
        F.sum("firsts").alias("entries"),
        F.sum(F.when(is_exit, F.col("count")).otherwise(0)).alias("exits"),
        F.sum(F.when(is_exit, F.col("firsts")).otherwise(0)).alias("bounces"),
        dwell_quantile(5).alias("median_dwell"),
        dwell_quantile(9).alias("p90_dwell"),
    )


def paths_to_order(actions: DataFrame, length: int = 4) -> DataFrame:
    """Count ordering and paid sessions by the last ``length`` pages before their first order."""
    action_time = F.col("action_time")
    first_order = F.min(F.when(is_action_kind("order"), action_time))
    is_paid = F.max(F.when(is_action_kind("pay"), action_time)) >= first_order
    order_sessions = materialize(
        filter_valid_session_actions(
            actions.filter(is_action_kind("order") | is_action_kind("pay"))
        )
        .groupBy("session_id")
        .agg(first_order.alias("first_order"), is_paid.alias("paid"))
        .filter(F.col("first_order").isNotNull())
    )
    views = filter_valid_session_actions(actions.filter(_has_page())).select(
        "session_id", *PATH_ORDER
    )
    prior_views = skew_join(views, order_sessions, find_hot_sessions(actions)).filter(
        action_time < F.col("first_order")
    )
    paths = (
        top_k(
            prior_views,
            length,
            [F.desc(name) for name in PATH_ORDER],
            by=["session_id"],
        )
        .groupBy("session_id")
        .agg(concat_ordered(F.col("page_id"), *PATH_ORDER).alias("path"))
    )
    return (
        order_sessions.join(paths, "session_id", "left")
        .groupBy(F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.count("*").alias("sessions"), F.count_if("paid").alias("paid_sessions"))
    )


def frequent_flows(
    actions: DataFrame, min_support: Fraction = Fraction(5, 100), max_length: int = 5
) -> DataFrame:
    """Find sequences of two or more pages viewed in order by at least ``min_support`` of sessions."""
    views = filter_valid_session_actions(actions.filter(_has_page()))
    sequences = find_frequent_sequences(
        views, find_hot_sessions(actions), *PATH_ORDER, min_support, max_length
    )
    return sequences.filter(F.size("items") >= 2).select(
        comma_join("items").alias("page_flow"),
        F.size("items").cast("bigint").alias("flow_length"),
        F.col("count").alias("sessions"),
    )


def click_depths(
    actions: DataFrame,
    home_page: int = HOME_PAGE,
    min_share: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Compute each page's shortest-path distance from ``home_page``.

    Only edges with at least ``min_share`` of a page's transitions to other pages are followed.
    """
    pairs = materialize(page_views(actions).groupBy("from_page", "page_id").count())
    outgoing_count = F.sum("count").over(Window.partitionBy("from_page"))
    edges = (
        pairs.filter(F.col("from_page") != F.col("page_id"))
        .withColumn("leaving", outgoing_count)
        .filter(
            F.col("count") * min_share.denominator
            >= F.col("leaving") * min_share.numerator
        )
        .selectExpr("from_page AS source", "page_id AS target")
    )
    depths = shortest_paths(edges, home_page).toDF("page_id", "depth", "via_page")
    return (
        pairs.filter(_has_page())
        .select("page_id")
        .distinct()
        .join(depths, "page_id", "left")
    )


def payment_probabilities(actions: DataFrame) -> DataFrame:
    """Compute the probability that a visitor on each page eventually pays.

    The page views before each session's first payment define the transitions of a Markov chain.
    The last view leads to an absorbing state: paid if the session has a payment, otherwise exited.
    """
    events = filter_valid_session_actions(
        actions.filter(_has_page() | is_action_kind("pay"))
    ).select(
        "session_id",
        "action_time",
        (~is_action_kind("pay")).alias("is_view"),
        "page_id",
    )
    is_view = F.col("is_view")
    # Payments sort before views in the same second, so only strictly earlier views are counted.
    windowed = with_window_features(
        events,
        find_hot_sessions(actions),
        ["action_time", "is_view", "page_id"],
        payments=preceding_sum((~is_view).cast("int")),
        target=following(F.when(is_view, F.col("page_id"))),
        pays_next=following(~is_view),
    )
    edges = materialize(
        windowed.filter(is_view & (F.col("payments") == 0))
        .selectExpr(
            "page_id AS source", "target", "coalesce(pays_next, false) AS success"
        )
        .groupBy("source", "target", "success")
        .agg(F.count("*").alias("weight"))
    )
    counts = edges.groupBy(F.col("source").alias("page_id")).agg(
        F.sum("weight").alias("moves")
    )
    return counts.join(
        absorption_probabilities(edges).toDF("page_id", "probability"), "page_id"
    )
