"""The models beat their baselines on held-out data and have no temporal data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.models import churn, segments, session_payment, traffic_forecast
from shoptrail.plans import models
from shoptrail.plans.common_sql import ALL_SESSIONS_CTES, LOG_CTES
from shoptrail.plans.defaults import THIS_MONTH, TRAINING_CUTOFF
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    CITIES,
    REGISTRATIONS,
    USERS,
)
from shoptrail.sources.tables import read_tables
from tests.support import (
    make_action,
    create_actions_df,
    create_df,
    query,
    collect_sorted_rows,
)

CUTOFF_SQL = f"DATE '{TRAINING_CUTOFF}'"

PATH_STEPS_SQL = f"""WITH {ALL_SESSIONS_CTES}
SELECT session_id, row_number() OVER path, page_id, lead(page_id) OVER path AS next_page,
       min(action_time) OVER (PARTITION BY session_id) < {CUTOFF_SQL}
FROM used WHERE page_id IS NOT NULL
WINDOW path AS (PARTITION BY session_id ORDER BY action_time, page_id)
QUALIFY next_page IS NOT NULL"""

PRODUCT_CLICKS_SQL = f"""WITH {ALL_SESSIONS_CTES}
SELECT DISTINCT user_id, product_id, action_time < {CUTOFF_SQL}
FROM typed JOIN product_info ON click_product_id = product_id
WHERE user_id IS NOT NULL AND action_time IS NOT NULL"""

HOURLY_TRAFFIC_SQL = f"""WITH {ALL_SESSIONS_CTES}
SELECT area, date_trunc('hour', action_time), count(DISTINCT session_id)
FROM used JOIN city_info USING (city_id) WHERE area IS NOT NULL GROUP BY ALL"""


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(labels_and_scores) -> float:
    labels, scores = map(pd.Series, zip(*labels_and_scores))
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_payment_model_scores_every_holdout_session(spark, any_dir):
    expected_sql = f"""WITH {ALL_SESSIONS_CTES}
        SELECT session_id, count(pay_category_ids) > 0 FROM used GROUP BY 1
        HAVING min(action_time) >= {CUTOFF_SQL} AND coalesce(min(action_time)
            FILTER (pay_category_ids IS NOT NULL) > min(action_time) + INTERVAL 60 SECONDS, true)"""
    rows = collect_sorted_rows(models.session_payment_model(spark, any_dir))
    assert [row[:2] for row in rows] == sorted(query(any_dir, expected_sql))
    assert all(0 <= row[2] <= 1 for row in rows)


def test_payment_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    rows = collect_sorted_rows(
        models.session_payment_model(spark, large_dir), "paid", "probability"
    )
    assert compute_roc_auc(rows) > 0.7
    assert abs(np.mean([paid - probability for paid, probability in rows])) < 0.02


def test_payment_features_ignore_actions_after_observation_window(spark):
    users = create_df(
        spark, USERS, [{"user_id": 0, "age": 30}, {"user_id": 1, "age": 60}]
    )
    early_actions = [
        make_action("s", 0, page_id=1),
        make_action("s", 60, page_id=3, click_category_id=2),
    ]
    later_actions = [
        make_action(
            "s", 61, user_id=0, page_id=4, order_category_ids="2", pay_category_ids="2"
        )
    ]
    truncated, full = (
        session_payment.build_early_session_features(
            create_actions_df(spark, rows), users
        )
        .first()
        .asDict()
        for rows in (early_actions, early_actions + later_actions)
    )
    assert full == {**truncated, "paid": True} != truncated


def test_next_page_model_is_no_worse_than_most_frequent_successor(spark, any_dir):
    steps = query(any_dir, PATH_STEPS_SQL)
    transition_counts = defaultdict(Counter)
    for _, _, page, next_page, in_training in steps:
        if in_training:
            transition_counts[page][next_page] += 1
    baseline = {
        page: counts.most_common(1)[0][0] for page, counts in transition_counts.items()
    }
    rows = collect_sorted_rows(models.next_page_model(spark, any_dir))
    assert [row[:4] for row in rows] == sorted(
        step[:4] for step in steps if not step[4]
    )
    assert {row[4] for row in rows} <= set().union(*transition_counts.values())
    if len(rows) >= 1000:
        accuracy = np.mean([predicted == actual for *_, actual, predicted in rows])
        accuracy_gain = accuracy - np.mean(
            [baseline.get(page) == actual for *_, page, actual, _ in rows]
        )
        assert accuracy_gain >= -0.005


def get_clicks_by_user(data_dir: str) -> tuple[dict, dict]:
    train_clicks = defaultdict(set)
    holdout_clicks = defaultdict(set)
    for user, product, in_training in query(data_dir, PRODUCT_CLICKS_SQL):
        (train_clicks if in_training else holdout_clicks)[user].add(product)
    return train_clicks, holdout_clicks


def get_recommendations(spark, data_dir: str) -> dict:
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted_rows(
        models.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(entry)
    return recommendations


def test_recommends_up_to_ten_unseen_products_per_user(spark, any_dir):
    train_clicks, _ = get_clicks_by_user(any_dir)
    catalog = set().union(*train_clicks.values())
    recommendations = get_recommendations(spark, any_dir)
    assert set(recommendations) <= set(train_clicks)
    for user, clicked in train_clicks.items():
        ranks, products, scores = (
            [entry[n] for entry in recommendations[user]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalog - clicked)) + 1))
        assert len(set(products) & (catalog - clicked)) == len(ranks)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_clicks, holdout_clicks = get_clicks_by_user(large_dir)
    user_counts = Counter(
        product for products in train_clicks.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    recommendations = get_recommendations(spark, large_dir)
    hits = sum(
        any(entry[1] in holdout_clicks[user] for entry in recommendations[user])
        for user in train_clicks
    )
    baseline_hits = sum(
        not holdout_clicks[user].isdisjoint(
            [p for p in popular[: len(clicked) + 10] if p not in clicked][:10]
        )
        for user, clicked in train_clicks.items()
    )
    assert hits >= 1.25 * baseline_hits


def test_churn_model_scores_every_active_user(spark, any_dir):
    expected_sql = f"""WITH {LOG_CTES}
        SELECT user_id, count(*) FILTER (strftime(action_time, '%Y-%m') = '2016-10') AS actions,
               count(*) FILTER (strftime(action_time, '%Y-%m') = '2016-11') = 0
        FROM log GROUP BY 1 HAVING actions > 0"""
    rows = collect_sorted_rows(models.october_churn_model(spark, any_dir))
    assert [row[:3] for row in rows] == sorted(query(any_dir, expected_sql))
    assert all(0 <= row[3] <= 1 for row in rows)
    if len(rows) >= 500:
        assert compute_roc_auc([row[2:] for row in rows]) > 0.7


def test_churn_model_has_no_leakage_from_next_month(spark, data_root, tmp_path):
    log, registrations = read_tables(
        spark, str(data_root / "sf0.01"), ACTIVITY_LOG, REGISTRATIONS
    )
    history = log.where("action_time < '2016-11'"), registrations.where(
        "regist_time < '2016-11'"
    )
    full, truncated = (
        churn.train_and_score(*tables, THIS_MONTH, str(tmp_path / name)).drop(
            "actions", "churned"
        )
        for name, tables in (("full", (log, registrations)), ("cut", history))
    )
    assert dict(collect_sorted_rows(full)) == pytest.approx(
        dict(collect_sorted_rows(truncated)), abs=1e-9
    )


def test_segments_have_low_within_cluster_variance(spark, any_dir):
    expected_sql = f"""WITH {ALL_SESSIONS_CTES}
        SELECT user_id, count(DISTINCT session_id), count(nullif(search_keyword, '')),
               count(click_category_id), count(order_category_ids), count(pay_category_ids)
        FROM used WHERE user_id IS NOT NULL GROUP BY 1"""
    rows = collect_sorted_rows(models.user_segments(spark, any_dir))
    assert [row[:6] for row in rows] == sorted(query(any_dir, expected_sql))
    assert len({row[1:] for row in rows}) == len({row[1:6] for row in rows})
    if len(rows) >= 500:
        features = pd.DataFrame(np.log1p([row[1:6] for row in rows]))
        features = (features - features.mean()) / features.std(ddof=0)
        labels = np.array([row[6] for row in rows])
        assert set(labels) == set(range(5))
        residuals = features - features.groupby(labels).transform("mean")
        assert (residuals**2).to_numpy().mean() < 0.3


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_segments_with_few_distinct_feature_vectors(spark, tmp_path, kinds):
    search_counts = [1] * 200 + list(range(1, kinds + 1))
    rows = [
        make_action("s", user_id=user, search_keyword="tea")
        for user, count in enumerate(search_counts)
        for _ in range(count)
    ]
    assignments = segments.train_and_assign(
        create_actions_df(spark, rows), str(tmp_path)
    )
    pairs = collect_sorted_rows(
        assignments.select("search_count", "segment").distinct()
    )
    assert len(pairs) == kinds and {segment for _, segment in pairs} == set(
        range(min(kinds, 5))
    )


def test_forecast_beats_seasonal_naive_baseline(spark, any_dir):
    traffic = Counter(
        {
            (area, hour): count
            for area, hour, count in query(any_dir, HOURLY_TRAFFIC_SQL)
        }
    )
    areas = {area for area, hour in traffic if hour.date() < TRAINING_CUTOFF}
    rows = collect_sorted_rows(models.area_traffic_forecast(spark, any_dir))
    assert Counter(area for area, _ in {row[:2] for row in rows}) == dict.fromkeys(
        areas, 168
    )
    assert all(actual == traffic[area, hour] for area, hour, actual, _ in rows)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    if sum(row[2] for row in rows) >= 1000:
        week = timedelta(7)
        baseline_error = sum(
            abs(actual - traffic[area, hour - week]) for area, hour, actual, _ in rows
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in rows)
            < 0.85 * baseline_error
        )


def test_forecast_has_no_temporal_leakage(spark, data_root):
    actions, cities = read_tables(spark, str(data_root / "sf0.001"), ACTIONS, CITIES)
    history = actions.where(F.col("action_time") < str(TRAINING_CUTOFF))
    full, truncated = (
        [
            row[3]
            for row in collect_sorted_rows(
                traffic_forecast.forecast(df, cities, TRAINING_CUTOFF)
            )
        ]
        for df in (actions, history)
    )
    assert full == truncated


def test_forecast_ignores_traffic_spike_and_sparse_early_history(spark):
    sessions_per_day = dict.fromkeys(range(-50, -17), 1) | dict.fromkeys(
        range(-17, 4), 100
    )
    sessions_per_day[0] = 400
    rows = [
        make_action(f"{day}-{i}", day * 86_400, city_id=1)
        for day, count in sessions_per_day.items()
        for i in range(count)
        if count > 1 or day % 7 < 3
    ]
    cities = create_df(spark, CITIES, [(1, "Aa", "North")])
    forecast_df = traffic_forecast.forecast(
        create_actions_df(spark, rows), cities, TRAINING_CUTOFF
    )
    noon_forecasts = collect_sorted_rows(
        forecast_df.where("hour(hour_start) = 12"), "forecast"
    )
    assert [row[0] for row in noon_forecasts] == pytest.approx([100] * 7)


def test_forecast_uses_old_history_for_area_without_recent_data(spark):
    old_days = range(-400, -372)
    rows = [
        make_action(f"{day}-{n}", day * 86_400, city_id=1)
        for day in old_days
        for n in "abc"
    ]
    rows += [make_action(str(day), day * 86_400, city_id=2) for day in range(-10, 4)]
    cities = create_df(spark, CITIES, [(1, "Aa", "Old"), (2, "Bb", "New")])
    forecast_df = traffic_forecast.forecast(
        create_actions_df(spark, rows), cities, TRAINING_CUTOFF
    )
    noon_forecasts = collect_sorted_rows(
        forecast_df.where("hour(hour_start) = 12"), "area", "forecast"
    )
    assert [row[1] for row in noon_forecasts] == pytest.approx([1] * 7 + [3] * 7)


@pytest.mark.parametrize(
    "name",
    [
        "session_payment_model",
        "next_page_model",
        "october_churn_model",
        "user_segments",
    ],
)
def test_model_can_rerun_in_same_output_dir(spark, data_root, tmp_path, name):
    (tmp_path / "other.txt").write_text("not the model's")
    run_model = getattr(models, name)
    first, second = (
        run_model(spark, str(data_root / "sf0.001"), str(tmp_path)) for _ in range(2)
    )
    predictions = [
        [row[-1] for row in collect_sorted_rows(result)] for result in (first, second)
    ]
    assert predictions[0] == pytest.approx(predictions[1])
    assert (tmp_path / "other.txt").read_text() == "not the model's"
    assert len(list(tmp_path.glob("*/_versions/2"))) == 1
