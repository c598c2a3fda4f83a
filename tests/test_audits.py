"""Test reconciliation, audiences, audit samples and purchase histories against Python results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.analyses import spending
from shoptrail.jobs import audiences, reconciliation
from shoptrail.operators.digests import diff_tables, get_mismatched_bucket_rows
from shoptrail.operators.sampling import priority_sample
from shoptrail.period import Period
from shoptrail.plans import estimates
from shoptrail.plans.common_sql import LOG_CTES
from shoptrail.sources.schemas import ACTIVITY_LOG
from shoptrail.sources.tables import read_table
from tests.support import (
    make_action,
    create_actions_df,
    at,
    create_df,
    get_executed_plan,
    query,
    collect_sorted_rows,
)

DAY = 86_400


def test_reconciliation_classifies_each_change_type(spark, as_if_large, tmp_path):
    time = "2016-10-18 09:00:00"
    unpadded_time = "2016-10-18 9:00:00"
    common_rows = [(0, None, "no time", None, math.nan), (6, 1, time, 0, 0.0)]
    old = [(1, 1, time, 0, 0.0), (2, 1, time, 1, 1.001), (3, 1, time, 0, 0.0)]
    old += [(5, 7, None, None, 1)]
    new = [(1, 1, unpadded_time, 0, -0.0), (2, 1, time, 1, 1.002), (4, 1, time, 0, 0.0)]
    new += [(5, None, None, 7, 1), common_rows[1]]
    for name, rows in (("old", old), ("new", new)):
        create_df(spark, ACTIVITY_LOG, common_rows + rows).write.parquet(
            str(tmp_path / name)
        )

    def reconcile(*names: str) -> list[tuple]:
        diff_df = reconciliation.run(
            spark, *(str(tmp_path / name) for name in (*names, "out"))
        )
        return collect_sorted_rows(diff_df, "log_id", "old_rows", "new_rows", "change")

    assert reconcile("old", "new") == [
        (2, 0, 1, "changed"),
        (2, 1, 0, "changed"),
        (3, 1, 0, "removed"),
        (4, 0, 1, "added"),
        (5, 0, 1, "changed"),
        (5, 1, 0, "changed"),
        (6, 1, 2, "repeats"),
    ]
    assert reconcile("new", "new") == []


@pytest.mark.parametrize("gap", [1, 10**13])
def test_diff_compares_rows_only_in_mismatched_buckets(spark, gap):
    old = spark.range(-100_000, 100_000).selectExpr(f"id * {gap} AS key", "id AS value")
    new = old.withColumn(
        "value", F.expr("if(value IN (-90000, 5, 6), 11 - value, value)")
    )
    assert get_mismatched_bucket_rows(old, new, "key").count() < 2 * 2 * 2048
    assert get_mismatched_bucket_rows(old, old.repartition(3), "key").isEmpty()
    assert (
        collect_sorted_rows(diff_tables(old, new, "key"), "change")
        == [("changed",)] * 6
    )


def test_diff_handles_null_and_hot_keys(spark, as_if_large):
    rng = random.Random(0)
    keys = [None, -(2**63), 2**63 - 1, *[7] * 20, *range(200)]
    old, new = (
        [(rng.choice(keys), rng.randrange(4)) for _ in range(500)] for _ in range(2)
    )
    tables = [
        spark.createDataFrame(rows, "key bigint, value int") for rows in (old, new)
    ]
    diff_rows = diff_tables(*tables, "key", rows_per_bucket=2).collect()
    counts = {row: (old.count(row), new.count(row)) for row in old + new}
    assert {row[:2]: row[2:4] for row in diff_rows} == {
        r: n for r, n in counts.items() if n[0] != n[1]
    }
    assert {row.key for row in diff_rows if row.change == "added"} == {*dict(new)} - {
        *dict(old)
    }


def make_behaviour_action(user: int, day: int, category: int, stage: str) -> dict:
    column = "click_category_id" if stage == "click" else f"{stage}_category_ids"
    value = category if stage == "click" else f"x,{category},{category}"
    return make_action(
        None, day * DAY, user_id=user, action_date=None, **{column: value}
    )


def days(start_day: int, end_day: int) -> Period:
    return Period(at(start_day * DAY).date(), at(end_day * DAY).date())


def test_audience_rules_match_python_sets(spark, tmp_path):
    rng = random.Random(0)
    stages = ("click", "order", "pay")
    users = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        2**32,
        2**62 + 63,
        2**63 - 1,
        *range(100, 130),
    ]
    events = [
        tuple(map(rng.choice, (users, range(4), range(3), stages))) for _ in range(700)
    ]
    audiences.store_days(
        create_actions_df(spark, [make_behaviour_action(*event) for event in events]),
        str(tmp_path),
    )
    user_sets_df = audiences.read_user_sets(spark, str(tmp_path))
    spans = [(0, 3), (1, 2), (1, 1), (3, 0)]
    for required, excluded in [
        (stages[:2], stages[2:]),
        (stages[2:], stages[:2]),
        (stages, ()),
    ]:
        expected = []
        for (start_day, end_day), category in (
            (span, c) for span in spans for c in range(3)
        ):
            user_stages = {
                (u, s)
                for u, d, c, s in events
                if start_day <= d <= end_day and c == category
            }
            members = [
                u for u in users if all((u, stage) in user_stages for stage in required)
            ]
            members = [
                u
                for u in members
                if not any((u, stage) in user_stages for stage in excluded)
            ]
            period = days(start_day, end_day)
            expected += [
                (period.start, period.end, category, u, len(members)) for u in members
            ]
        audiences_df = audiences.audience_sets(
            user_sets_df, [days(*s) for s in spans * 2], required, excluded
        )
        assert (
            collect_sorted_rows(audiences.audience_members(audiences_df))
            == sorted(expected)
            != []
        )
    assert "PartitionFilters: [((" in get_executed_plan(audiences_df)
    with pytest.raises(ValueError, match="require"):
        audiences.audience_sets(user_sets_df, [days(0, 0)], [], ["pay"])


def test_store_days_overwrites_only_target_partitions(spark, tmp_path):
    def store_and_read(period: Period | None, *clicks: tuple) -> list[tuple]:
        actions_df = create_actions_df(
            spark,
            [make_behaviour_action(user, day, 5, "click") for user, day in clicks],
        )
        audiences.store_days(actions_df, str(tmp_path), period)
        return collect_sorted_rows(
            audiences.read_user_sets(spark, str(tmp_path)).select(F.day("day"), "click")
        )

    assert store_and_read(None) == []
    assert store_and_read(None, (0, 0), (0, 1), (0, 2)) == [(18, 1), (19, 1), (20, 1)]
    assert store_and_read(None, (1, 1)) == [(18, 1), (19, 2), (20, 1)]
    assert store_and_read(days(1, 2), (2, 0), (2, 1)) == [(18, 1), (19, 4)]


def test_dense_bitmap_uses_about_one_bit_per_possible_user(spark, tmp_path):
    users_df = (
        spark.range(1_000_000).filter("hash(id) % 2 = 0").selectExpr("id AS user_id")
    )
    click = make_behaviour_action(0, 0, 5, "click")
    dtypes = create_actions_df(spark, []).drop("user_id").dtypes
    literal_columns = {
        name: F.lit(click.get(name)).cast(dtype) for name, dtype in dtypes
    }
    audiences.store_days(users_df.withColumns(literal_columns), str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * 1_000_000 / 8
    )
    user_sets_df = audiences.read_user_sets(spark, str(tmp_path))
    sizes_df = audiences.audience_sizes(
        audiences.audience_sets(user_sets_df, [days(0, 0)], ["click"])
    )
    assert collect_sorted_rows(sizes_df, "category_id", "audience_size") == [
        (5, users_df.count())
    ]


def test_priority_sample_weight_estimates_are_unbiased(spark):
    weights = [1, 2, 3, 5, 8, 13, 21, 34, 400, 0]
    num_seeds = 150
    df = spark.range(0, 10, 1, 1).withColumn(
        "weight", F.lit(weights)[F.col("id").cast("int")]
    )
    samples = [
        priority_sample(df, ["id"], F.col("weight"), 5, seed)
        for seed in range(num_seeds)
    ]
    estimated_weights = np.zeros((num_seeds, len(weights)))
    for start in range(0, num_seeds, 30):
        batch = [
            samples[seed].withColumn("seed", F.lit(seed))
            for seed in range(start, start + 30)
        ]
        for row in reduce(lambda acc, sample_df: acc.union(sample_df), batch).collect():
            estimated_weights[row.seed, row.id] = row.estimated_weight
    assert set((estimated_weights > 0).sum(axis=1)) == {5} and set(
        estimated_weights[:, 8]
    ) == {400}
    errors = np.abs(estimated_weights.mean(axis=0) - weights)
    assert (errors <= 4 * estimated_weights.std(axis=0) / math.sqrt(num_seeds)).all()


@pytest.mark.parametrize("seed", [9, 10, 11])
def test_audit_sample_group_estimates_are_within_error_bounds(spark, data_root, seed):
    data_dir = str(data_root / "sf0.1")
    purchases = query(
        data_dir,
        f"""WITH {LOG_CTES} SELECT log_id, user_id, action_time, sum(paid)::DOUBLE FROM entries
        WHERE action_time IS NOT NULL GROUP BY ALL HAVING sum(paid) <> 0""",
    )
    sample = collect_sorted_rows(
        estimates.weighted_purchase_sample(spark, data_dir, seed=seed)
    )
    repartitioned_df = read_table(spark, data_dir, ACTIVITY_LOG).repartition(5)
    assert (
        collect_sorted_rows(spending.audit_sample(repartitioned_df, seed=seed))
        == sample
        and len(sample) == 1000
    )
    threshold = min(abs(row[4]) for row in sample)
    estimate_by_purchase = {row[:4]: row[4] for row in sample}
    assert (
        {p for p in purchases if abs(p[3]) > threshold}
        <= set(estimate_by_purchase)
        <= set(purchases)
    )
    assert all(
        row[4] == math.copysign(max(abs(row[3]), threshold), row[3]) for row in sample
    )

    errors, weights = defaultdict(float), Counter()
    for purchase in purchases:
        _, user, time, amount = purchase
        for group in ("all", user, f"{time:%Y-%m}", f"small: {abs(amount) < 50}"):
            errors[group] += estimate_by_purchase.get(purchase, 0) - amount
            weights[group] += abs(amount)
    unit_weight = weights["all"] / 1000
    assert all(
        abs(errors[g]) <= 5 * math.sqrt(weights[g] * unit_weight) + 5 * unit_weight
        for g in weights
    )


def test_audit_sample_is_exact_when_all_purchases_fit(spark):
    amounts = [
        (1, 1.005),
        (1, 1.005),
        (2, -3.0),
        (3, 2.0),
        (3, -2.0),
        (4, math.nan),
        (5, 0.004),
    ]
    log_df = create_df(
        spark, ACTIVITY_LOG, [(n, None, str(at(0)), 1, amount) for n, amount in amounts]
    )
    sample_df = spending.audit_sample(log_df, size=2)
    assert collect_sorted_rows(sample_df) == [
        (1, None, at(0), 2.02, 2.02),
        (2, None, at(0), -3.0, -3.0),
    ]
    assert "TakeOrderedAndProject" in get_executed_plan(sample_df)


@pytest.mark.parametrize("first_day_factor", [1, 10**6])
def test_merged_daily_samples_match_full_period_sample(spark, first_day_factor):
    rng = random.Random(3)
    factors = [first_day_factor, 1, 1]
    daily_rows = [
        [
            (n, n % 5, str(at(day * DAY)), 1, factor * rng.uniform(-20, 90))
            for n in range(60)
        ]
        for day, factor in enumerate(factors)
    ]
    samples = [
        spending.audit_sample(create_df(spark, ACTIVITY_LOG, rows), 10)
        for rows in daily_rows
    ]
    merged_df = spending.merge_samples(
        reduce(lambda acc, sample_df: acc.union(sample_df), samples), 10
    )
    expected_df = spending.audit_sample(
        create_df(spark, ACTIVITY_LOG, sum(daily_rows, [])), 10
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(expected_df)


def test_monthly_spend_estimates_are_consistent_with_reported_error(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    monthly_spend_sql = f"""WITH {LOG_CTES} SELECT date_trunc('month', action_time)::DATE, sum(paid)::DOUBLE
        FROM entries WHERE action_time IS NOT NULL GROUP BY ALL HAVING sum(paid) <> 0"""
    exact_spend = dict(query(data_dir, monthly_spend_sql))
    z_scores = []
    full_sample_rows = collect_sorted_rows(
        estimates.monthly_spend_estimates(spark, data_dir, size=100_000)
    )
    assert {row[0]: row[2] for row in full_sample_rows} == pytest.approx(exact_spend)
    assert {row[3] for row in full_sample_rows} == {0}
    for seed in range(10):
        rows = collect_sorted_rows(
            estimates.monthly_spend_estimates(spark, data_dir, 200, seed)
        )
        z_scores += [
            (spend - exact_spend[month]) / error
            for month, n, spend, error in rows
            if n > 10
        ]
    assert len(z_scores) == 40 and 0.6 < math.sqrt(np.mean(np.square(z_scores))) < 1.4


def test_history_ends_before_session_start_and_excludes_expired_visits(
    spark, as_if_large
):
    entries = [(-30 * DAY - 1, 0), (-30 * DAY, 0), (-1, 0), (0, 0)]
    entries += [(-900 * DAY, 1), (-1, 1), (0, 1)]
    log_df = create_df(
        spark,
        ACTIVITY_LOG,
        [(1, 1, str(at(s)), action_type, 0.105) for s, action_type in entries],
    )
    sessions = [
        make_action("now"),
        make_action("next", 1),
        make_action("nobody's", user_id=None),
    ]
    assert collect_sorted_rows(
        spending.sessions_with_history(create_actions_df(spark, sessions), log_df)
    ) == [
        ("next", 1, at(1), 2, 3, at(0), 0.33),
        ("nobody's", None, at(0), 0, 0, None, 0.0),
        ("now", 1, at(0), 2, 2, at(-1), 0.22),
    ]
