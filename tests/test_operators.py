"""Test skew handling, ordered scans, ranking and sampling against reference implementations."""

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import ordered, skew
from shoptrail.operators.ranking import rank_all, top_k, with_quantile_grades
from shoptrail.operators.sampling import (
    count_per_hour,
    allocate_hourly_quotas,
    sample_by_hour,
    sample_keys,
)
from shoptrail.operators.skew import HotKeys
from shoptrail.runtime import settings
from tests.support import at, get_executed_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 90% of rows have key 7, the rest other, unmatched or null keys."""
    return spark.range(0, 3000, numPartitions=32).selectExpr(
        "id", "CASE WHEN id % 10 > 0 THEN 7 WHEN id % 70 > 0 THEN id div 10 END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(200).selectExpr("int(id) AS key", "concat('name', id) AS name")


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_detects_only_skewed_key(facts):
    hot_keys = HotKeys(facts, "key")
    assert collect_sorted_rows(
        facts.filter(hot_keys.matches()).select("key").distinct()
    ) == [(7,)]
    assert not HotKeys(facts, "id")
    assert not HotKeys(facts.filter("id * id < 0"), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_join(facts, dimension, how):
    expected = collect_sorted_rows(facts.join(dimension, "key", how))
    assert (
        collect_sorted_rows(skew.salted_join(facts, dimension, ["key"], how))
        == expected
    )
    assert (
        collect_sorted_rows(
            skew.skew_join(facts, dimension, HotKeys(facts, "key"), how)
        )
        == expected
    )


def test_salted_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError):
        skew.salted_join(facts, dimension, ["key"], "full")


@pytest.mark.parametrize(("limit", "broadcasts"), [("1m", True), ("100", False)])
def test_dimension_is_broadcast_only_below_threshold(
    spark, facts, dimension, limit, broadcasts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = skew.skew_join(facts, dimension, HotKeys(facts, "key"))
        assert (
            ("Broadcast" in get_executed_plan(joined))
            == broadcasts
            != ("_salt" in get_executed_plan(joined))
        )
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            facts.join(dimension, "key")
        )


def test_skew_join_distributes_hot_key_across_partitions(spark, facts, dimension):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_fraction(facts.join(dimension, "key")) > 0.9
        assert (
            max_partition_fraction(
                skew.skew_join(facts, dimension, HotKeys(facts, "key"))
            )
            < 0.3
        )


def test_unsalting_strips_only_salt_prefix(spark):
    df = spark.range(2000).selectExpr("id", "if(id = 0, '', '7_a_b') AS key")
    totals = collect_sorted_rows(
        skew.merge_salted_counts(skew.count_salted(df, "key"), "key")
    )
    assert [row[:3] for row in totals] == [("", 1, 1), ("7_a_b", 1999, 10)]


def test_duplicate_rows_across_partitions_use_all_salts(spark):
    duplicates = spark.range(0, 5000, numPartitions=100).selectExpr("'shoes' AS key")
    (totals,) = skew.merge_salted_counts(
        skew.count_salted(duplicates, "key"), "key"
    ).collect()
    assert totals[:3] == ("shoes", 5000, 10) and totals.largest_salt_rows <= 1000


def test_window_features_with_hot_keys_match_standard_window(spark):
    df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 301) AS key",
        "if(id % 3 = 0, 50, id % 97) AS time",
        "if(id % 3 = 0, 1, nullif(id % 5, 0)) AS value",
    )
    features = {
        "previous": ordered.previous("value"),
        "following": ordered.following("value"),
        "least": ordered.preceding_min(F.expr("value - time")),
        "greatest": ordered.preceding_max(F.expr("value * time")),
        "total": ordered.preceding_sum("value"),
        "place": ordered.rows_before(),
    }
    hot_keys = HotKeys(df, "key")
    assert hot_keys
    expected = collect_sorted_rows(
        ordered.scan_unsliced(df, ["key"], ["time", "value"], features)
    )
    assert (
        collect_sorted_rows(
            ordered.with_window_features(df, hot_keys, ["time", "value"], **features)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            ordered.scan_in_slices(df, ["key"], ["time", "value"], features)
        )
        == expected
    )


def test_top_k_applies_limit_before_shuffle(facts):
    top_df = top_k(facts, 2, [F.desc("id")], by=["key"])
    assert "Partial" in get_executed_plan(top_df)
    assert collect_sorted_rows(top_df.filter("key = 7"), "rank", "id") == [
        (1, 2999),
        (2, 2998),
    ]


def test_rank_all_numbers_every_row(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS a", "id % 7 AS b")
    expected = sorted(range(500), key=lambda n: (-(n % 3), -(n % 7), n))
    assert collect_sorted_rows(rank_all(df, ["a", "b"], "id"), "rank", "id") == list(
        enumerate(expected, 1)
    )


def test_tied_values_get_same_quantile_grade(spark):
    df = spark.range(10).selectExpr("greatest(id, 5) AS value")
    graded = collect_sorted_rows(
        with_quantile_grades(df, {"grade": "value"}, 5).distinct()
    )
    assert graded == [(5, 1), (6, 4), (7, 4), (8, 5), (9, 5)]


@pytest.mark.parametrize(
    ("budget", "per_hour", "quotas"),
    [
        (10, {0: 7, 1: 3, 24: 2}, [3, 1, 2]),
        (100, {0: 29, 1: 71}, [29, 71]),
        (1, {0: 5, 24: 5}, [0, 0]),
    ],
)
def test_stratified_sample_matches_hourly_quotas(spark, budget, per_hour, quotas):
    hours = [hour for hour, size in per_hour.items() for _ in range(size)]
    rows = [(str(i), at(hour * 3600)) for i, hour in enumerate(hours)]
    df = spark.createDataFrame(rows, "key string, time timestamp")
    quotas_df = allocate_hourly_quotas(count_per_hour(df, "time"), budget)
    assert [row[-1] for row in collect_sorted_rows(quotas_df)] == quotas

    sample = sample_by_hour(df, "key", "time", budget, seed=9)
    assert [row[-1] for row in collect_sorted_rows(count_per_hour(sample, "time"))] == [
        q for q in quotas if q
    ]
    assert collect_sorted_rows(
        sample_by_hour(df.repartition(3), "key", "time", budget, 9)
    ) == collect_sorted_rows(sample)


def test_key_sampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000)
    sample = collect_sorted_rows(sample_keys(df, "id", 0.1, seed=1))
    assert sample == collect_sorted_rows(
        sample_keys(df.repartition(5), "id", 0.1, seed=1)
    )
    assert sample != collect_sorted_rows(sample_keys(df, "id", 0.1, seed=2))
    assert [sample_keys(df, "id", fraction, 1).count() for fraction in (0, 1)] == [
        0,
        1000,
    ]
