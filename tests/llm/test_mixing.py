"""Test mixing targets against known values, min-cost flow against brute force, and sampling against the mix plan."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import mixing, queries
from shoptrail.llm.flow import STEPS_PER_PASS, capped_targets, min_cost_max_flow
from shoptrail.llm.subset_sum import solve_copy_counts
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_capped_targets_redistribute_excess_iteratively():
    weights = dict(a=3, b=2, c=1, d=0)
    caps = dict(a=10, b=50, c=900, d=900, e=900)
    assert capped_targets(120, weights, caps) == dict(a=10, b=50, c=60, d=0, e=0)
    assert capped_targets(10**6, weights, caps) == dict(a=10, b=50, c=900, d=0, e=0)


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample(["a", "ab", "bc", "ac"], 3)
    sizes = {tuple(pattern): rng.randint(0, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or not inflow <= Counter(
            quotas
        ):
            return -1, 0
        negated_costs = [
            -n * STEPS_PER_PASS // sizes[p]
            for p in sizes
            for n in range(1, outflow[p] + 1)
        ]
        return outflow.total(), sum(negated_costs)

    flow = min_cost_max_flow(sizes, quotas, max_passes=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def test_shared_documents_are_assigned_to_avoid_upsampling(spark):
    rows = [(n, "word " * 10, ["a,b", "a", "a", "b,a,b"][n % 4]) for n in range(80)]
    stats = mixing.compute_corpus_stats(documents(spark, rows), F.split("source", ","))
    plan = mixing.plan_mix(stats, {"a": 1, "b": 1})
    assert plan.flow == {("a",): {"a": 400}, ("a", "b"): {"b": 400}}
    assert set(collect_sorted_rows(mixing.select_documents(stats, plan), "copies")) == {
        (1,)
    }


def test_skewed_source_sampling_is_even_and_depends_on_seed_not_partitioning(
    spark, as_if_large
):
    rows = [(n, "w " * (n % 17 + 1), "hot" if n % 10 else "rare") for n in range(5000)]

    def collect_selection(docs, seed):
        stats = mixing.compute_corpus_stats(docs, F.array("source"))
        plan = mixing.plan_mix(stats, {"hot": 3, "rare": 1}, total=40_000)
        return collect_sorted_rows(
            mixing.select_documents(stats, plan, seed), "row.doc_id", "size", "copies"
        )

    docs = documents(spark, rows)
    selection = collect_selection(docs, 1)
    assert (
        selection
        == collect_selection(docs.repartition(3), 1)
        != collect_selection(docs, 2)
    )
    for is_hot, target, expected_copies in (
        (True, 30_000, {0, 1}),
        (False, 10_000, {2, 3}),
    ):
        source_rows = [(size, n) for i, size, n in selection if bool(i % 10) == is_hot]
        assert (
            abs(sum(size * n for size, n in source_rows) - target) <= 8
            and {n for _, n in source_rows} == expected_copies
        )


def test_edge_case_rows_are_replicated_as_selected(spark):
    docs = documents(spark, make_edge_case_rows())
    sources = F.array("source")
    stats = mixing.compute_corpus_stats(docs, sources)
    selection = mixing.select_documents(
        stats, mixing.plan_mix(stats, {None: 1}, total=10**9)
    )
    mixed_df = mixing.replicate_documents(docs, sources, selection)
    expected = Counter(
        row for row in make_edge_case_rows() * 3 if (row[1] or "").strip()
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text")) == expected
    assert_columns_preserved(mixed_df, docs)


def test_source_weights_follow_code_point_order_with_nulls_last(spark, tmp_path):
    sizes = {"é": 30, None: 58, "a": 2, "Z": 30, "ü": 0}
    rows = [
        (n, "w " * size or None, "en", name)
        for n, (name, size) in enumerate(sizes.items())
    ]
    report_df = queries.source_mix(
        spark, write_corpus(spark, tmp_path / "some", documents=rows)
    )
    assert [row[1:4] for row in collect_sorted_rows(report_df)] == [
        (30, 30, 57.0),
        (58, 58, 38.0),
        (2, 2, 6.0),
        (30, 30, 19.0),
        (0, 0, 0.0),
    ]
    assert (
        collect_sorted_rows(
            queries.source_mix(spark, write_corpus(spark, tmp_path / "none"))
        )
        == []
    )


def test_report_totals_are_within_tolerance_of_targets(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents", "doc_id", "text", "source"))
    report_rows = collect_sorted_rows(queries.source_mix(spark, sample_dir))
    rows_by_source = defaultdict(list)
    for (i, text, source), row in zip(docs, report_rows, strict=True):
        assert (
            row[:2] == (i, len(re.findall(r"[^\x20\x09-\x0D]+", text)))
            and row[4] <= 3 * row[1]
        )
        rows_by_source[source].append(row[1:5])
    for sizes, source_sizes, targets, selected_sizes in (
        zip(*rows) for rows in rows_by_source.values()
    ):
        assert set(source_sizes) == {sum(sizes)}
        assert sum(selected_sizes) == pytest.approx(targets[0], rel=0.01)


@pytest.mark.parametrize("seed", range(40))
def test_copy_counts_minimize_distance_to_target(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 7, 82, 1950, 3000]) for _ in range(5)]
    min_copies = seed % 2
    target = rng.randint(min_copies * sum(sizes), 3 * sum(sizes))
    candidates = list(product(range(min_copies, 4), repeat=5))
    copies = tuple(solve_copy_counts(sizes, target, min_copies, 3))
    errors = {
        candidate: abs(math.sumprod(sizes, candidate) - target)
        for candidate in candidates
    }
    assert errors[copies] == min(errors.values())


@pytest.mark.parametrize(("scale", "miss"), [(1, 0), (10**6, 10**7)])
def test_copy_count_solver_scales_to_many_large_documents(scale, miss):
    sizes = [random.Random(n).randrange(1000 * scale) for n in range(5000)]
    target = sum(sizes) // 3
    assert (
        abs(math.sumprod(sizes, solve_copy_counts(sizes, target, 0, 1)) - target)
        <= miss
    )


def test_small_source_totals_are_near_optimal(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    selected_sizes = dict(
        collect_sorted_rows(queries.source_mix(spark, data_dir), "doc_id", "taken")
    )
    sizes, totals = defaultdict(list), Counter()
    for doc_id, text, source in read_rows(
        data_dir, "documents", "doc_id", "text", "source"
    ):
        sizes[source].append(len(re.findall(r"[^\x20\x09-\x0D]+", text)))
        totals[source] += selected_sizes[doc_id]
        assert selected_sizes[doc_id] in [
            copies * sizes[source][-1] for copies in range(4)
        ]

    def compute_targets(scale: float) -> dict:
        ranked_sources = enumerate(sorted(sizes.items()))
        return {
            source: min((n % 3 + 1) * scale, 3 * sum(doc_sizes))
            for n, (source, doc_sizes) in ranked_sources
        }

    scale = 0.0
    for step in (2.0**power for power in range(30, -20, -1)):
        scale += step * (
            sum(compute_targets(scale + step).values()) <= sum(map(sum, sizes.values()))
        )
    for source, target in compute_targets(scale).items():
        reachable_totals = {0}
        for size in sizes[source]:
            reachable_totals = {
                total + copies * size
                for total in reachable_totals
                for copies in range(4)
            }
        min_error = min(abs(total - target) for total in reachable_totals)
        assert abs(totals[source] - target) <= max(0.01 * target, min_error) + 1
