"""Test graph algorithms and pattern mining against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from unittest import mock

import numpy as np
import pytest

from shoptrail.operators import walks
from shoptrail.operators.communities import MIN_GAIN, find_communities
from shoptrail.operators.graph import connected_components, shortest_paths
from shoptrail.operators.itemsets import top_cooccurring_items
from shoptrail.operators.skew import HotKeys
from shoptrail.operators.walks import absorption_probabilities, pagerank
from shoptrail.plans import behaviour, pages
from shoptrail.plans.common_sql import ALL_SESSIONS_CTES
from tests.support import query, collect_sorted_rows, written_plans

TRANSITION_SCHEMA = "source long, target long, success boolean, weight long"

PRODUCT_TRANSITIONS_SQL = f"""WITH {ALL_SESSIONS_CTES}
SELECT source, target, count(*) FROM (
    SELECT click_product_id AS target, lag(click_product_id)
           OVER (PARTITION BY session_id ORDER BY action_time, click_product_id) AS source
    FROM used WHERE click_product_id IS NOT NULL)
WHERE source <> target GROUP BY ALL"""

PAGE_TRANSITIONS_SQL = f"""WITH {ALL_SESSIONS_CTES},
marked AS (
    SELECT *, min(action_time) FILTER (pay_category_ids IS NOT NULL)
              OVER (PARTITION BY session_id) AS first_payment
    FROM used)
SELECT source, target, success, count(*) FROM (
    SELECT page_id AS source, first_payment IS NOT NULL AS success,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS target
    FROM marked WHERE page_id IS NOT NULL AND coalesce(action_time < first_payment, true))
GROUP BY ALL"""


def exact_pagerank(edges) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[index[source], index[target]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.full(len(nodes), 0.15)
    )
    return dict(zip(nodes, scores / len(nodes)))


def exact_absorption(transitions) -> dict:
    index = {
        node: i for i, node in enumerate({transition[0] for transition in transitions})
    }
    coefficients = np.zeros((len(index), len(index)))
    success_weights = np.zeros(len(index))
    for source, target, success, weight in transitions:
        coefficients[index[source], index[source]] += weight
        if target is not None:
            coefficients[index[source], index[target]] -= weight
        elif success:
            success_weights[index[source]] += weight
    return dict(zip(index, np.linalg.solve(coefficients, success_weights)))


def test_product_importance_matches_exact_pagerank(spark, any_dir):
    transitions = query(any_dir, PRODUCT_TRANSITIONS_SQL)
    in_degrees = Counter()
    for _, target, weight in transitions:
        in_degrees[target] += weight
    rows = collect_sorted_rows(behaviour.product_importance(spark, any_dir))
    assert {p: score for p, _, score in rows} == pytest.approx(
        exact_pagerank(transitions), rel=1e-3
    )
    assert all(in_degree == in_degrees[product] for product, in_degree, _ in rows)
    assert not rows or sum(score for *_, score in rows) == pytest.approx(1)


def test_pagerank_handles_chain_with_cycle_and_dangling_node(spark):
    edges = [*[(n, n + 1, 1) for n in range(30)], (30, 29, 5), (3, 99, 2)]
    scores_df = pagerank(
        spark.createDataFrame(edges, "source long, target long, weight long")
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        exact_pagerank(edges), rel=1e-3
    )


def test_pagerank_and_connected_components_handle_hot_keys(spark, as_if_large):
    edges = [
        *[(100, n, n % 3 + 1) for n in range(80)],
        *[(n, 100, 1) for n in range(60)],
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    assert HotKeys(edges_df, "source")
    assert dict(collect_sorted_rows(pagerank(edges_df))) == pytest.approx(
        exact_pagerank(edges), rel=1e-3
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (n, 0) for n in [*range(80), 100]
    ]


def test_payment_probability_matches_exact_absorption(spark, any_dir):
    transitions = query(any_dir, PAGE_TRANSITIONS_SQL)
    rows = collect_sorted_rows(pages.page_payment_probability(spark, any_dir))
    assert {page: p for page, _, p in rows} == pytest.approx(
        exact_absorption(transitions), rel=1e-4
    )
    assert all(
        count == sum(t[3] for t in transitions if t[0] == page)
        for page, count, _ in rows
    )


@pytest.mark.parametrize("block_states", [1, 1000])
@pytest.mark.parametrize("loop_weight", [1, 10**6])
def test_absorption_with_single_state_and_block_elimination(
    spark, as_if_large, loop_weight, block_states
):
    transitions = [
        (1, 2, False, loop_weight),
        (2, 1, False, loop_weight),
        (1, None, False, 30),
    ]
    transitions += [
        (2, None, True, 10),
        (3, 3, False, 1),
        (3, None, False, 1),
        (4, 1, False, 1),
    ]
    probabilities = dict(
        collect_sorted_rows(
            absorption_probabilities(
                spark.createDataFrame(transitions, TRANSITION_SCHEMA), block_states
            )
        )
    )
    assert probabilities == pytest.approx(exact_absorption(transitions), rel=1e-8)
    assert probabilities[3] == 0


def test_absorption_solves_long_chain_with_high_weight_cycles_in_few_iterations(spark):
    rng = random.Random(2)
    transitions = [
        (n, (n + step) % 2000, False, 50) for n in range(2000) for step in (-1, 1)
    ]
    transitions += [(n, rng.randrange(2000), False, 1) for n in range(0, 2000, 10)]
    transitions += [
        (7, 7, False, 10**6),
        (20, 1500, False, 10**6),
        (1500, 20, False, 10**6),
    ]
    transitions += [(0, None, False, 1), (1000, None, True, 1)]
    with mock.patch.object(
        walks, "_exits_of_cheapest", wraps=walks._exits_of_cheapest
    ) as step:
        probabilities = dict(
            collect_sorted_rows(
                absorption_probabilities(
                    spark.createDataFrame(transitions, TRANSITION_SCHEMA)
                )
            )
        )
    assert (
        probabilities == pytest.approx(exact_absorption(transitions), rel=1e-6)
        and step.call_count <= 3
    )


@pytest.mark.parametrize(("link_weight", "traps"), [(10**6, 0), (2, 40)])
def test_absorption_limits_fill_in_on_large_random_chain(spark, link_weight, traps):
    rng, num_states = np.random.default_rng(0), 10_000
    targets = rng.integers(num_states, size=(num_states, 5))
    success_mask = rng.random(num_states) < 0.1
    transitions = [
        (n, target, False, link_weight)
        for n in range(num_states)
        for target in targets[n].tolist()
    ]
    transitions += [
        (n, None, success, 1) for n, success in enumerate(success_mask.tolist())
    ]
    # Each trap state always transitions back to its source, which greatly increases the time to
    # absorption without changing the absorption probabilities.
    transitions += [
        (*edge, False, 10**9) for n in range(traps) for edge in ((n, ~n), (~n, n))
    ]
    with mock.patch.object(walks, "_degrees", wraps=walks._degrees) as degrees_spy:
        probabilities = dict(
            collect_sorted_rows(
                absorption_probabilities(
                    spark.createDataFrame(transitions, TRANSITION_SCHEMA)
                )
            )
        )
    assert max(call.args[0].count() for call in degrees_spy.call_args_list) < 1.2 * len(
        transitions
    )

    # The chain has mixed after 200 steps, so the remaining terms form a geometric series.
    continue_prob = 5 * link_weight / (5 * link_weight + 1)
    expected = 0
    step_success_probs = success_mask.astype(float)
    for _ in range(200):
        expected = expected + (1 - continue_prob) * step_success_probs
        step_success_probs = continue_prob * step_success_probs[targets].mean(axis=1)
    assert [probabilities[n] for n in range(num_states)] == pytest.approx(
        expected + step_success_probs, rel=1e-5
    )


def test_linked_accounts_are_connected_components(spark, any_dir):
    components = {}
    session_users_sql = """SELECT list(DISTINCT user_id) FROM user_visit_action
                  WHERE user_id IS NOT NULL AND session_id <> '' GROUP BY session_id"""
    for (users,) in query(any_dir, session_users_sql):
        merged = set(users).union(*[components.get(user, ()) for user in users])
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )
    assert collect_sorted_rows(behaviour.linked_accounts(spark, any_dir)) == expected


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(-50, 250), 300)
    edges_df = spark.createDataFrame(zip(nodes, nodes[1:]), "source long, target long")
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, -50) for node in sorted(nodes)
    ]


def test_shortest_paths_are_directed_and_prefer_smallest_predecessor(spark):
    edges = [
        (1, 5),
        (1, 3),
        (5, 9),
        (3, 9),
        (9, 1),
        (7, 1),
        *[(n, n + 1) for n in range(9, 14)],
    ]
    actual = collect_sorted_rows(
        shortest_paths(spark.createDataFrame(edges, "source long, target long"), 1)
    )
    chain = [(n, n - 7, n - 1) for n in range(10, 15)]
    assert actual == [(1, 0, None), (3, 1, 1), (5, 1, 1), (9, 2, 3), *chain]


def test_communities_cover_all_products_and_use_min_id_as_label(spark, any_dir):
    degrees = Counter()
    for source, target, weight in query(any_dir, PRODUCT_TRANSITIONS_SQL):
        degrees.update({source: weight, target: weight})
    rows = collect_sorted_rows(behaviour.product_communities(spark, any_dir))
    assert [row[:2] for row in rows] == sorted(degrees.items())
    community = {product: label for product, _, label in rows}
    assert all(
        community[label] == label <= product for product, label in community.items()
    )


def test_communities_have_high_modularity_and_are_deterministic(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    transitions = query(data_dir, PRODUCT_TRANSITIONS_SQL)
    rows = collect_sorted_rows(behaviour.product_communities(spark, data_dir))
    community = {product: label for product, _, label in rows}
    volumes = Counter()
    for _, degree, label in rows:
        volumes[label] += degree
    internal_volume = 2 * sum(
        weight for a, b, weight in transitions if community[a] == community[b]
    )
    total = volumes.total()
    assert (
        internal_volume / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > 0.6
    )
    assert collect_sorted_rows(behaviour.product_communities(spark, data_dir)) == rows

    pair_weights = Counter()
    for a, b, weight in transitions:
        pair_weights[
            min(community[a], community[b]), max(community[a], community[b])
        ] += weight
    gains = [
        w - volumes[a] * volumes[b] / total
        for (a, b), w in pair_weights.items()
        if a < b
    ]
    assert 2 * max(gains) / total <= MIN_GAIN


def test_find_communities_detects_cliques_around_hub(spark, as_if_large):
    edges = [(a, b, 5) for a in range(40) for b in range(a) if a // 5 == b // 5]
    edges += [(99, n, 1 + (n < 5)) for n in range(40)]
    communities_df = find_communities(
        spark.createDataFrame(edges, "source long, target long, weight long")
    )
    assert collect_sorted_rows(communities_df) == [
        *((n, n // 5 * 5) for n in range(40)),
        (99, 0),
    ]


def test_community_sweeps_avoid_broadcast_on_large_graph(spark):
    edges_df = spark.range(0, 42_000, 2).selectExpr(
        "id AS source", "id + 1 AS target", "1L AS weight"
    )
    with written_plans() as plans:
        communities_df = find_communities(edges_df)
    sweep_plans = [plan for plan in plans[None] if "modularity" in plan]
    assert sweep_plans and not any("Broadcast" in plan for plan in sweep_plans)
    assert collect_sorted_rows(communities_df) == [
        (node, node - node % 2) for node in range(42_000)
    ]


def test_frequent_sequences_are_counted_over_whole_sessions(spark, any_dir):
    paths_sql = f"""WITH {ALL_SESSIONS_CTES} SELECT list(page_id ORDER BY action_time, page_id)
                FROM used WHERE page_id IS NOT NULL GROUP BY session_id"""
    sessions = [row[0] for row in query(any_dir, paths_sql)]

    def mine_sequences(prefix, suffixes):
        if len(prefix) >= 2:
            yield ",".join(map(str, prefix)), len(prefix), len(suffixes)
        suffixes_by_page = defaultdict(list)
        for suffix in suffixes if len(prefix) < 5 else []:
            for page in set(suffix):
                suffixes_by_page[page].append(suffix[suffix.index(page) + 1 :])
        for page, page_suffixes in suffixes_by_page.items():
            if 20 * len(page_suffixes) >= len(sessions):
                yield from mine_sequences([*prefix, page], page_suffixes)

    assert collect_sorted_rows(pages.frequent_page_sequences(spark, any_dir)) == sorted(
        mine_sequences([], sessions)
    )


@pytest.mark.parametrize("small_basket", [0, 4, 100])
def test_top_cooccurring_items_are_exact_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 3, 4, 4, 4, 30])))
        for _ in range(30)
    ]
    baskets += [list(range(50, 90))] * 2
    cooccurrences = defaultdict(list)
    for (a, b), count in Counter(
        p for basket in baskets for p in permutations(basket, 2)
    ).items():
        if count >= 2:
            cooccurrences[a].append((-count, b))
    expected = [
        (item, rank, partner, -count)
        for item in sorted(cooccurrences)
        for rank, (count, partner) in enumerate(sorted(cooccurrences[item])[:3], 1)
    ]
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<long>"
    )
    assert (
        collect_sorted_rows(
            top_cooccurring_items(baskets_df, 3, 2, small_basket).drop("lift")
        )
        == expected
    )


def test_large_baskets_are_not_exploded_into_pairs(spark):
    baskets_df = spark.range(3).selectExpr("sequence(id, 50000 + id) AS items")
    top_items_df = top_cooccurring_items(baskets_df, 3, 2)
    assert collect_sorted_rows(
        top_items_df.filter("item = 3"), "partner", "together"
    ) == [(2, 3), (4, 3), (5, 3)]
    assert top_items_df.count() == 3 * 50_001
