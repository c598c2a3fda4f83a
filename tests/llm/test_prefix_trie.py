"""Test tree contraction and the conversation trie against Python reference implementations and SQL."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries, queries_sql, tree_contraction
from shoptrail.llm.prefix_trie import build_trie
from shoptrail.llm.tables import SCHEMAS
from tests.llm.support import sort_rows, query_duckdb, table, with_conflicting_columns
from tests.support import collect_sorted_rows

# Each function maps a node to its parent; every tree has 600 nodes.
TREE_SHAPES = (
    lambda node: node - 1,
    lambda node: 0,
    lambda node: (node - 1) // 2,
    lambda node: (node - 1) // 2 * 2,
    lambda node: random.Random(node).randrange(max(node - 4, 0), node),
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, SCHEMAS["conversations"], rows)
    ).withColumn("depth", F.lit(9))


def make_conversation_turns() -> list[tuple]:
    """Return synthetic turns covering shared prefixes, ties, nulls, duplicates and long conversations."""
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [0, None]),
            rng.choice("uu:"),
            rng.choice(["é🙂", "b"]),
        )
        for conv_id in range(-20, 80)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [
        (conv_id * 40_000, 0, "user", "hello") for conv_id in range(-9, 9) if conv_id
    ]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (90, 91)
        for turn in range(conv_id)
    ]
    rows += [(92, 0, None, None), (93, 0, "", ""), (94, 0, "a", "b"), (95, 0, "ab", "")]
    rows += [(96, 0, "u", "x" * 200_000), (2**63 - 1, 0, "u", "x" * 200_000)]
    return [
        *rows,
        (-(2**63), 0, "u", "x" * 199_999 + "y"),
        (None, 0, "u", "nobody's"),
        rows[0],
    ]


def build_expected_report(
    rows: list[tuple], turnless: tuple[int, ...] = ()
) -> list[tuple]:
    paths = dict.fromkeys(turnless, ())
    for conv_id, _, *turn in sort_rows(
        (c, t, role or "", text or "") for c, t, role, text in rows
    ):
        if conv_id is not None:
            paths[conv_id] = (*paths.get(conv_id, ()), tuple(turn))
    ids_by_prefix = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    report = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
        )
        leaf_count = len(set(subtree) - set(parents))
        saved_chars = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
            for prefix in subtree
            if prefix
        )
        node_keys = (
            conv_ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
        )
        counts = (len(conv_ids), parents.count(node), leaf_count, saved_chars)
        report.append(
            (*node_keys, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sort_rows(report)


def test_contraction_computes_subtree_totals_in_logarithmic_rounds(spark):
    nodes = {}
    for root, get_parent in zip(range(0, 5000, 1000), TREE_SHAPES):
        nodes[root] = [root, None, 0, 0, None]
        for node in range(root + 1, root + 600):
            parent = nodes[root + get_parent(node - root)]
            nodes[node] = [node, parent[0], parent[2] + 1, 0, node % 7 - 2]
            parent[3] += 1
    expected = {node: value or 0 for node, *_, value in nodes.values()}
    for node, parent, *_ in reversed(nodes.values()):
        if parent is not None:
            expected[parent] += expected[node]

    schema = "node bigint, parent bigint, depth bigint, n_children bigint, value bigint"
    with mock.patch.object(
        tree_contraction, "_rake", wraps=tree_contraction._rake
    ) as rake_spy:
        totals_df = tree_contraction.compute_subtree_totals(
            table(spark, schema, nodes.values()), ["value"]
        )
    assert collect_sorted_rows(totals_df) == sorted(expected.items())
    assert rake_spy.call_count <= math.log2(600) + 1


def test_trie_matches_reference_on_edge_case_turns(spark, as_if_large):
    conv_ids_df = table(
        spark, "conv_id bigint", [(500,), (500,), (-500,), (3,), (None,)]
    )
    trie = build_trie(create_turns_df(spark, make_conversation_turns()), conv_ids_df)
    assert collect_sorted_rows(queries.summarize_trie(trie)) == build_expected_report(
        make_conversation_turns(), turnless=(500, -500)
    )
    assert trie.nodes.filter("depth = 0").first().n_nodes == trie.nodes.count()


def test_trie_accepts_custom_size_expression(spark):
    # These turns are synthetic test data.
    turns_df = create_turns_df(
        spark, [(conv_id, 0, "user", "three short words") for conv_id in range(3)]
    )
    trie = build_trie(turns_df, size=F.size(F.split("text", " ")))
    assert collect_sorted_rows(trie.nodes, "depth", "size", "saved") == [
        (0, 0, 6),
        (1, 3, 6),
    ]


@pytest.mark.parametrize("turnless", [(), (7,)])
def test_trie_without_turns_has_root_only_when_conversation_ids_are_given(
    spark, turnless
):
    trie = build_trie(
        create_turns_df(spark, []), table(spark, "conv_id bigint", zip(turnless))
    )
    assert collect_sorted_rows(queries.summarize_trie(trie)) == build_expected_report(
        [], turnless
    )


def test_report_matches_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, queries_sql.CONVERSATION_PREFIXES)
    assert (
        collect_sorted_rows(queries.conversation_prefixes(spark, sample_dir))
        == expected
    )
