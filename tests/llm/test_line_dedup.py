"""Test perfect hashing and line deduplication (with and without broadcast) against reference results and SQL."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shoptrail.llm import line_dedup, queries, queries_sql
from shoptrail.llm.line_dedup import build_index, dedup_lines, drop_repeated_lines
from shoptrail.llm.perfect_hash import PerfectHash
from shoptrail.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_columns_preserved,
    sort_rows,
    documents,
    make_edge_case_rows,
    query_duckdb,
)
from tests.support import get_executed_plan, collect_sorted_rows

with_and_without_broadcast = pytest.mark.parametrize(
    "max_bytes", [line_dedup.MAX_BROADCAST_BYTES, -1]
)


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.column_stack(np.divmod(np.arange(count, dtype=np.uint64), 7))
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 256
    assert all(perfect_hash.slots(~keys) < count)


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@with_and_without_broadcast
def test_duplicate_line_is_kept_only_in_first_document(spark, as_if_large, max_bytes):
    cases = [
        (None, "ten letter\nonly here and in 9", "only here and in 9", 2, [0]),
        (1, "Ten Letter\nten letter\nnine éééé\nÉlan vital", None, 4, []),
        (
            2,
            " \tTEN letter\x0b\r\nnine éééé\nélan vital\n",
            "nine éééé\nélan vital\n",
            4,
            [0],
        ),
        (3, "ten letter\nten letter", "", 2, [0, 1]),
        (4, "ten  letter\n\u00a0ten letter", None, 2, []),
        (5, "kept\nten letter\nthe same row twice", "kept\nthe same row twice", 3, [1]),
        (5, "kept\nten letter\nthe same row twice", "kept\nthe same row twice", 3, [1]),
        (6, "", None, 1, []),
        (7, None, "", 1, []),
        (9, "only here and in 9", None, 1, []),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    expected = [
        (i, text if deduped_text is None else deduped_text, *rest)
        for i, text, deduped_text, *rest in cases
    ]
    assert (
        collect_sorted_rows(
            dedup_lines(docs, build_index(docs), max_broadcast_bytes=max_bytes)
        )
        == expected
    )


@with_and_without_broadcast
def test_dedup_handles_edge_cases_and_long_documents(spark, max_bytes):
    lines = [f"line number {n}" for n in range(60_000)]
    docs = documents(
        spark,
        [*make_edge_case_rows(), (1, "\n".join(lines[::2])), (2, "\n".join(lines))],
    )
    deduped_df = drop_repeated_lines(
        docs, build_index(docs), max_broadcast_bytes=max_bytes
    )
    expected = [
        *make_edge_case_rows(),
        (1, "\n".join(lines[::2])),
        (2, "\n".join(lines[1::2])),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(expected)
    assert_columns_preserved(deduped_df, docs)
    empty_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            dedup_lines(empty_df, build_index(empty_df), max_broadcast_bytes=max_bytes)
        )
        == []
    )


@with_and_without_broadcast
def test_dedup_matches_reference_on_random_texts(spark, max_bytes):
    rng = random.Random(0)
    fragments = ["nine char", "s", "S", "é", "É", " ", "\t", "\r", "\xa0", "\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    doc_ids_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[line.encode().strip().lower()].append(doc_id)
    expected = []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        keys = enumerate(line.encode().strip().lower() for line in lines)
        dropped_indices = [
            n
            for n, key in keys
            if len(key.decode()) >= 10 and doc_ids_by_line[key][0] < doc_id
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped_indices
        )
        expected.append((doc_id, deduped_text, len(lines), dropped_indices))
    docs = documents(spark, enumerate(texts))
    index = build_index(docs, keys_per_shard=10)
    assert (
        collect_sorted_rows(dedup_lines(docs, index, max_broadcast_bytes=max_bytes))
        == expected
    )
    assert sum(len(row[3]) for row in expected) > 50


def test_index_supports_higher_threshold_and_rejects_lower(spark):
    docs = documents(
        spark, enumerate(["in two texts\nin three texts"] * 2 + ["in three texts"])
    )
    index = build_index(docs)
    assert collect_sorted_rows(
        dedup_lines(docs, index, 3), "doc_id", "dropped_lines"
    ) == [
        (0, []),
        (1, [1]),
        (2, [0]),
    ]
    with pytest.raises(ValueError):
        dedup_lines(docs, index, 1)


def test_sharded_index_gives_same_result_with_and_without_broadcast(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 300)
    docs = read_corpus_table(spark, sample_dir, "documents")
    sharded_index = build_index(docs, keys_per_shard=50)
    expected_df = dedup_lines(docs, build_index(docs))
    assert sharded_index.shards > 5 and "Exchange" not in get_executed_plan(expected_df)
    assert collect_sorted_rows(dedup_lines(docs, sharded_index)) == collect_sorted_rows(
        expected_df
    )
    assert collect_sorted_rows(
        dedup_lines(docs, sharded_index, max_broadcast_bytes=0)
    ) == collect_sorted_rows(expected_df)


def test_report_matches_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, queries_sql.LINE_DEDUP_DIGESTS)
    assert (
        collect_sorted_rows(queries.line_dedup_digests(spark, sample_dir)) == expected
    )
