"""Test Stupid Backoff scores against a recursive reference implementation and SQL."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import language_model, queries, queries_sql
from shoptrail.llm.key_counts import BucketLayout, explode_runs, join_to_other_blocks
from shoptrail.llm.language_model import (
    NgramCounts,
    count_ngrams,
    score_leave_one_out,
    score_with_model,
)
from shoptrail.runtime import materialize
from tests.llm.support import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    query_duckdb,
)
from tests.support import get_executed_plan, collect_sorted_rows, written_plans


def ngrams(text: str | None, order: int) -> Counter:
    words = tuple((text or "").lower().split())
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def compute_expected_scores(
    text: str | None, order: int, counts: Counter, excluded_counts: Counter
) -> tuple:
    def count(ngram: tuple) -> int:
        return counts[ngram] - excluded_counts[ngram]

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = tuple((text or "").lower().split())
    longest_ngrams = [
        words[max(end - order, 0) : end] for end in range(1, len(words) + 1)
    ]
    log10_score = sum(math.log10(score(ngram)) for ngram in longest_ngrams)
    unseen_counts = sum(not count(g[-1:]) for g in longest_ngrams), sum(
        not count(g) for g in longest_ngrams
    )
    return (
        len(words),
        *unseen_counts,
        log10_score,
        10 ** (-log10_score / len(words)) if words else None,
    )


def assert_rows_close(actual_df, expected) -> None:
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert collect_sorted_rows(actual_df) == [
        tuple(map(approx_if_float, row)) for row in sort_rows(expected)
    ]


def test_score_matches_hand_computed_example(spark):
    model = count_ngrams(documents(spark, [(1, "a b c"), (2, "A b d")]))
    scored_row = score_with_model(documents(spark, [(1, "a b c a x")]), model).first()
    assert scored_row.log10_score == pytest.approx(
        math.log10(2 / 6 * 1 / 2 * 0.16 * 2 / 6 * 0.064 / 6)
    )
    assert scored_row[1:4] == (5, 1, 2)


@pytest.mark.parametrize(("order", "bucket_size"), [(1, 10**6), (3, 5000), (5, 10**6)])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order, bucket_size):
    monkeypatch.setattr(language_model, "NGRAMS_PER_BUCKET", bucket_size)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    rows = [
        *make_edge_case_rows(),
        *((n, f"of the {generate_text(n % 25, 30)} of the of the") for n in range(40)),
    ]
    counts = Counter()
    for _, text in rows:
        counts.update(ngrams(text, order))
    expected = [
        (i, *compute_expected_scores(text, order, counts, ngrams(text, order)))
        for i, text in rows
    ]
    assert_rows_close(score_leave_one_out(documents(spark, rows), order), expected)


@pytest.mark.parametrize(("known", "bucket_size"), [(0, 10**6), (30, 500)])
def test_saved_model_scores_new_documents(
    spark, tmp_path, monkeypatch, known, bucket_size
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_BUCKET", bucket_size)
    training_rows = [(n, generate_text(n, 200)) for n in range(known)]
    count_ngrams(documents(spark, training_rows)).save(str(tmp_path))
    counts = sum((ngrams(text, 3) for _, text in training_rows), Counter())
    rows = [*make_edge_case_rows(), (1, generate_text(1, 300))]
    scored_df = score_with_model(
        documents(spark, rows), NgramCounts.load(spark, str(tmp_path))
    )
    assert_rows_close(
        scored_df,
        [(i, *compute_expected_scores(text, 3, counts, Counter())) for i, text in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_scoring_handles_corpus_without_words(spark, rows):
    scored_df = score_leave_one_out(documents(spark, rows))
    assert_rows_close(scored_df, [(i, 0, 0, 0, 0, None) for i, _ in rows])


def test_report_matches_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, queries_sql.LANGUAGE_MODEL_SCORES)
    with written_plans() as plans:
        assert_rows_close(queries.language_model_scores(spark, sample_dir), expected)
    *_, join_plan, aggregate_plan = plans[None]
    assert (
        "sum(uses" in join_plan
        and "ShuffledHashJoin" in join_plan
        and "sum((LOG10" in aggregate_plan
    )
    # Expect shuffles of the runs on both join sides, then of blocks and lookup results; never of individual n-grams.
    assert join_plan.count("Exchange") == 2
    assert aggregate_plan.partition("FlatMapCoGroupsInArrow")[2].count("Exchange") == 2


def test_scoring_cleans_up_ngram_shuffle_files(spark, sample_dir):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    queries.language_model_scores(spark, sample_dir).collect()
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < 10_000
    )


def test_count_table_and_join_reuse_exchange(spark):
    layout = BucketLayout(tables=1, buckets=3)
    blocks = [
        np.array([5, 5, 2**43, 7], np.uint64),
        np.array([5, 2**43, 2**43], np.uint64),
    ]
    runs = [
        layout.runs(block_id, layout.keys(0, hashes))
        for block_id, hashes in enumerate(blocks)
    ]
    runs_df = materialize(spark.createDataFrame(pa.Table.from_batches(runs)))
    joined_df = join_to_other_blocks(explode_runs(runs_df, layout))
    lookup_results = joined_df.toArrow()
    assert "ReusedExchange" in get_executed_plan(joined_df)
    for block_id, expected in enumerate([[1, 0, 2], [2, 1]]):
        block_results = lookup_results.filter(
            lookup_results["block"].to_numpy() == block_id
        )
        distinct_keys = np.unique(layout.keys(0, blocks[block_id]))
        assert layout.counts_of(0, distinct_keys, block_results).tolist() == expected


def test_count_table_has_one_row_per_ngram(spark):
    rows = [(n, generate_text(n % 7, 80)) for n in range(10)]
    counts = sum((ngrams(text, 3) for _, text in rows), Counter())
    model = count_ngrams(documents(spark, rows))
    assert model.words == counts.pop(())
    assert [count for (count,) in collect_sorted_rows(model.table, "count")] == sorted(
        counts.values()
    )
