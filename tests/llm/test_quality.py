"""Test quality classifier components against reference implementations and check held-out accuracy."""

import math
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import quality, queries
from shoptrail.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b a b", "", "b b", "b", " ", "The 12 cats!"]
    offsets, features = quality.ngram_features(pa.array(texts))
    unbatched_features = [
        quality.ngram_features(pa.array([text]))[1].tolist() for text in texts
    ]
    assert [
        part.tolist() for part in np.split(features, offsets[1:-1])
    ] == unbatched_features
    assert list(map(len, unbatched_features)) == [4 + 3, 0, 2 + 3, 2, 0, 5 + 6]


def test_dual_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((80, 12)) < 0.3
    scales = rng.normal(size=12)
    signs = np.where(feature_mask @ scales + rng.normal(size=80) / 2 > 0, 1, -1)
    norms = np.linalg.norm(feature_mask * scales, axis=1, keepdims=True)
    design_matrix = np.column_stack(
        [feature_mask * scales / np.maximum(norms, 1e-9), np.ones(80)]
    )

    def compute_loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - signs * (design_matrix @ weights), 0).sum()
        )

    ref_weights = np.zeros(13)
    for step in range(1, 20_000):
        ref_weights -= (
            ref_weights
            - design_matrix.T @ (signs * (signs * (design_matrix @ ref_weights) < 1))
        ) / step
    rows = [np.flatnonzero(row) for row in feature_mask]
    fitted_weights = np.append(
        *quality.fit_hinge(rows, signs, scales, cost=1.0, gap=1e-5)
    )
    assert compute_loss(fitted_weights) == pytest.approx(
        compute_loss(ref_weights), rel=1e-3
    )


def test_log_count_ratios_favour_class_with_higher_feature_count(spark):
    rows = [(1, [1, 3])] * 5 + [(0, [2, 3])] * 5 + [(1, [4])]
    ratios = quality.log_count_ratios(
        table(spark, "label int, ngrams array<int>", rows)
    )
    assert ratios[:5] == pytest.approx([0, np.log(30 / 20), np.log(20 / 30), 0, 0])


def test_calibration_recovers_known_logistic_coefficients():
    rng = np.random.default_rng(2)
    values = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(2 * values - 1)
    assert fit_logistic(values, labels, (0, 9), pull=0.5) == pytest.approx(
        [-1, 2], abs=0.1
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n % 50, "x" * 10) for n in range(100)])
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)])
    row_limited = collect_sorted_rows(
        sample_labelled_documents(docs, labels, "quality", 20, 10**6)
    )
    byte_limited = collect_sorted_rows(
        sample_labelled_documents(docs.repartition(3), labels, "quality", 20, 75)
    )
    assert len(row_limited) == 20 and byte_limited == row_limited[:7]


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.51, 1), (0, 0, 0.49)]
)
def test_scores_edge_case_rows_with_no_labels_or_single_class(spark, label, low, high):
    docs = documents(spark, make_edge_case_rows())
    model = quality.fit(
        docs, table(spark, LABEL_SCHEMA, [(i, label) for i, _ in make_edge_case_rows()])
    )
    scores = collect_sorted_rows(quality.score_documents(docs, model))
    assert len(scores) == len(make_edge_case_rows()) and all(
        low <= score <= high for _, score in scores
    )
    assert (
        collect_sorted_rows(quality.score_documents(documents(spark, []), model)) == []
    )


def reference_ngrams(text: str) -> set[tuple]:
    words = text.split()
    shapes = [
        re.sub(r"\d+", "0", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", w)))
        for w in words
    ]
    shapes = [
        (shape, word == prev_word)
        for shape, word, prev_word in zip(shapes, words, [None, *words])
    ]
    ngram_specs = [(text.lower().split(), n) for n in (1, 2)] + [
        (shapes, n) for n in (1, 2, 3)
    ]
    return {
        tuple(tokens[start : start + n])
        for tokens, n in ngram_specs
        for start in range(len(tokens) - n + 1)
    }


def test_scores_match_gradient_descent_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_hinge", partial(quality.fit_hinge, gap=1e-7))
    rng = np.random.default_rng(3)
    vocabulary = "the cat sat, The 12 BUY now!".split()
    word_probs = [
        np.roll([0.3, 0.25, 0.2, 0.1, 0.05, 0.05, 0.05], shift) for shift in (3, 0)
    ]
    texts = [
        " ".join(rng.choice(vocabulary, n % 12, p=word_probs[n % 2]))
        for n in range(120)
    ]
    docs = documents(spark, enumerate(texts))
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(120)])
    model = quality.fit(docs, labels, cost=0.05)

    sample = collect_sorted_rows(
        sample_labelled_documents(docs, labels, "quality", 1000, 10**6)
    )
    examples = [
        (label, reference_ngrams(text))
        for sample_key, label, text in sample
        if sample_key % 5
    ]
    neg_counts, pos_counts = (
        Counter(g for y, ngrams in examples if y == c for g in ngrams) for c in (0, 1)
    )
    features = [
        ngram for ngram, count in (pos_counts + neg_counts).items() if count >= 3
    ]
    pos_rate = (sum(pos_counts[g] for g in features) + 1) / (
        sum(pos_counts[g] + neg_counts[g] for g in features) + 2
    )
    ratios = [
        math.log(
            (pos_counts[g] / pos_rate + 20) / (neg_counts[g] / (1 - pos_rate) + 20)
        )
        for g in features
    ]

    def vectorize(ngrams: set) -> np.ndarray:
        scaled = np.array([ngram in ngrams for ngram in features]) * ratios
        return np.append(scaled / (np.linalg.norm(scaled) or 1), 1)

    signed_vectors = np.array(
        [(2 * label - 1) * vectorize(ngrams) for label, ngrams in examples]
    )
    weights = np.zeros(len(features) + 1)
    for step in range(1, 10_000):
        weights -= (
            weights - 0.05 * signed_vectors.T @ (signed_vectors @ weights < 1)
        ) / step
    margins = np.array([vectorize(reference_ngrams(text)) @ weights for text in texts])
    expected = sigmoid(model.calibration[0] + model.calibration[1] * margins)
    scores = [
        score for _, score in collect_sorted_rows(quality.score_documents(docs, model))
    ]
    assert scores == pytest.approx(expected, abs=0.005)


def test_detects_low_quality_text_with_unseen_words(spark):
    rows = [
        (n, generate_text(n, 50) if n % 2 else f"{generate_text(n, 1)} " * 50)
        for n in range(200)
    ]
    model = quality.fit(
        documents(spark, rows),
        table(spark, LABEL_SCHEMA, [(n, n % 2) for n, _ in rows]),
    )
    unseen_docs = documents(
        spark, [(1, "buy buy buy buy buy"), (2, generate_text(999, 50))]
    )
    (_, spam_score), (_, clean_score) = collect_sorted_rows(
        quality.score_documents(unseen_docs, model)
    )
    assert spam_score < 0.3 < 0.7 < clean_score


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (i, label ^ (zlib.crc32(b"%d" % i) % 5 == 0)) for i, label in labels
    ]
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(spark, tmp_path, documents=texts, labels=flipped_labels)
    rows = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    assert rows == collect_sorted_rows(
        queries.quality_scores(spark, flipped_dir)
    ) and len(rows) == len(texts)
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    held_out_predictions = {
        i: predicted for i, is_held_out, _, predicted in rows if is_held_out
    }
    assert (
        np.mean(
            [
                held_out_predictions[i] == label
                for i, label in labels
                if i in held_out_predictions
            ]
        )
        > 0.97
    )
