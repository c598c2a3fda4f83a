"""Shared classifier training utilities: cross-validation folds, bounded sampling and calibration."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.texts import doc_id, sanitized_text
from shoptrail.operators.skew import broadcast_if_small
from shoptrail.runtime import materialize

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 128 << 20


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents with at most ``max_bytes`` of text in total.

    Returns ``draw, label, text``. Documents are taken in order of ``draw``, a hash of the id, so the
    sample is deterministic. Labels other than 0 and 1 are ignored. Rows are deduplicated by id, and
    1 takes precedence when an id has both labels.
    """
    sampled_labels = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = materialize(
        docs.select(doc_id(), sanitized_text().alias("text"))
        .join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sizes = sorted(sample.select("draw", F.octet_length("text")).collect())
    for (doc_hash, _), total_bytes in zip(sizes, accumulate(size for _, size in sizes)):
        if total_bytes > max_bytes:
            return sample.filter(F.col("draw") < doc_hash)
    return sample


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], pull: float
) -> np.ndarray:
    """Fit a small logistic regression by damped Newton steps and return its intercept and weights.

    An L2 penalty of strength ``pull`` shrinks the coefficients towards ``prior``, which keeps them
    finite on separable data. With no examples, the result is ``prior``.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    prior = np.asarray(prior, float)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        penalty = pull / 2 * np.sum((weights - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior
    while True:
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + pull * (weights - prior)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - loss(weights) < 1e-9:
            return weights
