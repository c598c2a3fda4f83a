"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled
by its log-count ratio between positive (good) and negative (poor) examples, and a linear model with
hinge loss is trained by dual coordinate descent (Hsieh et al., 2008). Examples held out from both
steps are then used to calibrate the margin to a probability.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.llm.arrays import mix64
from shoptrail.llm.texts import (
    doc_id,
    hash_strings,
    ngram_hashes,
    apply_text_udf,
    split_words,
    word_positions,
)
from shoptrail.llm.training import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    fit_logistic,
    sample_labelled_documents,
)
from shoptrail.runtime import materialize

FEATURE_BITS = 20
WORD_ORDER = 2
SHAPE_ORDER = 3
MIN_EXAMPLES_PER_FEATURE = 3
SMOOTHING = 20
CALIBRATION_FOLDS = 5

# Regex substitutions that map a word to its shape, e.g. "Hello," to "Aa," and "12-345" to "0-0".
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))


@dataclass(frozen=True)
class QualityModel:
    """Model parameters. Arrays have one entry per hashed feature, so the size is fixed at 8 MB."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: tuple[float, float] = (0.0, 3.0)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. ``folder`` must not already contain one."""
        indices = np.flatnonzero(self.ratios)
        features = {
            "feature": indices,
            "ratio": self.ratios[indices],
            "weight": self.weights[indices],
        }
        spark.createDataFrame(pa.table(features)).write.parquet(f"{folder}/features")
        metadata = {"bias": self.bias, "calibration": self.calibration}
        files.create_text(spark, f"{folder}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        features = spark.read.parquet(f"{folder}/features").toArrow()
        indices = features["feature"].to_numpy()
        ratios, weights = np.zeros((2, 1 << FEATURE_BITS), np.float32)
        ratios[indices], weights[indices] = (
            features["ratio"].to_numpy(),
            features["weight"].to_numpy(),
        )
        return cls(ratios, weights, metadata["bias"], tuple(metadata["calibration"]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityModel:
    """Train on ``labels.quality`` with at most ``max_examples`` documents and ``max_bytes`` of text.

    ``cost`` is the SVM's C parameter, which trades off hinge loss against L2 regularization. With
    no examples the model scores every text 0.5; with a single class it is biased towards that class.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_examples, max_bytes)
    is_holdout = F.col("draw") % CALIBRATION_FOLDS == 0
    ngrams = apply_text_udf(_feature_lists, "array<int>").alias("ngrams")
    examples = materialize(sample.filter(~is_holdout).select("draw", "label", ngrams))
    ratios = log_count_ratios(examples)
    table = examples.toArrow().sort_by("draw")
    rows = [row.values.to_numpy() for row in table["ngrams"]]
    weights, bias = fit_hinge(rows, 2 * table["label"].to_numpy() - 1, ratios, cost)
    model = QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)
    holdout = (
        sample.filter(is_holdout)
        .select("label", decision_function(docs.sparkSession, model))
        .collect()
    )
    y_true, margins = np.array(sorted(holdout)).reshape(-1, 2).T
    calibration = fit_logistic(margins, y_true, model.calibration, pull=0.5)
    return replace(model, calibration=tuple(calibration.tolist()))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, where ``score`` is the probability of good quality.

    The score depends only on the row's full text. A null or blank text has no n-grams, so only the
    bias contributes. Ids are passed through and may be null or duplicated. Empty input returns no
    rows.
    """
    intercept, slope = model.calibration
    logit = intercept + slope * decision_function(docs.sparkSession, model)
    return docs.select(doc_id(), (1 / (1 + F.exp(-logit))).alias("score"))


def decision_function(spark: SparkSession, model: QualityModel) -> Column:
    """Return the margin for ``text``. L2 normalization keeps long texts from scoring extremely."""
    broadcast_params = spark.sparkContext.broadcast((model.ratios, model.weights))
    bias = model.bias

    def compute_margins(texts: pa.Array) -> np.ndarray:
        offsets, features = ngram_features(texts)
        ratios, weights = (
            values[features].astype(float) for values in broadcast_params.value
        )
        text_idx, _ = word_positions(offsets)
        norms = np.sqrt(np.bincount(text_idx, ratios**2, len(texts)))
        return (
            np.bincount(text_idx, ratios * weights, len(texts))
            / np.where(norms, norms, 1)
            + bias
        )

    return apply_text_udf(compute_margins, "double")


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of each text's sorted, distinct feature ids."""
    words = split_words(texts)
    shapes = words.vocabulary
    shape_ids = np.arange(len(words.vocabulary))
    for pattern, replacement in _SHAPE_RULES:
        encoded = pc.replace_substring_regex(
            shapes, pattern, replacement
        ).dictionary_encode()
        shapes = encoded.dictionary
        shape_ids = encoded.indices.to_numpy()[shape_ids]
    text_idx, position = word_positions(words.offsets)
    # A word identical to the previous word gets a distinct shape hash.
    is_repeat = (words.ids == np.roll(words.ids, 1)) & (position > 0)
    sequences = (
        (hash_strings(pc.utf8_lower(words.vocabulary))[words.ids], WORD_ORDER),
        (mix64(hash_strings(shapes)[shape_ids][words.ids] + is_repeat), SHAPE_ORDER),
    )
    key_arrays = [
        (text_idx << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64))[
            position >= context_len
        ]
        for sequence, order in sequences
        for context_len, hashes in enumerate(ngram_hashes(sequence, order))
    ]
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return offsets, (keys % (1 << FEATURE_BITS)).astype(np.int32)


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(*ngram_features(texts))


def log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each feature's smoothed log ratio of positive to negative relative frequency.

    Features that occur in too few examples get 0, since they would only cause overfitting.
    """
    counts = (
        examples.select("label", F.explode("ngrams").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("poor"))
        .filter(F.col("good") + F.col("poor") >= MIN_EXAMPLES_PER_FEATURE)
        .toArrow()
    )
    feature_ids, pos_counts, neg_counts = (
        column.to_numpy() for column in counts.columns
    )
    # Split the smoothing in proportion to the class totals, so rare features favour neither class.
    pos_fraction = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    pos_counts = pos_counts / pos_fraction + SMOOTHING
    neg_counts = neg_counts / (1 - pos_fraction) + SMOOTHING
    ratios = np.zeros(1 << FEATURE_BITS)
    ratios[feature_ids] = np.log(pos_counts / neg_counts)
    return ratios


def fit_hinge(
    rows: list[np.ndarray],
    signs: np.ndarray,
    scales: np.ndarray,
    cost: float,
    gap: float = 1e-2,
) -> tuple[np.ndarray, float]:
    """Train a linear SVM by dual coordinate descent and return its weights and bias.

    Each example is the L2-normalized vector of its features' ``scales``, plus a constant 1 for the
    bias. Training stops when the relative duality gap is at most ``gap``, which bounds how far the
    loss is from its minimum.
    """
    rows = [row[scales[row] != 0] for row in rows]
    norms = [np.linalg.norm(scales[row]) or 1.0 for row in rows]
    weights, bias, duals = np.zeros(len(scales)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(0)

    def margin_violation(i: int) -> float:
        return 1 - signs[i] * (weights[rows[i]] @ scales[rows[i]] / norms[i] + bias)

    while True:
        violations = np.array([margin_violation(i) for i in range(len(rows))])
        l2_penalty = (weights @ weights + bias**2) / 2
        primal = l2_penalty + cost * np.maximum(violations, 0).sum()
        dual = duals.sum() - l2_penalty
        if primal - dual <= gap * primal:
            return weights, float(bias)
        # Most examples satisfy the margin, so make several passes over the active set per check.
        active = np.flatnonzero((violations > 0) | (duals > 0))
        for _ in range(min(len(rows) // len(active), 10)):
            for i in rng.permutation(active):
                curvature = 2 if len(rows[i]) else 1
                step = min(
                    max(margin_violation(i) / curvature, -duals[i]), cost - duals[i]
                )
                if step:
                    duals[i] += step
                    weights[rows[i]] += step * signs[i] / norms[i] * scales[rows[i]]
                    bias += step * signs[i]
