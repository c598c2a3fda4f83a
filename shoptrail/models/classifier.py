"""Logistic regression on scalar feature columns, shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.runtime import materialize

# Effectively disables the iteration limit, so training stops only on the convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1
_HASHED_FEATURES = 2048


def train(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a classifier for the boolean ``label_col``. Null and unseen feature values are allowed."""
    feature_cols = [*numeric_cols, *categorical_cols]
    train_df = materialize(
        examples.select(*feature_cols, F.col(label_col).cast("double").alias("label"))
    )
    # Add one all-null example per class as a weak prior. This keeps the model well defined when the
    # training set is empty or contains only one class.
    prior_df = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=list(categorical_cols),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    regression = LogisticRegression(regParam=0.02, maxIter=UNBOUNDED_MAX_ITER, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(
        train_df.unionByName(prior_df, True)
    )


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` using the model saved at ``model_path``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
