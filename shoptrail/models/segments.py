"""Cluster users by their browse, search, click, order and payment counts."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.user_lifecycle import BROWSING_COUNT_COLUMNS, browsing_totals
from shoptrail.models.classifier import UNBOUNDED_MAX_ITER
from shoptrail.runtime import materialize


@dataclass(frozen=True)
class SegmentationModel:
    """K-means centroids over ln(1 + count) features, standardized by ``means`` and ``spreads``."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        feature_stats = zip(BROWSING_COUNT_COLUMNS, self.means, self.spreads)
        return F.array(
            *[
                (F.log1p(c) - mean) / stddev if stddev else F.lit(0.0)
                for c, mean, stddev in feature_stats
            ]
        )

    def assign(self, users: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""

        def squared_distance(centroid: list[float]) -> Column:
            return F.expr(
                " + ".join(
                    f"pow(point[{i}] - {c!r}D, 2)" for i, c in enumerate(centroid)
                )
            )

        with_distances = users.withColumn("point", self.point()).withColumn(
            "distances", F.array(*map(squared_distance, self.centres))
        )
        nearest_index = F.expr("array_position(distances, array_min(distances)) - 1")
        return with_distances.select(*users.columns, nearest_index.alias("segment"))

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_text(
            spark, f"{path}/segments.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        return cls(**json.loads(files.read_text(spark, f"{path}/segments.json")))


def train(users: DataFrame, num_segments: int = 5, seed: int = 9) -> SegmentationModel:
    """Fit the feature scaling and up to ``num_segments`` k-means centroids, least active first."""
    log_counts = [F.log1p(column) for column in BROWSING_COUNT_COLUMNS]
    stats = users.agg(
        F.array(*map(F.avg, log_counts)), F.array(*map(F.stddev_pop, log_counts))
    )
    means, stddevs = stats.first()
    base_model = SegmentationModel(
        means, stddevs, centres=[[0.0] * len(BROWSING_COUNT_COLUMNS)]
    )
    if not any(stddevs):
        return base_model
    features = users.select(array_to_vector(base_model.point()).alias("features"))
    # Unlike the block solver, the row solver handles finding fewer than k initial centroids.
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=UNBOUNDED_MAX_ITER, tol=0.01, solver="row"
    )
    kmeans_model = kmeans.fit(features)
    return SegmentationModel(
        means,
        stddevs,
        sorted((c.tolist() for c in kmeans_model.clusterCenters()), key=sum),
    )


def train_and_assign(
    actions: DataFrame, model_dir: str, num_segments: int = 5
) -> DataFrame:
    """Train and save a model in ``model_dir``, then return each user's five counts and segment."""
    spark = actions.sparkSession
    users = materialize(
        browsing_totals(actions).select("user_id", *BROWSING_COUNT_COLUMNS)
    )
    model_path = files.write_version(
        spark, model_dir, partial(train(users, num_segments).save, spark)
    )
    return SegmentationModel.load(spark, model_path).assign(users)
