"""Helpers for processing data in bounded-size blocks: salting, block pairing and union-find."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize

TASK_GROUP_BYTES = 48 << 20


def skewed_left_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join to a lookup table with unique keys, spreading hot keys of ``df`` across tasks."""
    return skew_join(df, lookup_df, HotKeys(df, *keys), "left")


def salt_large_groups(
    df: DataFrame, keys: Sequence[str], salt_by: str, target_size: int
) -> DataFrame:
    """Add a salt column, ``part``, that splits large groups into parts of about ``target_size`` rows.

    ``df`` is scanned more than once, so it should be materialized or cheap to recompute.
    """
    num_parts = F.ceil(F.count("*") / target_size).alias("parts")
    large_groups = materialize(
        df.groupBy(*keys).agg(num_parts).filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64(*keys, salt_by), F.coalesce("parts", F.lit(1)))
    return (
        skewed_left_join(df, large_groups, *keys).withColumn("part", salt).drop("parts")
    )


def load_block_pairs(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace the block ids ``left`` and ``right`` with the ``content`` of those blocks.

    Pairs are partitioned by block id rather than by source group, so a large group is distributed
    across many tasks.
    """
    for side in ("left", "right"):
        contents = blocks.select("block", "content").toDF(side, f"{side}_content")
        pairs = pairs.join(contents.hint("shuffle_hash"), side)
    return pairs.select(
        F.col("left_content").alias("left"), F.col("right_content").alias("right")
    )


def compare_in_teams(
    pairs: DataFrame,
    blocks: DataFrame,
    size_in_bytes: int,
    compare: Callable[[bytes, bytes], Iterator[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Apply ``compare`` to the ``content`` of each ``left``/``right`` block pair.

    Use this when blocks appear in many pairs, since ``load_block_pairs`` shuffles a block once per
    pair. Blocks are hashed into buckets of up to roughly ``TASK_GROUP_BYTES``, and all pairs between
    two buckets are compared in one task, so each block is shuffled once per bucket.
    ``size_in_bytes`` is the total size of all block contents.
    """
    # Use smaller buckets for small inputs, so that there are about two bucket pairs per core.
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    num_buckets = math.ceil(max(size_in_bytes / TASK_GROUP_BYTES, 2 * math.sqrt(cores)))
    bucket_a, bucket_b = (
        F.pmod(F.xxhash64(side), F.lit(num_buckets)) for side in ("left", "right")
    )
    right_block = F.when(F.col("block") == F.col("left"), F.col("right"))
    assignments = materialize(
        pairs.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
        .groupBy(
            (
                F.least(bucket_a, bucket_b) * num_buckets
                + F.greatest(bucket_a, bucket_b)
            ).alias("meeting"),
            "block",
        )
        .agg(F.collect_list(right_block).alias("partners"))
    )

    def compare_bucket_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_by_block = {
            row["block"]: row for batch in batches for row in batch.to_pylist()
        }
        for row in rows_by_block.values():
            for block in row["partners"]:
                yield from compare(row["content"], rows_by_block[block]["content"])

    assigned_blocks = assignments.join(blocks.select("block", "content"), "block")
    return assigned_blocks.groupBy("meeting").applyInArrow(compare_bucket_pair, returns)


class SpanningForest:
    """Union-find structure that reduces the edges among a task's rows to a spanning forest.

    The forest has fewer edges than rows and preserves the connected components.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.root = np.arange(len(ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the rows at each pair of indices ``left[i]`` and ``right[i]``."""
        while True:
            left, right = self.root[left], self.root[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def roots(self) -> np.ndarray:
        """Return the minimum id in each row's connected component."""
        min_ids = self.ids.copy()
        np.minimum.at(min_ids, self.root, self.ids)
        return min_ids[self.root]
