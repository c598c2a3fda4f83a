"""Bucketed count tables for hashed keys, and lookup joins against them.

Spark aggregates and joins one row per key. For the shuffle only, keys are packed into runs: rows
that store a block's distinct keys for one bucket as arrays. A key in a long run takes about five
bytes, a fraction of the size of a separate row; runs get shorter as the bucket count grows. Keys
are deduplicated per block before the shuffle, so frequent keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_TABLE_SCHEMA = "bucket int, key bigint, count bigint"
RUN_SCHEMA = (
    "block bigint, bucket int, highs array<smallint>, lows array<int>, uses array<int>"
)
# Allows rows already partitioned by bucket to be joined on bucket and key without another shuffle.
BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_LOOKUP_RESULT_SCHEMA = "block bigint, bucket int, places binary, counts binary"
_KEY_BITS = 42
_LOW_BITS = 32


@dataclass(frozen=True)
class BucketLayout:
    """The partitioning scheme for ``tables`` count tables with ``buckets`` buckets each.

    Within a bucket, a key is a 42-bit hash, or shorter if needed to fit a bigint with the bucket id.
    """

    tables: int
    buckets: int

    @property
    def partitions(self) -> int:
        return self.tables * self.buckets

    @property
    def key_bits(self) -> int:
        return min(_KEY_BITS, 63 - self.partitions.bit_length())

    def keys(self, table_idx: int, hashes: np.ndarray) -> np.ndarray:
        """Encode each hash with its bucket id in the high bits and its key in the low bits."""
        key_space = self.buckets << self.key_bits
        return (hashes % key_space + table_idx * key_space).view(np.int64)

    def runs(self, block_id: int, keys: np.ndarray) -> pa.RecordBatch:
        """Count a block's keys for one table and group them into one run per bucket."""
        keys, counts = np.unique(keys, return_counts=True)
        buckets = keys >> self.key_bits
        local_keys = keys & ((1 << self.key_bits) - 1)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))

        def split_by_bucket(values: np.ndarray, dtype: type) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.append(starts, len(keys)), values.astype(dtype)
            )

        return pa.record_batch(
            {
                "block": np.full(len(starts), block_id),
                "bucket": buckets[starts].astype(np.int32),
                "highs": split_by_bucket(local_keys >> _LOW_BITS, np.int16),
                "lows": split_by_bucket(local_keys, np.int32),
                "uses": split_by_bucket(counts, np.int32),
            }
        )

    def counts_of(
        self, table_idx: int, distinct_keys: np.ndarray, lookup_results: pa.Table
    ) -> np.ndarray:
        """Return the counts for a block's sorted ``distinct_keys`` in one table, 0 if unmatched."""
        table_results = lookup_results.filter(
            lookup_results["bucket"].to_numpy() // self.buckets == table_idx
        )
        starts = np.searchsorted(
            distinct_keys >> self.key_bits, table_results["bucket"].to_numpy()
        )
        counts = np.zeros(len(distinct_keys), np.int64)
        for start, packed_deltas, packed_counts in zip(
            starts, table_results["places"], table_results["counts"]
        ):
            counts[start + np.cumsum(unpack_integers(packed_deltas))] = unpack_integers(
                packed_counts
            )
        return counts


def explode_runs(runs: DataFrame, layout: BucketLayout) -> DataFrame:
    """Partition runs by bucket and explode them to one row per ``key``.

    ``place`` is the key's index in its run, and ``uses`` is its count within the block.
    """
    position = F.col("place")
    high_bits = F.shiftleft(F.col("highs")[position].cast("bigint"), _LOW_BITS)
    key = high_bits + F.col("low").cast("bigint").bitwiseAND((1 << _LOW_BITS) - 1)
    return (
        runs.repartitionById(layout.partitions, "bucket")
        .select("*", F.posexplode("lows").alias("place", "low"))
        .select(
            "bucket",
            key.alias("key"),
            "block",
            "place",
            F.col("uses")[position].alias("uses"),
        )
    )


def build_count_table(keys: DataFrame) -> DataFrame:
    """Aggregate exploded keys to ``bucket, key, count``; ``shared`` flags keys in several blocks."""
    return keys.groupBy("bucket", "key").agg(
        F.sum("uses").alias("count"), (F.min("block") < F.max("block")).alias("shared")
    )


def join_to_table(
    keys: DataFrame, count_table: DataFrame, layout: BucketLayout
) -> DataFrame:
    """Look up keys in a stored count table, returning results for ``BucketLayout.counts_of``."""
    counts = count_table.repartitionById(layout.partitions, "bucket")
    return _lookup_counts(keys, counts, F.col("count"))


def join_to_other_blocks(keys: DataFrame) -> DataFrame:
    """Look up each key's count in all other blocks. Both sides of the join reuse one shuffle."""
    return _lookup_counts(
        keys, build_count_table(keys).filter("shared"), F.col("count") - F.col("uses")
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since most planes are nearly constant."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])


def unpack_integers(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.stack(planes, axis=1).view("<i8").ravel()


def _lookup_counts(keys: DataFrame, counts: DataFrame, count_col: Column) -> DataFrame:
    # Bucket size is bounded, so each partition of the count table fits in a task's memory.
    return (
        keys.join(counts.hint("shuffle_hash"), ["bucket", "key"])
        .groupBy("block", "bucket")
        .agg(
            F.collect_list("place").alias("places"),
            F.collect_list(count_col).alias("counts"),
        )
        .mapInArrow(_pack_lookup_results, _LOOKUP_RESULT_SCHEMA)
    )


def _pack_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        packed = {
            "block": batch["block"],
            "bucket": batch["bucket"],
            "places": [],
            "counts": [],
        }
        for position_list, counts in zip(batch["places"], batch["counts"]):
            positions = position_list.values.to_numpy()
            sort_order = np.argsort(positions, kind="stable")
            packed["places"].append(pack(np.diff(positions[sort_order], prepend=0)))
            packed["counts"].append(pack(counts.values.to_numpy()[sort_order]))
        yield pa.record_batch(packed)
