"""Hot key detection, plus salted joins and counts for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName
from shoptrail.runtime import can_broadcast, get_shuffle_partitions

# Keys below this row count are cheap for a single task, regardless of their share of the table.
MIN_HOT_ROWS_SETTING = "spark.shoptrail.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 25_000
MAX_BROADCAST_ROWS = 500_000
# Target rows per task for operations that sort their input or keep state for most rows.
TASK_ROWS_SETTING = "spark.shoptrail.task.rows"
DEFAULT_TASK_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALT = "_salt"


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for each task's rows to fit in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


class HotKeys:
    """Detect values of ``columns`` in ``rows`` that have too many rows for a single task.

    Detection is lazy and cached. The detected keys affect only how work is distributed, never the
    query results.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        self.rows = rows
        self.columns = columns

    @property
    def hashes(self) -> list[int]:
        """Hashes of keys estimated by sampling to fill over half an average shuffle partition.

        This threshold caps the number of hot keys at twice the partition count, at any data size.
        """
        return self._sampled[0]

    @property
    def row_estimate(self) -> int:
        """Total row count across all keys, estimated from the same sample."""
        return self._sampled[1]

    @cached_property
    def _sampled(self) -> tuple[list[int], int]:
        spark = self.rows.sparkSession
        min_rows = get_min_hot_rows(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        max_hot_keys = 2 * get_shuffle_partitions(spark)
        top_keys = (
            self.rows.sample(fraction, seed=0)
            .select(F.xxhash64(*self.columns).alias("key"))
            .rollup("key")
            .count()
            .orderBy(F.desc("count"), "key")
            .limit(max_hot_keys + 1)
        )
        counts = dict(top_keys.collect())
        total = counts.pop(None, 0)
        threshold = max(total / max_hot_keys, min_rows * fraction)
        return [key for key, count in counts.items() if count >= threshold], round(
            total / fraction
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a hot key predicate that also works on tables with different key column types."""
        schema = self.rows.schema.toNullable()
        keys = [F.col(name).try_cast(schema[name].dataType) for name in self.columns]
        return F.xxhash64(*keys).isin(self.hashes)


def top_keys_by_count(rows: DataFrame, key: str, k: int = 1) -> DataFrame:
    """Return ``key, count`` for the top ``k`` non-null keys, breaking ties by ascending key."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), key).limit(k)


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a guaranteed upper bound on the row count, is small."""
    return F.broadcast(rows) if max_rows <= MAX_BROADCAST_ROWS else rows


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``.

    Spark never increases the shuffle partition count, and coalesces partitions by compressed size
    down to one per core. Inputs small enough for that behaviour are returned unchanged.
    """
    spark = rows.sparkSession
    tasks = required_task_count(spark, row_count)
    shuffle_partitions = get_shuffle_partitions(spark)
    if tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows
    return rows.repartition(max(tasks, shuffle_partitions), *keys)


def salt(spread_by: Sequence[ColumnOrName], salts: int) -> Column:
    """Hash the columns to a salt in ``[0, salts)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
    only: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join, distributing each key over up to ``salts`` tasks.

    Dimension rows are replicated once per salt; the default salt count is enough to reach every
    partition. If ``only``, a predicate on the join keys, is given, just the matching keys are
    salted and replicated. The rest pass through the same join unsalted.

    Fact rows are salted by partition ID, which distributes even exact duplicates and is stable
    across task retries. ``spread_by`` columns also vary the salt within a partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the dimension's copies")
    if how in ("inner", "left_semi"):
        facts = facts.dropna(subset=list(join_keys))
    salts = salts or 4 * get_shuffle_partitions(facts.sparkSession)
    should_salt = F.lit(True) if only is None else only
    fact_salt = salt([F.spark_partition_id(), *spread_by], salts)
    left = facts.withColumn(_SALT, F.when(should_salt, fact_salt).otherwise(0))
    max_salt = F.when(should_salt, salts - 1).otherwise(0)
    right = dimension.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))
    return left.join(right, [*join_keys, _SALT], how).drop(_SALT)


def split_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot: HotKeys,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join on ``hot.columns``, salting only the hot keys. Use a plain join if there are none."""
    if not hot:
        return facts.join(dimension, list(hot.columns), how)
    return salted_join(
        facts, dimension, hot.columns, how, only=hot.matches(), spread_by=spread_by
    )


def skew_join(
    facts: DataFrame, dimension: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the dimension is small enough, falling back to ``split_join``."""
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(hot.columns), how)
    return split_join(facts, dimension, hot, how)


def salt_keys(rows: DataFrame, key: str, salts: int = 10) -> DataFrame:
    """Add ``salted_key``, formatted as ``<salt>_<key>``, for storing or exporting salted tables.

    The salt is a hash of the row and its partition ID, so exact duplicates in different partitions
    can get different salts, and a retried task produces the same salts regardless of read order.
    """
    prefix = salt([F.spark_partition_id(), *rows.columns], salts).cast("string")
    return rows.withColumn(
        "salted_key", F.concat(prefix, F.lit("_"), F.col(key).cast("string"))
    )


def unsalt_keys(rows: DataFrame, key: str) -> DataFrame:
    """Restore ``key`` as a string from ``salted_key``, preserving underscores in the key itself."""
    return rows.withColumn(key, F.regexp_replace("salted_key", r"\A\d+_", ""))


def count_salted(rows: DataFrame, key: str, salts: int = 10) -> DataFrame:
    """Return partial counts as ``salted_key, count``, the first stage of a two-stage count."""
    return salt_keys(rows, key, salts).groupBy("salted_key").count()


def merge_salted_counts(partial_counts: DataFrame, key: str) -> DataFrame:
    """Merge partial counts into a total ``count`` per key, with salt distribution metrics."""
    return (
        unsalt_keys(partial_counts, key)
        .groupBy(key)
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("salts_used"),
            F.max("count").alias("largest_salt_rows"),
        )
    )
