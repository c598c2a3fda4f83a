"""Compare tables as multisets of rows, using digests independent of row order and partitioning.

A digest is the row count plus two sums of 64-bit row hashes. It detects accidental differences,
but does not resist deliberate collisions. Null equals null, and NaN equals NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.functions.columns import quoted
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize, materialize_with_metrics

ROWS_PER_BUCKET = 1024

_BUCKET, _IS_NEW = "_bucket", "_is_new"
_LOSSLESS_JSON_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
)


def row_hash(df: DataFrame, seed: Column) -> Column:
    """Return a null-aware hash of all columns. Spark's hash skips nulls, including nested ones."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value = F.col(quoted(name))
        is_nested = dtype.startswith(("array", "map", "struct", "variant"))
        hash_inputs += [
            value.isNull(),
            F.to_json(value, _LOSSLESS_JSON_OPTIONS) if is_nested else value,
        ]
    return F.xxhash64(seed, *hash_inputs)


def digest(df: DataFrame, sign: Column | None = None) -> list[Column]:
    """Return the digest aggregates for the columns of ``df``, weighting each row by ``sign``."""
    sign = F.lit(1) if sign is None else sign
    terms = [
        F.lit(1),
        *[row_hash(df, F.lit(seed)).cast("decimal(19)") for seed in (1, 2)],
    ]
    return [
        F.sum(sign * term).alias(f"digest_{index}") for index, term in enumerate(terms)
    ]


def table_digest(df: DataFrame) -> Row:
    return df.agg(*digest(df)).first()


def get_mismatched_bucket_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return both tables' rows from the buckets whose digests differ, flagged with ``_is_new``.

    Buckets are ranges of the integer ``key``. When keys increase over time, files and changes both
    cluster in a few ranges, so little data is shuffled and the second scan skips the other files.
    """
    combined_df = old_df.withColumn(_IS_NEW, F.lit(False)).unionByName(
        new_df.withColumn(_IS_NEW, F.lit(True))
    )
    bucket_bits = _bucket_bits(combined_df, key, 2 * rows_per_bucket)
    key_col = F.col(key).cast("bigint")
    combined_df = combined_df.withColumn(
        _BUCKET, F.coalesce(F.shiftright(key_col, bucket_bits), F.lit(0))
    )
    digest_deltas = digest(old_df, F.when(F.col(_IS_NEW), 1).otherwise(-1))
    mismatched_buckets, key_range = materialize_with_metrics(
        combined_df.groupBy(_BUCKET)
        .agg(
            F.array(*digest_deltas).alias("balance"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .filter(F.exists("balance", lambda delta: delta != 0)),
        low=F.min("low"),
        high=F.max("high"),
    )
    in_range_df = combined_df.filter(
        F.col(key).between(key_range["low"], key_range["high"]) | F.col(key).isNull()
    )
    return skew_join(
        in_range_df,
        mismatched_buckets.select(_BUCKET),
        HotKeys(in_range_df, _BUCKET),
        "left_semi",
    )


def diff_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return each distinct row whose count differs, with ``old_rows, new_rows, change``.

    ``change`` is ``added`` if the row's key is only in the new table and ``removed`` if it is only
    in the old one. Otherwise it is ``repeats`` if both tables contain the row, else ``changed``.
    """
    row_counts = materialize(
        get_mismatched_bucket_rows(old_df, new_df, key, rows_per_bucket)
        .groupBy(*map(quoted, old_df.columns))
        .agg(
            F.count_if(~F.col(_IS_NEW)).alias("old_rows"),
            F.count_if(_IS_NEW).alias("new_rows"),
        )
        .withColumn("_key", F.struct(key))
    )
    in_old = F.col("old_rows") > 0
    in_new = F.col("new_rows") > 0
    key_change_type = F.when(~F.bool_or(in_old), "added").when(
        ~F.bool_or(in_new), "removed"
    )
    key_changes = materialize(
        row_counts.groupBy("_key").agg(key_change_type.alias("change")).dropna()
    )
    mismatched_df = row_counts.filter("old_rows <> new_rows")
    change_type = F.coalesce(
        "change", F.when(in_old & in_new, "repeats").otherwise("changed")
    )
    return skew_join(
        mismatched_df, key_changes, HotKeys(mismatched_df, "_key"), "left"
    ).select(
        *map(quoted, old_df.columns),
        "old_rows",
        "new_rows",
        change_type.alias("change"),
    )


def _bucket_bits(df: DataFrame, key: str, target_rows: int) -> int:
    """Return the bit width of a key range with about ``target_rows`` rows, allowing for key gaps."""
    quartiles, row_count = df.agg(
        F.percentile_approx(key, [0.25, 0.75], 100), F.count(key)
    ).first()
    avg_key_gap = (quartiles[1] - quartiles[0]) / (row_count / 2) if row_count else 0
    return min(round(math.log2(max(avg_key_gap * target_rows, 1))), 63)
