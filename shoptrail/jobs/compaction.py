"""Compact a table's many small files into a few, Z-ordered for lookups by several columns.

The table is a folder of versions, see ``files.write_version``. A compaction writes a new version,
which is committed only after its files are verified to contain exactly the old rows. The old files
remain for active readers, and ``files.outdated_versions`` lists them for the owner's retention job.

New rows are appended as deltas ("deliveries"), each a small versioned table nested in the current
version. Deltas can be compacted individually, at a cost proportional to their size rather than the
table's, and the next full compaction merges them in. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.columns import quoted
from shoptrail.operators.digests import digest, table_digest
from shoptrail.operators.z_order import CELLS_PER_FILE, z_ordered

MAX_FILES = 32
MIN_ROW_GROUP_ROWS = 1000

# Spark ignores names that begin with an underscore when listing data files.
_LAYOUT = "_layout.json"
_INDEX = "_index"
_DELIVERIES = "_deliveries"


class CompactionError(RuntimeError):
    """The compacted files do not match the source rows. The table is left unchanged."""


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with schema merging; by default Spark infers the schema from a single file."""
    return spark.read.option("mergeSchema", True).parquet(path)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table and its deltas. Columns missing from a file are null in its rows."""
    return _union_by_name(
        _read_part(spark, part) for part in _list_parts(spark, folder)
    )


def deliver(rows: DataFrame, folder: str, delta_name: str) -> None:
    """Atomically append rows as a delta, unless ``delta_name`` has already been appended.

    A delta may add or omit columns, but must not change the type of an existing column.
    """
    if not re.fullmatch(r"[0-9A-Za-z][0-9A-Za-z_.-]*", delta_name):
        raise ValueError(
            f"{delta_name!r} is no plain name for a delivery, such as 2016-10-18"
        )
    spark = rows.sparkSession
    current_path = _current_version(spark, folder)
    if delta_name in _layout(spark, current_path).get("deliveries", ()):
        return
    table_types = {
        column.lower(): dtype for column, dtype in read(spark, folder).dtypes
    }
    mismatched = [
        column
        for column, dtype in rows.dtypes
        if table_types.get(column.lower(), dtype) != dtype
    ]
    if mismatched:
        raise ValueError(f"{folder} has other types for {', '.join(mismatched)}")
    files.write_once(
        spark, f"{current_path}/{_DELIVERIES}/{delta_name}", rows.write.parquet
    )


def compact(
    spark: SparkSession, folder: str, keys: Sequence[str], max_files: int = MAX_FILES
) -> None:
    """Z-order the table into at most ``max_files``, unless it has this layout and no deltas."""
    if not keys or max_files < 1:
        raise ValueError("a compaction needs a lookup column and at least one file")
    parts = _list_parts(spark, folder)
    layout = {"keys": list(keys), "max_files": max_files}
    current_path = parts[0]
    stored_layout = _layout(spark, parts[0])
    if parts == [current_path] and layout.items() <= stored_layout.items():
        return
    layout["deliveries"] = [
        *stored_layout.get("deliveries", ()),
        *_deliveries(spark, current_path),
    ]
    rows = _union_by_name(_read_part(spark, part) for part in parts)
    expected_digest = table_digest(rows)
    row_count = expected_digest[0] or 0
    row_group_rows = max(
        math.ceil(row_count / max_files / CELLS_PER_FILE), MIN_ROW_GROUP_ROWS
    )

    def write_and_verify(path: str) -> None:
        clustered = z_ordered(rows, keys, max_files, row_count)
        clustered.write.option("parquet.block.row.count.limit", row_group_rows).parquet(
            path
        )
        written = spark.read.parquet(path)
        bounds = [
            _aggregate_per_key(keys, F.min).alias("low"),
            _aggregate_per_key(keys, F.max).alias("high"),
        ]
        index = written.groupBy("_metadata.file_name").agg(*bounds, *digest(written))
        index.write.parquet(f"{path}/{_INDEX}/files")
        if (
            _index(spark, path).agg(*map(F.sum, expected_digest.asDict())).first()
            != expected_digest
        ):
            raise CompactionError(f"{path} differs from {current_path}")
        if _list_parts(spark, folder) != parts:
            raise CompactionError(f"{folder} was changed while it was being compacted")
        files.create_text(spark, f"{path}/{_LAYOUT}", json.dumps(layout))

    files.write_version(spark, folder, write_and_verify)


def compact_deltas(spark: SparkSession, folder: str) -> None:
    """Compact each delta by the table's keys, with a file count proportional to its size."""
    current_path = _current_version(spark, folder)
    if not (layout := _layout(spark, current_path)):
        raise ValueError(
            f"{folder} has no arrangement yet; compact it as a whole first"
        )
    table_bytes = files.size_in_bytes(spark, current_path)
    for delta_name, delta_path in _deliveries(spark, current_path).items():
        if not _layout(spark, delta_path):
            size_ratio = files.size_in_bytes(spark, delta_path) / table_bytes
            num_files = math.ceil(size_ratio * layout["max_files"])
            compact(
                spark,
                f"{current_path}/{_DELIVERIES}/{delta_name}",
                layout["keys"],
                num_files,
            )


def lookup_rows(
    spark: SparkSession, folder: str, column: str, value: object
) -> DataFrame:
    """Return the rows where ``column`` equals ``value``.

    For a lookup column, files whose min/max range excludes the value are skipped. Within the
    remaining files, and for any other reader, Parquet's own statistics prune row groups.
    """
    candidates = _union_by_name(
        _lookup_in_part(spark, part, column, value)
        for part in _list_parts(spark, folder)
    )
    return candidates.filter(F.col(quoted(column)) == value)


def _lookup_in_part(
    spark: SparkSession, path: str, column: str, value: object
) -> DataFrame:
    """Read only the files of a part (the base version or a delta) that may contain the value."""
    rows = _read_part(spark, path)
    if column in _layout(spark, path).get("keys", ()):
        in_range = F.lit(value).between(F.col("low")[column], F.col("high")[column])
        file_names = _index(spark, path).filter(in_range).select("file_name").collect()
        file_paths = [f"{path}/{name}" for (name,) in file_names]
        rows = (
            spark.read.schema(rows.schema).parquet(*file_paths)
            if file_paths
            else rows.limit(0)
        )
    return rows


def _list_parts(spark: SparkSession, folder: str) -> list[str]:
    current_path = _current_version(spark, folder)
    return [current_path, *_deliveries(spark, current_path).values()]


def _deliveries(spark: SparkSession, path: str) -> dict[str, str]:
    """Map the name of each committed delta of a version to its path."""
    names = sorted(files.list_names(spark, f"{path}/{_DELIVERIES}"))
    parts = {
        name: files.latest_version(spark, f"{path}/{_DELIVERIES}/{name}")
        for name in names
    }
    return {name: part for name, part in parts.items() if part}


def _read_part(spark: SparkSession, path: str) -> DataFrame:
    """Read a part. Compacted files all share one schema, so they need no schema merging."""
    return (
        spark.read.parquet(path)
        if _layout(spark, path)
        else read_with_merged_schema(spark, path)
    )


def _union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def _current_version(spark: SparkSession, folder: str) -> str:
    if not (path := files.latest_version(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no stored table")
    return path


def _layout(spark: SparkSession, path: str) -> dict:
    layout_path = f"{path}/{_LAYOUT}"
    return (
        json.loads(files.read_text(spark, layout_path))
        if files.exists(spark, layout_path)
        else {}
    )


def _index(spark: SparkSession, path: str) -> DataFrame:
    """Read the file index: each file's digest and ``low``/``high`` bounds of the lookup columns."""
    return spark.read.parquet(f"{path}/{_INDEX}/files")


def _aggregate_per_key(keys: Sequence[str], agg_func) -> Column:
    return F.struct(*[agg_func(quoted(key)).alias(key) for key in keys])
