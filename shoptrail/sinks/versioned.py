"""A versioned Parquet table with atomic updates.

Merges and streaming jobs read a table and write it back. Overwriting in place would lose data if
the job failed midway, so each update writes its changed partitions to a new directory and then
commits a small manifest listing the directories that now make up the table::

    <path>/data/<update>/part=<n>/*.parquet
    <path>/versions/<version>.json

Only one writer at a time is supported. Files are never deleted; see ``unused_folders``.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.sources.schemas import conform_to_schema, create_empty_df

SINGLE_PARTITION_EXPR = "0"
KEY_SHARDS_SETTING = "spark.shoptrail.table.keyShards"
PARTITIONS_PER_DAY = 256
_MAX_FOLDERS_PER_PART = 32
_MIN_DIR_BYTES = 4096
_WRITE_PARALLELISM = 8

CombineFn = Callable[[DataFrame], DataFrame]


def partition_by_days(column: str, days: int = 1) -> str:
    """Return a partition expression that groups dates or timestamps into ranges of ``days``."""
    return f"floor(unix_date(to_date({column})) / {days})"


def partition_by_key(spark: SparkSession, column: str) -> str:
    """Return a hash partition expression. The default shard count scales with cluster size."""
    default_shards = max(4, spark.sparkContext.defaultParallelism // 8)
    num_shards = int(spark.conf.get(KEY_SHARDS_SETTING, str(default_shards)))
    return f"pmod(xxhash64({column}), {min(num_shards, PARTITIONS_PER_DAY)})"


def partition_by_day_and_key(
    spark: SparkSession, time_column: str, key_column: str
) -> str:
    """Apply ``partition_by_key`` within each day, so updating a few keys rewrites little data."""
    return f"{partition_by_days(time_column)} * {PARTITIONS_PER_DAY} + {partition_by_key(spark, key_column)}"


def partition_by_id_range(
    column: str, range_size: int = 2**24, parts: int = 1024
) -> str:
    """Return an expression that maps contiguous id ranges to at most ``parts`` partitions."""
    return f"pmod({column} div {range_size}, {parts})"


class VersionedTable:
    """A table partitioned by ``part_rule``, a SQL expression that returns a non-null integer.

    Choose the expression so that each update touches few partitions; it is fixed at the first
    commit. An update may include metadata in ``notes``, such as the last micro-batch applied.
    Notes are committed atomically with the data and persist until overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part_rule: str = SINGLE_PARTITION_EXPR,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        names = files.list_names(spark, f"{path}/versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        manifest_path = self._version_file(self.version)
        manifest = json.loads(files.read_text(spark, manifest_path)) if versions else {}
        self.part_rule = manifest.get("part_rule", part_rule)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._updates: dict[int, list[str]] = {
            int(p): u for p, u in manifest.get("parts", {}).items()
        }

    @property
    def parts(self) -> list[int]:
        return list(self._updates)

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) as of this instance's last known version."""
        return self._read_folders(
            self._folders(self._updates if parts is None else set(parts))
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partitions that ``rows`` map to."""
        return [row[0] for row in rows.selectExpr(self.part_rule).distinct().collect()]

    def replace(self, parts: Collection[int], rows: DataFrame, **notes: Any) -> None:
        """Atomically drop the existing rows in ``parts`` and add ``rows``."""
        self._update(rows, self._folders(set(parts)), len(parts), notes)

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(self._updates, rows, **notes)

    def append(
        self, rows: DataFrame, combine_fn: CombineFn | None = None, **notes: Any
    ) -> None:
        """Append ``rows`` and compact partitions fragmented by earlier appends.

        Directories are compacted only if their total size is at least twice the largest, so a row
        is rewritten O(log n) times. ``combine_fn`` may drop superseded rows during compaction.
        """
        fragmented_parts = [
            p
            for p, update_ids in self._updates.items()
            if len(update_ids) >= _MAX_FOLDERS_PER_PART
        ]
        dirs_to_compact = [
            part_dir
            for part in fragmented_parts
            for part_dir in self._of_like_size(part)
        ]
        existing_df = self._read_folders(dirs_to_compact)
        compacted_df = (
            conform_to_schema(combine_fn(existing_df), self.schema)
            if combine_fn
            else existing_df
        )
        self._update(
            conform_to_schema(rows, self.schema).union(compacted_df),
            dirs_to_compact,
            len(fragmented_parts),
            notes,
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], **notes: Any) -> None:
        """Upsert ``rows`` by ``keys``. A key must always map to the same partition."""
        parts = self.parts_of(rows)
        unchanged_df = self.read(parts).join(rows, list(keys), "left_anti")
        self.replace(
            parts,
            unchanged_df.unionByName(conform_to_schema(rows, self.schema)),
            **notes,
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed updates, for a retention job."""
        all_dirs = {
            f"{self.path}/data/{update_id}/part={part}"
            for update_id in files.list_names(self.spark, f"{self.path}/data")
            for part in self._parts_in(update_id)
        }
        return sorted(all_dirs - set(self._folders(self._updates)))

    def _update(
        self, rows: DataFrame, replaced_dirs: Collection[str], parts: int, notes: dict
    ) -> None:
        """Commit ``rows``, spanning about ``parts`` partitions, in place of ``replaced_dirs``."""
        new_update_id = f"{self.version + 1}-{uuid.uuid4().hex}"
        # Salting lets several tasks write one partition. Rebalancing evens out the task sizes.
        salt = F.spark_partition_id() % max(1, _WRITE_PARALLELISM // max(1, parts))
        shuffle_keys = {"part": F.expr(self.part_rule), "lane": salt}
        rebalanced_df = (
            conform_to_schema(rows, self.schema)
            .withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
        )
        rebalanced_df.drop("lane").write.partitionBy("part").parquet(
            f"{self.path}/data/{new_update_id}"
        )

        updates = defaultdict(list)
        replaced_dirs = set(replaced_dirs)
        existing_entries = [
            (part, old_id)
            for part, update_ids in self._updates.items()
            for old_id in update_ids
        ]
        for part, update_id in [
            *existing_entries,
            *((part, new_update_id) for part in self._parts_in(new_update_id)),
        ]:
            if self._folder(part, update_id) not in replaced_dirs:
                updates[part].append(update_id)
        notes = {**self.notes, **notes}
        manifest = json.dumps(
            {"parts": updates, "notes": notes, "part_rule": self.part_rule}
        )
        files.create_text(self.spark, self._version_file(self.version + 1), manifest)
        self.version, self._updates, self.notes = self.version + 1, dict(updates), notes

    def _of_like_size(self, part: int) -> list[str]:
        """Select a partition's directories for size-tiered compaction.

        Takes as many of the smallest as possible, such that their total size is at least twice
        that of the largest one selected.
        """
        sizes = {
            part_dir: max(files.size_in_bytes(self.spark, part_dir), _MIN_DIR_BYTES)
            for part_dir in self._folders([part])
        }
        candidate_dirs = sorted(sizes, key=sizes.get)
        while (
            candidate_dirs
            and sum(map(sizes.get, candidate_dirs)) < 2 * sizes[candidate_dirs[-1]]
        ):
            candidate_dirs.pop()
        return candidate_dirs

    def _read_folders(self, part_dirs: Sequence[str]) -> DataFrame:
        if not part_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*part_dirs)

    def _folders(self, parts: Collection[int]) -> list[str]:
        return [
            self._folder(part, update_id)
            for part in parts
            for update_id in self._updates.get(part, [])
        ]

    def _folder(self, part: int, update_id: str) -> str:
        return f"{self.path}/data/{update_id}/part={part}"

    def _parts_in(self, update_id: str) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/data/{update_id}")
        return [
            int(name.removeprefix("part="))
            for name in names
            if name.startswith("part=")
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"
