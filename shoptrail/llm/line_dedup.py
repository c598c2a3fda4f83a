"""Cross-document line deduplication using a sharded minimal perfect hash index.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. Each index shard maps
the 128-bit hashes of its keys to slots in three arrays: a fingerprint for rejecting keys that are
not indexed, the key's document frequency, and the smallest id of a document containing it.

An index within ``max_broadcast_bytes`` is broadcast and probed without shuffling any text. For a
larger index, the line hashes are shuffled to their shards. Both strategies give the same results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.llm.arrays import deserialize_arrays, serialize_arrays
from shoptrail.llm.blocks import skewed_left_join, salt_large_groups
from shoptrail.llm.perfect_hash import PerfectHash
from shoptrail.llm.shared import BroadcastValue
from shoptrail.llm.texts import (
    ROW_KEY_TYPE,
    doc_id,
    apply_text_udf,
    row_key,
    unique_column_name,
    sanitized_text,
)
from shoptrail.runtime import materialize, materialize_with_metrics

MIN_LENGTH = 10
MIN_DOCUMENTS = 2
KEYS_PER_SHARD = 100_000
PROBES_PER_TASK = 500_000
MAX_BROADCAST_BYTES = 64 << 20

_SHARD = "shard bigint, content binary"
_REPEAT = "line int, first_doc bigint"


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of line keys. ``table`` has one ``shard, content`` row per non-empty shard."""

    table: DataFrame
    shards: int
    size_in_bytes: int
    min_length: int
    min_documents: int

    def save(self, folder: str) -> None:
        """Save the index for reuse on later crawls. ``folder`` must not already contain one."""
        self.table.write.parquet(f"{folder}/shards")
        metadata = {
            name: value for name, value in vars(self).items() if name != "table"
        }
        files.create_text(
            self.table.sparkSession, f"{folder}/index.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        metadata = json.loads(files.read_text(spark, f"{folder}/index.json"))
        return cls(spark.read.schema(_SHARD).parquet(f"{folder}/shards"), **metadata)


def build_index(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Index the distinct keys of at least ``min_length`` code points, using about 20 bytes per key.

    Keys in fewer than ``min_documents`` documents are not stored, since the fingerprint check
    rejects them. Rows with the same id count as one document; rows with a null id are not counted.
    """
    keys, metrics = materialize_with_metrics(
        docs.select(doc_id(), F.inline(_line_hashes(min_length)))
        .groupBy("key", "fingerprint")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            F.min("doc_id").alias("first_doc"),
        )
        .filter(F.col("documents") >= max(min_documents, 1)),
        count=F.count("*"),
    )
    num_shards = max(1, math.ceil(metrics["count"] / keys_per_shard))
    table, metrics = materialize_with_metrics(
        keys.withColumn("shard", F.pmod("key", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD),
        size=F.sum(F.octet_length("content")),
    )
    return LineIndex(table, num_shards, metrics["size"] or 0, min_length, min_documents)


def dedup_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines and return ``doc_id, text, n_lines, dropped_lines`` for every row.

    A line whose key occurs in at least ``min_documents`` documents (default: the index's minimum)
    is removed from all but the key's first document. Line numbers are zero-based, and a null or
    empty text counts as one empty line. Duplicate rows get the same result, and a row with a null
    id is never a key's first document. Empty input returns no rows.
    """
    docs = docs.select(doc_id(), "text")
    flagged = _with_dropped_lines(
        docs, "dropped_lines", index, min_documents, max_broadcast_bytes
    )
    return flagged.select(
        "doc_id",
        _remove_lines("dropped_lines").alias("text"),
        F.size(F.split(sanitized_text(), "\n")).cast("bigint").alias("n_lines"),
        "dropped_lines",
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with ``text`` deduplicated as in ``dedup_lines``. Null text stays null."""
    dropped_col = unique_column_name(docs, "dropped")
    flagged = _with_dropped_lines(
        docs, dropped_col, index, min_documents, max_broadcast_bytes
    )
    text = F.when(F.col("text").isNotNull(), _remove_lines(dropped_col))
    return flagged.withColumn("text", text).drop(dropped_col)


def _with_dropped_lines(
    docs: DataFrame,
    output_col: str,
    index: LineIndex,
    min_documents: int | None,
    max_bytes: int,
) -> DataFrame:
    """Add ``output_col`` with the sorted line numbers to remove from each row."""
    min_documents = min_documents or index.min_documents
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index knows only lines in {index.min_documents} documents or more"
        )
    if index.size_in_bytes <= max_bytes:
        probed = docs.withColumn(output_col, _probe_broadcast(index, min_documents))
    else:
        key_col = unique_column_name(docs, "row")
        matches = _probe_partitioned(docs, index, min_documents).toDF(
            key_col, output_col
        )
        probed = skewed_left_join(
            docs.withColumn(key_col, row_key()), matches, key_col
        ).drop(key_col)
    duplicates = F.filter(
        output_col, lambda hit: ~hit.first_doc.eqNullSafe(F.col("doc_id"))
    )
    return probed.withColumn(output_col, F.coalesce(duplicates["line"], F.array()))


def _remove_lines(dropped_col: str) -> Column:
    lines = F.split(sanitized_text(), "\n")
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped_col)
    # Bind the array to a lambda argument so the text is split once rather than once per line.
    retained = F.transform(
        F.array(lines), lambda arr: F.transform(keep_indices, lambda i: arr[i])
    )
    return F.when(F.size(dropped_col) > 0, F.array_join(retained[0], "\n")).otherwise(
        sanitized_text()
    )


def _probe_broadcast(index: LineIndex, min_documents: int) -> Column:
    shards_by_id = {row.shard: _Shard(row.content) for row in index.table.collect()}
    broadcast_shards = BroadcastValue(index.table.sparkSession, shards_by_id)
    num_shards = index.shards
    min_length = index.min_length

    def probe(texts: pa.Array) -> pa.Array:
        offsets, line_numbers, hashes = _hash_lines(texts, min_length)
        doc_counts, first_doc = np.zeros((2, len(line_numbers)), np.int64)
        shard_ids = hashes[:, 0] % num_shards
        for shard_id, shard in broadcast_shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            doc_counts[indices], first_doc[indices] = shard.probe(hashes[indices])
        matches = np.flatnonzero(doc_counts >= min_documents)
        return _to_struct_lists(
            np.searchsorted(matches, offsets),
            line=line_numbers[matches],
            first_doc=first_doc[matches],
        )

    return apply_text_udf(probe, f"array<struct<{_REPEAT}>>")


def _probe_partitioned(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the repeated lines for each ``row_key``. Hot shards are replicated across tasks."""

    def probe(probes: pa.Table, shard: pa.Table) -> pa.Table:
        doc_counts, first_doc = np.zeros((2, len(probes)), np.int64)
        if len(shard):
            doc_counts, first_doc = _Shard(shard["content"][0].as_py()).probe(
                _stack_hashes(probes)
            )
        results = probes.select(["row", "line"]).append_column(
            "first_doc", pa.array(first_doc)
        )
        return results.filter(doc_counts >= min_documents)

    hashes = docs.select(
        row_key().alias("row"), F.inline(_line_hashes(index.min_length))
    )
    sharded = materialize(hashes).withColumn(
        "shard", F.pmod("key", F.lit(index.shards))
    )
    probes = salt_large_groups(sharded, ["shard"], "row", PROBES_PER_TASK)
    replicas = materialize(probes.select("shard", "part").distinct()).join(
        index.table, "shard"
    )
    return (
        probes.groupBy("shard", "part")
        .cogroup(replicas.groupBy("shard", "part"))
        .applyInArrow(probe, f"row {ROW_KEY_TYPE}, {_REPEAT}")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("line", "first_doc"))))
    )


class _Shard:
    def __init__(self, content: bytes):
        words, level_starts, self.fingerprints, self.documents, self.first_docs = (
            deserialize_arrays(content)
        )
        self.hash = PerfectHash(words, level_starts)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's document count (0 if it is not indexed) and first document id."""
        slots = self.hash.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return np.where(is_indexed, self.documents[slots], 0), self.first_docs[slots]


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _stack_hashes(keys).view(np.uint64)
    perfect_hash = PerfectHash.build(hashes)
    keys = keys.take(np.argsort(perfect_hash.slots(hashes)))
    doc_counts = np.minimum(keys["documents"].to_numpy(), 2**32 - 1).astype(np.uint32)
    arrays = [keys["fingerprint"].to_numpy(), doc_counts, keys["first_doc"].to_numpy()]
    content = serialize_arrays([perfect_hash.words, perfect_hash.level_starts, *arrays])
    return pa.table({"shard": keys["shard"][:1], "content": [content]})


def _stack_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["key"].to_numpy(), rows["fingerprint"].to_numpy()])


def _line_hashes(min_length: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        offsets, line_numbers, hashes = _hash_lines(texts, min_length)
        return _to_struct_lists(
            offsets, line=line_numbers, key=hashes[:, 0], fingerprint=hashes[:, 1]
        )

    return apply_text_udf(
        hash_batch, "array<struct<line int, key bigint, fingerprint bigint>>"
    )


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return per-text offsets, line numbers and hashes for lines whose keys meet ``min_length``."""
    offsets = [0]
    line_numbers = []
    digests = bytearray()
    for text in texts.cast(pa.large_binary()).to_pylist():
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                line_numbers.append(line_number)
                digests += xxhash.xxh3_128_digest(key)
        offsets.append(len(line_numbers))
    return (
        offsets,
        np.array(line_numbers, np.int32),
        np.frombuffer(digests, "<i8").reshape(-1, 2),
    )


def _to_struct_lists(offsets: Iterable[int], **fields: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
