"""Read and write a corpus as one compressed stream of token ids, sorted by ascending ``doc_id``.

Texts are range-partitioned into shards by id. Each task tokenizes its shard and packs whole
documents into blocks, which are encoded and checksummed independently (see ``range_coder``). Parquet
is only the container, so that Spark commits the files on any file system and retries failed tasks::

    <folder>/blocks   shard, offset (token offset in the shard), n_tokens, doc_ids, sizes, content
    <folder>/shards   shard, start (token offset in the stream), n_tokens; written last
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.arrays import RaggedArray
from shoptrail.llm.range_coder import CorruptBlockError, decode_block, encode_block
from shoptrail.llm.texts import doc_id, sanitized_text
from shoptrail.llm.tokenizing import Encoder, load_encoder
from shoptrail.operators.ordered import scan_in_slices, preceding_sum
from shoptrail.runtime import can_broadcast, settings

BLOCK_TOKENS = 1_000_000
SHARD_BYTES = 256 << 20

_BLOCKS_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
    "content binary"
)
_SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Blocks are large and already compressed. Small row groups keep reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_MIN_SHARD_BYTES = 1 << 20
_BATCH_BYTES = 2 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a folder with no existing token files.

    A block ends with the document that brings it to ``block_tokens``, so a very long text produces
    an oversized block. A null or empty text is written as just ``end_id``. Null doc ids sort first;
    rows with duplicate doc ids are all written, ordered by text hash. Empty input produces files
    with no blocks.
    """
    spark = docs.sparkSession
    texts_df = docs.select(doc_id(), sanitized_text().alias("text"))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    min_shards = min(
        spark.sparkContext.defaultParallelism, total_bytes / _MIN_SHARD_BYTES
    )
    # Salt the range key with the source partition id, so many identical rows can span shards.
    sort_cols = ["doc_id", "text_hash"]
    sorted_df = (
        texts_df.withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(
            math.ceil(max(total_bytes / shard_bytes, min_shards)), *sort_cols, "origin"
        )
        .sortWithinPartitions(*sort_cols)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    pack = partial(
        _pack_shard, load_encoder(spark, tokenizer_file), end_id, block_tokens
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    ):
        sorted_df.mapInArrow(pack, _BLOCKS_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{folder}/blocks")

    shard_sizes_df = _shard_sizes(_read_blocks(spark, folder))
    manifest_df = scan_in_slices(
        shard_sizes_df, [], ["shard"], {"start": preceding_sum("n_tokens")}
    )
    manifest_df.hint("rebalance").write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per document, with ``ids`` as little-endian uint32.

    If ``start`` or ``stop`` is given, return only the documents that overlap the token range
    ``[start, stop)``. Only their shards are read and only their blocks are decoded. A corrupt block
    raises an error, as does a shard whose blocks were added or removed after it was written.
    """
    overlaps_range = F.col("start") + F.col("n_tokens") > start
    if stop is not None:
        overlaps_range &= F.greatest("start", F.lit(start)) < stop
    manifest_df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .filter(overlaps_range)
    )
    min_shard, max_shard = manifest_df.agg(F.min("shard"), F.max("shard")).first()
    blocks_df = _read_blocks(spark, folder).filter(
        F.col("shard").between(min_shard, max_shard)
    )
    if mismatch := manifest_df.join(
        _shard_sizes(blocks_df), ["shard", "n_tokens"], "left_anti"
    ).first():
        raise CorruptBlockError(
            f"shard {mismatch.shard} of {folder} no longer has {mismatch.n_tokens} ids"
        )
    shards_df = manifest_df.select("shard", "start")
    return (
        blocks_df.join(
            F.broadcast(shards_df) if can_broadcast(shards_df) else shards_df, "shard"
        )
        .withColumn("start", F.col("start") + F.col("offset"))
        .filter(overlaps_range)
        .mapInArrow(_unpack_blocks, _DOCUMENTS_SCHEMA)
        .filter(overlaps_range)
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _shard_sizes(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        ids = np.insert(encoded.values.view(np.uint32), encoded.offsets[1:], end_id)
        # ``take`` copies the keys, so a partially filled block does not keep the texts in memory.
        keys = batch.select(["shard", "doc_id"]).take(np.arange(len(batch)))
        yield keys, RaggedArray.of_sizes(ids, encoded.sizes + 1)


def _group_into_blocks(
    tokenized_batches: Iterable[tuple[pa.RecordBatch, RaggedArray]], block_tokens: int
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Regroup documents into blocks that end on reaching ``block_tokens``, plus any remainder."""
    remainder = None
    for keys, ids in tokenized_batches:
        if remainder:
            keys = pa.concat_batches([remainder[0], keys])
            ids = remainder[1].followed_by(ids)
        while len(ids.values) >= block_tokens:
            n_docs = np.searchsorted(ids.offsets, block_tokens)
            n_tokens = ids.offsets[n_docs]
            yield keys[:n_docs], RaggedArray(
                ids.values[:n_tokens], ids.offsets[: n_docs + 1]
            )
            keys = keys[n_docs:]
            ids = RaggedArray(ids.values[n_tokens:], ids.offsets[n_docs:] - n_tokens)
        remainder = (keys, ids) if len(keys) else None
    if remainder:
        yield remainder


def _pack_shard(
    encoder: Encoder, end_id: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for keys, ids in _group_into_blocks(
        _tokenize_batches(batches, encoder, end_id), block_tokens
    ):
        block = {
            "shard": keys["shard"][:1],
            "offset": [offset],
            "n_tokens": [len(ids.values)],
            "doc_ids": pa.ListArray.from_arrays([0, len(keys)], keys["doc_id"]),
            "sizes": [ids.sizes],
            "content": [encode_block(ids.values)],
        }
        yield pa.record_batch(block)
        offset += len(ids.values)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, sizes, content in zip(
            *batch.select(["start", "doc_ids", "sizes", "content"]).columns
        ):
            ids = RaggedArray.of_sizes(
                decode_block(content.as_py()), sizes.values.to_numpy()
            )
            if ids.offsets[-1] != len(ids.values):
                raise CorruptBlockError("a token block is not as long as its documents")
            documents = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + ids.offsets[:-1],
                "n_tokens": sizes.values,
                "ids": ids.as_bytes().cast(pa.binary()),
            }
            yield pa.record_batch(documents)
