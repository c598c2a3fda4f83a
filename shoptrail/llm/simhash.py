"""SimHash near-duplicate detection, using exact tiled comparison of fingerprints.

A tile holds fingerprints with the same popcount. Two tiles are compared pairwise by Hamming distance
(XOR and popcount), unless their popcounts differ by more than the radius, in which case no pair can
match. To scale linearly rather than quadratically with the corpus, tiles are built within shards,
which are assigned so that any two fingerprints within the radius share at least one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.blocks import (
    SpanningForest,
    load_block_pairs,
    skewed_left_join,
    salt_large_groups,
)
from shoptrail.llm.texts import apply_text_udf, row_key, unique_column_name
from shoptrail.operators.graph import connected_components
from shoptrail.runtime import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE_SIZE = 1024
SHARD_SIZE = 8192


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row (see ``fingerprints``).

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and a component
    is identified by its minimum id. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Two fingerprints with the same minimum id are connected. A row with a null id
    adds no edges: it is assigned the component containing its exact fingerprint, or null if there
    is none. Empty input returns no rows.
    """
    clustered_df = _with_components(docs, shingle_words, radius)
    return clustered_df.select("row.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the minimum-id document of each ``near_duplicates`` component, and unclustered rows.

    Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "row")
    row_number_col = unique_column_name(docs, "copy")
    clustered_df = _with_components(docs, shingle_words, radius)
    canonical_df = clustered_df.filter(
        F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    )
    tiebreakers = [
        F.col(f"`{name}`").cast("string") for name in docs.columns if name != "text"
    ]
    return (
        docs.withColumn(key_col, row_key())
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(canonical_df.select(F.col("row").alias(key_col)), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def fingerprints(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles. A text shorter than one shingle counts as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [_fingerprint(text, shingle_words) for text in encoded]

    return apply_text_udf(compute_fingerprints, "bigint")


def build_similarity_edges(
    nodes_df: DataFrame,
    n_nodes: int,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``source, target`` edges with the same connectivity as all pairs within the radius.

    ``nodes_df`` is a materialized DataFrame with about ``n_nodes`` rows of ``node, fingerprint``.
    """
    sharded_df = nodes_df.select(
        "node",
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(_shards(math.ceil(n_nodes / shard_size), radius)).alias("shard"),
    )
    tiles_df = materialize(
        salt_large_groups(sharded_df, ["shard", "ones"], "fingerprint", tile_size)
        .groupBy("shard", "ones", "part")
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("content"))
        .withColumn("block", F.struct("shard", "ones", "part"))
    )
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "ones"
    )
    tile_pairs_df = (
        tiles_df.select("shard", candidate_popcounts, F.col("block").alias("left"))
        .join(
            tiles_df.select("shard", "ones", F.col("block").alias("right")),
            ["shard", "ones"],
        )
        .filter(F.col("left") <= F.col("right"))
    )
    compare = partial(_compare_tiles, radius=radius)
    return load_block_pairs(tile_pairs_df, tiles_df).mapInArrow(
        compare, "source bigint, target bigint"
    )


def _with_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    if not 0 <= radius < 64 or shingle_words < 1:
        raise ValueError(
            "the radius must be from 0 to 63 bits, and a shingle needs a word"
        )
    fingerprints_df = materialize(
        docs.select(
            row_key().alias("row"), fingerprints(shingle_words).alias("fingerprint")
        )
    )
    nodes_df, metrics = materialize_with_metrics(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("row.doc_id").alias("node"))
        .dropna(),
        count=F.count("*"),
    )
    components_df = connected_components(
        build_similarity_edges(nodes_df, metrics["count"], radius)
    )
    component_ids_df = nodes_df.join(components_df, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return skewed_left_join(fingerprints_df, component_ids_df, "fingerprint")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _shards(n_buckets: int, radius: int) -> Column:
    """Return a fingerprint's shard ids. Each shard holds about ``1 / n_buckets`` of all fingerprints.

    The bits are split into bands. Near-duplicate fingerprints differ in at most ``radius`` bands, so
    they match on some combination of the remaining number of bands. Each such combination is used
    as a mask to hash-partition the fingerprints once.
    """
    for n_bands in range(radius + 1, 65):
        if math.comb(n_bands, radius) >= n_buckets:
            break
        if 2 ** (64 * (n_bands - radius) // n_bands) >= n_buckets:
            boundaries = [64 * band // n_bands for band in range(n_bands + 1)]
            band_masks = [
                (1 << high) - (1 << low) for low, high in pairwise(boundaries)
            ]
            combined_masks = [
                sum(bands) for bands in combinations(band_masks, n_bands - radius)
            ]
            masks = F.lit(np.array(combined_masks, np.uint64).view(np.int64))
            return F.transform(
                masks,
                lambda mask, index: index.cast("bigint") * n_buckets
                + F.pmod(
                    F.xxhash64(mask.bitwiseAND(F.col("fingerprint"))), F.lit(n_buckets)
                ),
            )
    return F.array(F.lit(0))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch["left"], batch["right"]
        members = pa.concat_arrays([left.values, right.values])
        nodes, node_indices = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        hashes = members.field("fingerprint").to_numpy().view(np.uint64)
        left_spans = pairwise(left.offsets.to_numpy())
        right_spans = pairwise(right.offsets.to_numpy() + len(left.values))
        forest = SpanningForest(nodes)
        for (left_start, left_stop), (right_start, right_stop) in zip(
            left_spans, right_spans
        ):
            distances = np.bitwise_count(
                hashes[left_start:left_stop, None] ^ hashes[right_start:right_stop]
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            forest.link(
                node_indices[left_start + rows], node_indices[right_start + columns]
            )
        roots = forest.roots()
        yield pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)
