"""Build a prefix trie of conversation turns and measure the text saved by prefix sharing.

Each distinct prefix of turns is a node, and the conversations that start with it are its members.
A trainer or prefix cache that processes each node once handles the node's last turn once instead
of once per member.

A node is identified by a 120-bit digest: the cumulative sum of the hashes of its turns and their
positions. A conversation never has to be collected into one row or task, and text is shuffled only
to break ties between turns. Subtree totals are computed by ``tree_contraction``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.blocks import skewed_left_join
from shoptrail.llm.texts import sanitized_text
from shoptrail.llm.tree_contraction import compute_subtree_totals
from shoptrail.operators.ordered import (
    with_window_features,
    following,
    rows_before,
    preceding_sum,
)
from shoptrail.operators.skew import HotKeys
from shoptrail.runtime import materialize

_HEX_DIGITS_PER_SUM = 15
_IDS_PER_CHUNK = 1 << 16
_NODES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """The trie's ``nodes``, and ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    ``nodes`` has the columns ``node, parent, depth``; ``conv_id``, the smallest member id, whose
    first turns form the prefix; ``n_convs`` and ``n_children``; ``size``, the size of the last
    turn; and the subtree totals (including the node itself) ``n_nodes``, ``n_leaves`` and
    ``saved``, the sum of ``(n_convs - 1) * size``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None
) -> Trie:
    """Build a trie from ``conv_id, turn, role, text`` rows. ``size`` defaults to code point count.

    Turns are ordered by ``turn`` (nulls first), then by role and text; duplicate rows are separate
    turns. A null role or text is treated as empty, and long texts are compared in full. Rows with a
    null ``conv_id`` are ignored. ``conversations`` may list additional ``conv_id`` values, which
    have no turns and end at the root. With no conversations, the trie is empty and has no root.
    """
    steps = materialize(
        _steps(turns, F.length(sanitized_text()) if size is None else size)
    )
    ids = steps.filter(F.col("depth") == 1).select(
        "conv_id", F.lit(False).alias("is_last")
    )
    if conversations is not None:
        extra_ids = conversations.select(
            _conv_id(), F.lit(True).alias("is_last")
        ).dropna()
        has_no_turns = F.bool_and("is_last").alias("is_last")
        ids = materialize(ids.union(extra_ids).groupBy("conv_id").agg(has_no_turns))
    root_steps = ids.withColumns(
        {"node": _node_key(*[F.lit(0)] * 3), "depth": F.lit(0)}
    )
    steps = steps.unionByName(root_steps, allowMissingColumns=True)

    node_stats = materialize(
        steps.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.coalesce(F.max("size"), F.lit(0)).alias("size"),
        )
    )
    child_counts = node_stats.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = materialize(
        node_stats.join(child_counts, "node", "left").fillna({"n_children": 0})
    )
    node_metrics = {
        "n_nodes": F.lit(1).cast("bigint"),
        "n_leaves": (F.col("n_children") == 0).cast("bigint"),
        "saved": (F.col("n_convs") - 1) * F.col("size"),
    }
    totals = compute_subtree_totals(nodes.withColumns(node_metrics), list(node_metrics))
    return Trie(
        materialize(nodes.join(totals, "node")),
        steps.filter("is_last").select("conv_id", "node"),
    )


def terminal_node_digests(trie: Trie) -> DataFrame:
    """Return ``node, ends_sha256``: the SHA-256 of the sorted, comma-joined ids ending at a node.

    Use it to check whether two builds found the same group of identical conversations. Hashing is
    sequential, so the ids are joined into bounded chunks in parallel and then streamed in order.
    """
    chunk_id = F.floor(F.col("conv_id").cast("decimal(19)") / _IDS_PER_CHUNK).alias(
        "run"
    )
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    return (
        trie.endings.groupBy("node", chunk_id)
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "run")
        .select("node", "ids")
        .mapInArrow(_hash_id_chunks, "node binary, ends_sha256 string")
    )


def _conv_id() -> Column:
    return F.col("conv_id").cast("bigint").alias("conv_id")


def _node_key(depth: Column, *sums: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *sums)))


def _steps(turns: DataFrame, size: Column) -> DataFrame:
    """Map each turn to its trie edge: ``conv_id, depth, parent, node, size, is_last``."""
    turns = turns.select(
        _conv_id(),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        sanitized_text().alias("text"),
        size.cast("bigint").alias("size"),
        F.xxhash64("conv_id", "turn").alias("slot"),
    ).filter(F.col("conv_id").isNotNull())
    ties = materialize(turns.groupBy("slot").count().filter(F.col("count") > 1))
    hashed = skewed_left_join(turns, ties, "slot").select(
        "conv_id",
        "turn",
        "size",
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie_break"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias(
            "digest"
        ),
    )
    hot_keys = HotKeys(turns, "conv_id")
    ranked = with_window_features(
        hashed,
        hot_keys,
        ["turn", "tie_break"],
        place=rows_before(),
        has_next=following(F.lit(True)),
    )
    turn_hash = F.sha2(
        F.concat(F.col("place").cast("string").cast("binary"), "digest"), 256
    )
    low, high = (
        F.conv(F.substring(turn_hash, start, _HEX_DIGITS_PER_SUM), 16, 10).cast(
            "decimal(28)"
        )
        for start in (1, 1 + _HEX_DIGITS_PER_SUM)
    )
    hash_parts = ranked.drop("tie_break").withColumns({"low": low, "high": high})
    prefix_sums = with_window_features(
        hash_parts,
        hot_keys,
        ["place"],
        lows=preceding_sum("low"),
        highs=preceding_sum("high"),
    )
    depth = F.col("place") + 1
    low_sum = F.col("lows")
    high_sum = F.col("highs")
    return prefix_sums.select(
        "conv_id",
        depth.alias("depth"),
        _node_key(depth - 1, low_sum, high_sum).alias("parent"),
        _node_key(depth, low_sum + F.col("low"), high_sum + F.col("high")).alias(
            "node"
        ),
        "size",
        F.col("has_next").isNull().alias("is_last"),
    )


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                digest.update(b"," + ids if i else ids)
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _NODES_PER_BATCH):
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=["node", "ends_sha256"]
        )
