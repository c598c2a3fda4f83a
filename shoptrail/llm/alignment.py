"""Token alignment between two tokenizers, A and B, for transferring labels or logits.

Both tokenizers encode the text with a prefix space, so their tokens decode to the same bytes. Their
shared token boundaries split the text into groups, the shortest token spans that map exactly onto
each other. A link is the pair of tokens that ends a group. Special token strings in the input are
treated as plain text.

A text yields no tokens if it is null or empty, or if it does not round-trip through both tokenizers
(for example, when one changes case). Document ids are passed through, so they may be null or
duplicated, and duplicate rows are counted separately. Long texts are aligned without truncation.
Empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import RaggedArray
from shoptrail.llm.galloping import BoundaryIntersection
from shoptrail.llm.shared import BroadcastValue
from shoptrail.llm.texts import chunks, doc_id, sanitized_text
from shoptrail.llm.tokenizing import Encoder, load_encoder, add_prefix_space

_GROUPS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
)
# Separator after a serialized id: within a side, after side A, after side B, and at the end.
_SEPARATORS = (",", "|", ";", "")
_CHUNK_BYTES = 1 << 20


class TokenizerPair:
    """Two tokenizers loaded from driver-local files: byte-level ``.json`` or ``.model``."""

    def __init__(self, spark: SparkSession, a_file: str, b_file: str):
        self.a = load_encoder(spark, a_file, plain_specials=True)
        self.b = load_encoder(spark, b_file, plain_specials=True)

    @cached_property
    def written_ids(self) -> pa.Array:
        """Lookup table of decimal strings, with one entry per token id and separator."""
        ids = range(max(len(self.a.token_bytes), len(self.b.token_bytes)))
        return pa.array(
            [f"{i}{sep}" for i in ids for sep in _SEPARATORS], pa.large_binary()
        )


def align(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Align the tokens of each document, without a shuffle.

    Returns ``doc_id, a_ids, b_ids, a_cuts, b_cuts, b_from, b_until`` for every input row. Group
    ``g`` ends before ``a_ids[a_cuts[g]]`` and ``b_ids[b_cuts[g]]``. Token ``i`` of A overlaps the
    bytes of tokens ``b_ids[b_from[i]:b_until[i]]``. All indices are zero-based.
    """

    def build_columns(aligned: _AlignedBatch) -> dict:
        b_from, b_until = aligned.intersection.overlaps()
        return {
            **aligned.columns(),
            "b_from": b_from.to_arrow(),
            "b_until": b_until.to_arrow(),
        }

    schema = f"doc_id bigint, {_GROUPS_SCHEMA}, b_from array<int>, b_until array<int>"
    return _map_alignments(docs, tokenizers, build_columns, schema)


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count how often each pair of token ids is linked, giving a mapping table from B to A.

    Returns ``a_id, b_id, links, is_best``. ``is_best`` flags the most frequent A id for each B id,
    including ties. Linked tokens end at the same offset, so one is a suffix of the other. The row
    count is therefore bounded by the total bytes in both vocabularies, regardless of corpus size.
    """

    def count_batch_links(aligned: _AlignedBatch) -> dict:
        counts = pa.array(aligned.links.values).value_counts()
        a_id, b_id = np.divmod(counts.field("values").to_numpy(), 1 << 32)
        return {"a_id": a_id, "b_id": b_id, "links": counts.field("counts")}

    return (
        _map_alignments(
            docs,
            tokenizers,
            count_batch_links,
            "a_id bigint, b_id bigint, links bigint",
        )
        .groupBy("a_id", "b_id")
        .agg(F.sum("links").alias("links"))
        .withColumn(
            "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
        )
    )


def score_alignments(
    docs: DataFrame, tokenizers: TokenizerPair, counts: DataFrame
) -> DataFrame:
    """Score each document's alignment against the link frequencies from ``count_links``.

    Returns the ids and cuts as in ``align``, plus three columns. ``n_best`` is the number of links
    flagged ``is_best``. ``count_sum`` is the sum of the link counts, using 0 for pairs missing from
    ``counts``. ``groups`` is the serialized alignment, such as ``a1,a2|b1;a3|b2,b3``.

    ``counts`` is bounded in size, so it is broadcast to avoid a shuffle.
    """
    broadcast_counts = BroadcastValue(docs.sparkSession, _LinkCounts(counts.toArrow()))

    def score_batch(aligned: _AlignedBatch) -> dict:
        n_best, count_sum = broadcast_counts.value.totals(aligned.links)
        groups = aligned.written(tokenizers.written_ids)
        return {
            **aligned.columns(),
            "groups": groups,
            "n_best": n_best,
            "count_sum": count_sum,
        }

    schema = f"doc_id bigint, {_GROUPS_SCHEMA}, groups string, n_best bigint, count_sum bigint"
    return _map_alignments(docs, tokenizers, score_batch, schema)


def _map_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    func: Callable[[_AlignedBatch], Mapping],
    schema: str,
) -> DataFrame:
    def map_batches(batches):
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(func(_AlignedBatch(batch[chunk], tokenizers)))

    return docs.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        map_batches, schema
    )


class _AlignedBatch:
    """Token ids and alignment groups for a batch of documents."""

    def __init__(self, docs: pa.RecordBatch, tokenizers: TokenizerPair):
        self._doc_ids = docs["doc_id"]
        a = _TokenizedBatch(tokenizers.a, docs["text"])
        b = _TokenizedBatch(tokenizers.b, docs["text"])
        round_trips = a.is_spelled & b.is_spelled
        (self._a_ids, a_ends), (self._b_ids, b_ends) = a.only(round_trips), b.only(
            round_trips
        )
        self.intersection = BoundaryIntersection(a_ends, b_ends)
        self._a_cuts, self._b_cuts = self.intersection.cuts()
        # Index of each group's last token in the batch's flattened token array.
        self._a_last, self._b_last = (
            cuts.values + np.repeat(ids.offsets[:-1] - 1, cuts.sizes)
            for ids, cuts in ((self._a_ids, self._a_cuts), (self._b_ids, self._b_cuts))
        )

    def columns(self) -> dict[str, pa.Array]:
        return {
            "doc_id": self._doc_ids,
            "a_ids": self._a_ids.to_arrow(),
            "b_ids": self._b_ids.to_arrow(),
            "a_cuts": self._a_cuts.to_arrow(),
            "b_cuts": self._b_cuts.to_arrow(),
        }

    @property
    def links(self) -> RaggedArray:
        a_id = self._a_ids.values.take(self._a_last)
        b_id = self._b_ids.values.take(self._b_last)
        return RaggedArray(_link_keys(a_id, b_id), self._a_cuts.offsets)

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each document's groups to a string, interleaving the ids of A and B."""
        a_entries, b_entries = (
            ids.values * len(_SEPARATORS) for ids in (self._a_ids, self._b_ids)
        )
        a_entries[self._a_last] += _SEPARATORS.index("|")
        b_entries[self._b_last] += _SEPARATORS.index(";")
        b_entries[
            self._b_ids.offsets[1:][self._b_ids.sizes > 0] - 1
        ] |= _SEPARATORS.index("")
        side_switches = np.zeros(len(a_entries) + len(b_entries) + 1, bool)
        side_switches[self._a_last + np.append(-1, self._b_last)[:-1] + 2] = True
        side_switches[self._a_last + self._b_last + 2] = True
        is_b = np.logical_xor.accumulate(side_switches[:-1])
        entries = np.empty(len(is_b), np.int32)
        entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
            a_entries,
            b_entries,
        )
        texts, _ = _decode_tokens(
            RaggedArray(entries, self._a_ids.offsets + self._b_ids.offsets), id_strings
        )
        return texts.cast(pa.string())


class _TokenizedBatch:
    """A batch of texts encoded by one tokenizer, with a round-trip check for each text."""

    def __init__(self, encoder: Encoder, texts: pa.Array):
        self._token_bytes = encoder.token_bytes
        self._ids = encoder.encode_after_space(texts)
        decoded, self._ends = _decode_tokens(self._ids, self._token_bytes)
        round_trips = pc.equal(decoded, add_prefix_space(texts).cast(decoded.type))
        self.is_spelled = round_trips.to_numpy(zero_copy_only=False)

    def only(self, mask: np.ndarray) -> tuple[RaggedArray, RaggedArray]:
        """Return token ids and their end byte offsets, with empty lists where ``mask`` is False."""
        ids, ends = self._ids, self._ends
        if not mask.all():
            ids = RaggedArray.of_sizes(
                ids.values[np.repeat(mask, ids.sizes)], ids.sizes * mask
            )
            _, ends = _decode_tokens(ids, self._token_bytes)
        return ids, RaggedArray(ends, ids.offsets)


def _decode_tokens(
    ids: RaggedArray, token_bytes: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded bytes of each id list, and each token's end offset within the batch."""
    _, offsets, data = token_bytes.take(ids.values).buffers()
    boundaries = np.frombuffer(offsets, np.int64, len(ids.values) + 1)
    buffers = [None, pa.py_buffer(boundaries[ids.offsets]), data]
    return (
        pa.Array.from_buffers(token_bytes.type, len(ids.sizes), buffers),
        boundaries[1:],
    )


def _link_keys(a_id: np.ndarray, b_id: np.ndarray) -> np.ndarray:
    return a_id.astype(np.int64) << 32 | b_id


class _LinkCounts:
    def __init__(self, counts: pa.Table):
        counts = counts.sort_by([("a_id", "ascending"), ("b_id", "ascending")])
        keys = _link_keys(counts["a_id"].to_numpy(), counts["b_id"].to_numpy())
        # Append a sentinel entry for pairs that are missing from the counts.
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._columns = [
            np.append(counts[name].to_numpy(), 0) for name in ("is_best", "links")
        ]

    def totals(self, links: RaggedArray) -> list[np.ndarray]:
        """Return the number of ``is_best`` links and the sum of link counts for each list."""
        encoded = pa.array(links.values).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        indices = np.searchsorted(self._keys, unique_keys)
        indices[self._keys[indices] != unique_keys] = -1
        return [
            RaggedArray(column[indices].take(inverse), links.offsets).sums()
            for column in self._columns
        ]
