"""Benchmark decontamination: detect exact and near-duplicate benchmark items in training documents.

Each document is scanned with sliding windows that have the same word count as an item. The SimHash
fingerprint of each window is looked up in a multi-index of item fingerprints, which returns every
item within the Hamming radius. Candidates are then verified by exact similarity: the weighted
fraction of the item's words covered by shingles that also occur in the window. Shingles are weighted
by inverse item frequency, so shared templates contribute little, and each word takes the maximum
weight of the shingles that contain it.

Fingerprints use single words, because an edited word changes several shingles but flips few bits of
a word-level SimHash. Windows with too few benchmark shingles to pass verification are skipped before
fingerprinting, which does not affect the results. Case, punctuation and whitespace are ignored
throughout. In scripts written without spaces, each character counts as a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import expand_ranges
from shoptrail.llm.blocks import skewed_left_join
from shoptrail.llm.hamming_index import HammingIndex
from shoptrail.llm.shared import BroadcastValue
from shoptrail.llm.texts import (
    ROW_KEY_TYPE,
    chunks,
    hash_strings,
    ngram_hashes,
    apply_text_udf,
    row_key,
    split_words,
    unique_column_name,
    sanitized_text,
    word_positions,
)
from shoptrail.operators.bitmaps import bit_mask, word_index
from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize, materialize_with_metrics

_LEAK_SCHEMA = (
    "passage bigint, first_word bigint, n_words bigint, distance int, similarity double"
)
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_FILTER_BITS = 24
_PREFILTER_BITS = 28
_WINDOWS_PER_STEP = 1 << 14
_TASK_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection.

    Besides whole items, individual lines of at least ``min_line_words`` words are matched, since a
    question often leaks without its answer. An item shorter than a shingle is treated as a single
    shingle and matches every verbatim occurrence; raise ``min_item_words`` if a benchmark has items
    such as "yes". ``shard_words`` is the approximate limit on benchmark words per task and does not
    affect the results.

    A copy missing 10% of an item has a Hamming distance of about 9 bits from it, so ``radius`` should
    be well above that. A larger radius costs more verifications but cannot add false positives.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    min_item_words: int = 1
    min_line_words: int = 13
    shard_words: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find occurrences of benchmark items in the documents.

    Returns ``doc_id, item_id, whole_item, first_word, n_words, distance, similarity``, with one row
    per document row and matched item or item line. Each row describes the most similar window, with
    ties broken by earliest position. A text shorter than the item is treated as a single window.

    Null and empty texts on either side never match, and the result is empty if either input is.
    Ids are passed through, so they may be null or duplicated.
    """
    passages = _passages(benchmark, matching)
    leaks = materialize(_ShardedBenchmark(passages, matching).leaks(docs))
    items = passages.select("passage", "item_id", "whole_item")
    return skewed_left_join(leaks, items, "passage").select(
        "row.doc_id",
        "item_id",
        "whole_item",
        "first_word",
        "n_words",
        "distance",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no match in ``find_leaks``. An empty benchmark keeps every row."""
    return _ShardedBenchmark(_passages(benchmark, matching), matching).clean_rows(docs)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return per-text offsets and word hashes."""
    tokens = split_words(texts)
    lowered = pc.utf8_lower(tokens.vocabulary)
    unspaced_regex = (
        f"([{''.join(rf'\p{{{script}}}' for script in _UNSPACED_SCRIPTS)}])"
    )
    needs_cleanup = pc.or_(
        pc.invert(pc.utf8_is_alpha(lowered)),
        pc.match_substring_regex(lowered, unspaced_regex),
    )
    cleaned = pc.replace_substring_regex(
        lowered.filter(needs_cleanup), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    cleaned = pc.replace_substring_regex(cleaned, unspaced_regex, r" \1 ")
    words = split_words(pc.replace_with_mask(lowered, needs_cleanup, cleaned))
    token_idx, word_idx = expand_ranges(
        words.offsets[tokens.ids], words.offsets[tokens.ids + 1]
    )
    return (
        np.searchsorted(token_idx, tokens.offsets),
        hash_strings(words.vocabulary)[words.ids][word_idx],
    )


def window_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of word hashes, using per-bit prefix sums."""
    prefix_sums = np.zeros((len(word_hashes) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64),
        axis=0,
        out=prefix_sums[1:],
    )
    bit_counts = prefix_sums[starts + sizes] - prefix_sums[starts]
    return np.packbits(bit_counts > (sizes // 2)[:, None]).view(np.uint64)


def _passages(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Extract whole items and their long lines. Identical word sequences share a ``passage`` id."""
    texts = F.array_distinct(F.array_prepend(F.split("text", "\n"), F.col("text")))
    extract_features = partial(
        _extract_passage_features, shingle_words=matching.shingle_words
    )
    features = apply_text_udf(
        extract_features, "struct<size bigint, bits bigint, shingles array<bigint>>"
    )
    return materialize(
        benchmark.select("item_id", F.posexplode(texts).alias("part", "text"))
        .select(
            "item_id",
            (F.col("part") == 0).alias("whole_item"),
            features.alias("described"),
        )
        .select("item_id", "whole_item", "described.*")
        .where(F.col("size") >= max(matching.min_item_words, 1))
        .where(F.col("whole_item") | (F.col("size") >= matching.min_line_words))
        .groupBy(
            "item_id",
            F.xxhash64("shingles").alias("passage"),
            "size",
            "bits",
            "shingles",
        )
        .agg(F.max("whole_item").alias("whole_item"))
    )


def _extract_passage_features(
    texts: pa.Array, shingle_words: int
) -> list[tuple[int, int, np.ndarray]]:
    offsets, word_hashes = hash_normalized_words(texts)
    ngrams = [
        hashes.view(np.int64) for hashes in ngram_hashes(word_hashes, shingle_words)
    ]
    sizes = np.diff(offsets)
    fingerprints = window_fingerprints(word_hashes, offsets[:-1], sizes).view(np.int64)
    ngram_indices = np.clip(sizes, 1, shingle_words) - 1
    return [
        (stop - start, fingerprint, ngrams[ngram_idx][start + ngram_idx : stop])
        for (start, stop), fingerprint, ngram_idx in zip(
            pairwise(offsets), fingerprints, ngram_indices
        )
    ]


class _ShardedBenchmark:
    """Weighted passage shingles, split into shards that each fit in a task.

    A single shard is broadcast, so no document text is shuffled. With multiple shards, each document
    is shuffled only to the shards that share a shingle with it. In both cases documents are tokenized
    once, except for shuffled documents, which are tokenized again.
    """

    def __init__(self, passages: DataFrame, matching: MatchConfig):
        item_shingles = passages.select(
            "item_id", F.explode("shingles").alias("shingle")
        ).distinct()
        weights = item_shingles.groupBy("shingle").agg(
            (1 / F.count("*")).alias("weight")
        )
        unique_passages = passages.select(
            "passage", "size", "bits", "shingles"
        ).distinct()
        shingles = unique_passages.select(
            "*", F.posexplode("shingles").alias("place", "shingle")
        )
        weighted_shingles, metrics = materialize_with_metrics(
            skewed_left_join(shingles.drop("shingles"), weights, "shingle"),
            count=F.count("*"),
            lengths=F.collect_set(F.least("size", F.lit(matching.shingle_words))),
        )
        self._matching = matching
        self._lengths = metrics["lengths"]
        self._shards = max(1, math.ceil(metrics["count"] / matching.shard_words))
        self._shingles = weighted_shingles.withColumn(
            "shard", F.pmod("passage", F.lit(self._shards))
        )

    def leaks(self, docs: DataFrame) -> DataFrame:
        if self._shards == 1:
            return docs.select(row_key().alias("row"), F.inline(self._leaks_in_text()))
        keyed_docs = docs.select(row_key().alias("row"), sanitized_text().alias("text"))
        assignments = materialize(self._visits(keyed_docs))
        bucket_counts = F.ceil(F.sum("n_bytes") / _TASK_GROUP_BYTES).alias("teams")
        bucket_counts = materialize(assignments.groupBy("shard").agg(bucket_counts))
        assignments = skewed_left_join(assignments, bucket_counts, "shard").select(
            "row", "shard", F.pmod(F.xxhash64("row"), F.col("teams")).alias("team")
        )
        shard_replicas = skewed_left_join(
            self._shingles, bucket_counts, "shard"
        ).withColumn("team", F.explode(F.sequence(F.lit(0), F.col("teams") - 1)))
        grouped_docs = keyed_docs.join(materialize(assignments), "row").groupBy(
            "shard", "team"
        )
        schema = StructType.fromDDL(
            f"row {ROW_KEY_TYPE}, leaks array<struct<{_LEAK_SCHEMA}>>"
        )
        scan = partial(_scan_with_shard, self._matching, to_arrow_schema(schema))
        matches = grouped_docs.cogroup(
            shard_replicas.groupBy("shard", "team")
        ).applyInArrow(scan, schema)
        return matches.select("row", F.inline("leaks"))

    def clean_rows(self, docs: DataFrame) -> DataFrame:
        if self._shards == 1:
            return docs.where(F.size(self._leaks_in_text()) == 0)
        key_col = unique_column_name(docs, "row")
        contaminated_keys = materialize(
            self.leaks(docs).select(F.col("row").alias(key_col)).distinct()
        )
        return docs.join(contaminated_keys, row_key() == F.col(key_col), "left_anti")

    def _leaks_in_text(self) -> Column:
        index = _PassageIndex(self._shingles.toArrow(), self._matching)
        broadcast_index = BroadcastValue(self._shingles.sparkSession, index)
        return apply_text_udf(
            lambda texts: broadcast_index.value.scan(texts),
            f"array<struct<{_LEAK_SCHEMA}>>",
        )

    def _visits(self, keyed_docs: DataFrame) -> DataFrame:
        """Return ``row, n_bytes, shard`` for each document and shard that share a shingle.

        A fixed-size bitmap filters out most non-matching shingles before the join.
        """
        slot = F.shiftrightunsigned("shingle", 64 - _PREFILTER_BITS).alias("slot")
        bitmap_df = (
            self._shingles.select(slot)
            .groupBy(word_index("slot"))
            .agg(F.bit_or(bit_mask("slot")))
        )
        word_indices, masks = bitmap_df.toArrow().columns
        bitmap = np.zeros(1 << _PREFILTER_BITS - 6, np.int64)
        bitmap[word_indices] = masks
        prefilter = partial(
            _prefilter_shingles,
            BroadcastValue(keyed_docs.sparkSession, bitmap),
            self._lengths,
        )
        shingle = F.explode(apply_text_udf(prefilter, "array<bigint>")).alias("shingle")
        hits = materialize(
            keyed_docs.select("row", F.octet_length("text").alias("n_bytes"), shingle)
        )
        shingle_shards = materialize(
            self._shingles.select("shingle", "shard").distinct()
        )
        return (
            skew_join(hits, shingle_shards, HotKeys(hits, "shingle"))
            .drop("shingle")
            .distinct()
        )


def _prefilter_shingles(
    sieve: BroadcastValue, lengths: list[int], texts: pa.Array
) -> list[np.ndarray]:
    offsets, word_hashes = hash_normalized_words(texts)
    shingles = np.array(list(ngram_hashes(word_hashes, max(lengths))))[
        np.array(lengths) - 1
    ]
    slots = (shingles >> 64 - _PREFILTER_BITS).view(np.int64)
    is_hit = sieve.value[slots >> 6] >> (slots & 63) & 1 == 1
    signed = shingles.view(np.int64)
    return [
        np.unique(signed[:, start:stop][is_hit[:, start:stop]])
        for start, stop in pairwise(offsets)
    ]


def _scan_with_shard(
    matching: MatchConfig, returns: pa.Schema, docs: pa.Table, shingles: pa.Table
) -> pa.Table:
    index = _PassageIndex(shingles, matching)
    texts = docs["text"].combine_chunks()
    leaks = [
        doc_leaks for chunk in chunks(texts) for doc_leaks in index.scan(texts[chunk])
    ]
    return pa.table({"row": docs["row"], "leaks": leaks}, returns)


def _word_weights(shingle_weights: np.ndarray, shingle_length: int) -> np.ndarray:
    """Return each word's maximum shingle weight, given shingle weights ordered by start position."""
    word_weights = np.zeros(
        len(shingle_weights) + shingle_length - 1, shingle_weights.dtype
    )
    for shift in range(shingle_length):
        shifted_view = word_weights[shift : shift + len(shingle_weights)]
        np.maximum(shifted_view, shingle_weights, out=shifted_view)
    return word_weights


class _PassageIndex:
    """In-memory index of one benchmark shard, built from one row per shingle of each passage."""

    def __init__(self, rows: pa.Table, matching: MatchConfig):
        rows = rows.sort_by([("passage", "ascending"), ("place", "ascending")])
        self._matching = matching
        self._passages, starts = np.unique(
            rows["passage"].to_numpy(), return_index=True
        )
        self._offsets = np.append(starts, len(rows))
        self._shingles = rows["shingle"].to_numpy().view(np.uint64)
        self._weights = rows["weight"].to_numpy()
        self._bits = rows["bits"].to_numpy().view(np.uint64)[starts]
        sizes = rows["size"].to_numpy()[starts]
        self._fingerprints = HammingIndex(sizes, self._bits, matching.radius)
        self._lengths = np.minimum(sizes, matching.shingle_words)
        by_passage = zip(np.split(self._weights, starts[1:]), self._lengths)
        self._totals = np.array(
            [math.fsum(_word_weights(*passage)) for passage in by_passage]
        )
        # Pruning bounds: the minimum weight required per window size and the maximum per shingle.
        self._sizes, size_idx = np.unique(sizes, return_inverse=True)
        self._needed = np.full(len(self._sizes), np.inf)
        np.minimum.at(
            self._needed,
            size_idx,
            np.floor(255 * matching.min_similarity * self._totals),
        )
        self._ceilings = np.zeros(1 << _FILTER_BITS, np.uint8)
        upper_bounds = np.ceil(255 * self._weights).astype(np.uint8)
        np.maximum.at(self._ceilings, self._shingles >> 64 - _FILTER_BITS, upper_bounds)
        self._known = np.sort(self._shingles)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        offsets, word_hashes = hash_normalized_words(texts)
        text_idx, positions = word_positions(offsets)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for length, shingles in enumerate(
            ngram_hashes(word_hashes, self._matching.shingle_words), 1
        ):
            windows = self._windows(shingles[length - 1 :], length, offsets, text_idx)
            for start, stop, passage_idx, distance in self._candidates(
                word_hashes, windows
            ):
                leaks = best_matches[text_idx[start]]
                best_similarity = (
                    leaks[passage_idx][-1] if passage_idx in leaks else 0.0
                )
                if best_similarity == 1:
                    continue
                similarity = self._similarity(
                    passage_idx, shingles[start + length - 1 : stop]
                )
                if (
                    similarity >= self._matching.min_similarity
                    and similarity > best_similarity
                ):
                    passage_id = self._passages[passage_idx]
                    leaks[passage_idx] = (
                        passage_id,
                        positions[start],
                        stop - start,
                        distance,
                        similarity,
                    )
        return [list(leaks.values()) for leaks in best_matches]

    def _candidates(
        self, word_hashes: np.ndarray, windows: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Yield ``(start, stop, passage_idx, distance)`` for each match within the Hamming radius."""
        for starts, stops, sizes in windows:
            offset = starts.min()
            fingerprints = window_fingerprints(
                word_hashes[offset : stops.max()], starts - offset, stops - starts
            )
            window_idx, passage_idx = self._fingerprints.within_radius(
                sizes, fingerprints
            ).T
            distances = np.bitwise_count(
                fingerprints[window_idx] ^ self._bits[passage_idx]
            )
            yield from zip(
                starts[window_idx], stops[window_idx], passage_idx.tolist(), distances
            )

    def _windows(
        self,
        shingles: np.ndarray,
        length: int,
        offsets: np.ndarray,
        text_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of starts, stops and item sizes for windows that could pass verification."""
        has_length = np.minimum(self._sizes, self._matching.shingle_words) == length
        sizes = self._sizes[has_length]
        min_weights = self._needed[has_length]
        if not len(sizes) or not len(shingles):
            return
        upper_bounds = self._ceilings[shingles >> 64 - _FILTER_BITS]
        hits = np.flatnonzero(upper_bounds)
        nearest = self._known.take(
            np.searchsorted(self._known, shingles[hits]), mode="clip"
        )
        upper_bounds[hits[nearest != shingles[hits]]] = 0
        prefix_sums = np.cumsum(
            np.pad(_word_weights(upper_bounds, length), (1, sizes[-1])), dtype=np.int64
        )
        candidates = np.flatnonzero(
            prefix_sums[sizes[-1] : -1] - prefix_sums[: len(text_idx)]
            >= min_weights.min()
        )
        batch_size = max(_WINDOWS_PER_STEP // len(sizes), 1)
        for run in np.split(candidates, np.flatnonzero(np.diff(candidates) > 1) + 1):
            for batch_start in range(0, len(run), batch_size):
                starts = run[batch_start : batch_start + batch_size, None]
                stops = np.minimum(starts + sizes, offsets[text_idx[starts] + 1])
                is_valid = (stops - starts == sizes) | (
                    starts == offsets[text_idx[starts]]
                )
                start_idx, size_idx = np.nonzero(
                    is_valid & (prefix_sums[stops] - prefix_sums[starts] >= min_weights)
                )
                if len(start_idx):
                    yield starts[start_idx, 0], stops[start_idx, size_idx], sizes[
                        size_idx
                    ]

    def _similarity(self, passage_idx: int, window: np.ndarray) -> float:
        """Return the weight of the shared words as a fraction of the passage's total weight.

        The shared weight is computed for both the passage and the window, and the smaller is used.
        """
        span = slice(self._offsets[passage_idx], self._offsets[passage_idx + 1])
        passage_shingles = self._shingles[span].tolist()
        window_shingles = window.tolist()
        weights = dict(zip(passage_shingles, self._weights[span].tolist()))
        shared = {
            shingle: weights[shingle] for shingle in weights.keys() & window_shingles
        }
        sides = (
            np.array([shared.get(s, 0.0) for s in side])
            for side in (passage_shingles, window_shingles)
        )
        overlap = min(
            math.fsum(_word_weights(side, self._lengths[passage_idx]).tolist())
            for side in sides
        )
        return overlap / self._totals[passage_idx]
