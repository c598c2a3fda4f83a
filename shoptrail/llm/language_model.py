"""Stupid-backoff scoring (Brants et al., 2007) with distributed n-gram counts.

1. Documents are tokenized into words and materialized in blocks.
2. Each block is exploded into its distinct n-grams, which are hash-partitioned into buckets.
3. The count tables are aggregated per bucket and joined to the exploded n-grams.
4. The counts are shuffled back to their blocks, and each word is matched to its longest known n-gram.
5. A final aggregation sums the words' log scores per document.

``key_counts`` implements step 3. It identifies n-grams by hash, so collisions are possible: they
affect fewer than one lookup in five million for up to 10^11 words, and one in 100,000 for 10^13.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.llm.key_counts import (
    BUCKET_JOIN_CONF,
    RUN_SCHEMA,
    COUNT_TABLE_SCHEMA,
    BucketLayout,
    build_count_table,
    explode_runs,
    join_to_other_blocks,
    join_to_table,
    pack,
    unpack_integers,
)
from shoptrail.llm.texts import (
    chunks,
    doc_id,
    ngram_hashes,
    split_words,
    sanitized_text,
    word_positions,
)
from shoptrail.runtime import (
    materialize,
    materialize_with_metrics,
    settings,
    get_shuffle_partitions,
)

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
NGRAMS_PER_BUCKET = 800_000

_BLOCKS_PER_TASK = 2
_MATCHES = (
    "block bigint, place bigint, doc_id bigint, counts array<bigint>, contexts array<bigint>, "
    "backoffs array<smallint>"
)
_SCORING_SETTINGS = {
    **BUCKET_JOIN_CONF,
    # Free the n-gram shuffle files once lookups are materialized, before the blocks are shuffled.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram language model. ``table`` has one ``bucket, key, count`` row per n-gram."""

    table: DataFrame
    layout: BucketLayout
    words: int

    def save(self, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain one."""
        self.table.write.parquet(f"{folder}/counts")
        metadata = {"layout": asdict(self.layout), "words": self.words}
        files.create_text(
            self.table.sparkSession, f"{folder}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramCounts:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        table = spark.read.schema(COUNT_TABLE_SCHEMA).parquet(f"{folder}/counts")
        return cls(table, BucketLayout(**metadata["layout"]), metadata["words"])


def count_ngrams(docs: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count all n-grams of up to ``order`` lowercased words. N-grams never span rows."""
    blocks, total_words = _materialize_blocks(docs)
    layout = _layout(docs.sparkSession, order, total_words)
    return NgramCounts(
        build_count_table(_explode_ngram_keys(blocks, layout)).drop("shared"),
        layout,
        total_words,
    )


def score_with_model(
    docs: DataFrame, model: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Return ``doc_id, n_words, n_unknown, n_backed_off, log10_score, perplexity`` for each row.

    A word's score is the count of the longest known n-gram ending at that word, divided by the
    count of its context and multiplied by ``backoff`` for each longer unknown n-gram. An
    out-of-vocabulary word backs off once more, to a count of 1. Null or blank text has a score of 0
    and null perplexity. Ids are passed through, so they may be null or duplicated. Empty input
    returns no rows.
    """
    blocks, _ = _materialize_blocks(docs)
    return _score_blocks(blocks, model.table, model.layout, model.words, backoff)


def score_leave_one_out(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row like ``score_with_model``, using counts from all other rows as the model.

    A row's own n-grams are excluded from its counts. Otherwise no n-gram would be unknown, and
    gibberish would predict itself perfectly. Duplicates of a row still contribute to its counts.
    """
    blocks, total_words = _materialize_blocks(docs)
    return _score_blocks(
        blocks,
        None,
        _layout(docs.sparkSession, order, total_words),
        total_words,
        backoff,
    )


def _layout(spark: SparkSession, order: int, words: int) -> BucketLayout:
    """Return a layout with one count table per n-gram length and buckets of bounded size."""
    if order < 1:
        raise ValueError("the order of a language model is 1 or more")
    return BucketLayout(
        order,
        math.ceil(
            max(get_shuffle_partitions(spark) / order, words / NGRAMS_PER_BUCKET)
        ),
    )


def _materialize_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the blocks and total word count. Materializing keeps blocks stable across retries."""
    block_schema = (
        "doc_ids array<bigint>, offsets array<bigint>, vocabulary binary, words binary"
    )
    blocks, metrics = materialize_with_metrics(
        docs.select(doc_id(), sanitized_text().alias("text"))
        .mapInArrow(_split_into_blocks, block_schema)
        .withColumn("block", F.monotonically_increasing_id()),
        words=F.sum(F.element_at("offsets", -1)),
    )
    return blocks, metrics["words"] or 0


def _explode_ngram_keys(blocks: DataFrame, layout: BucketLayout) -> DataFrame:
    runs = blocks.mapInArrow(partial(_explode_blocks, layout=layout), RUN_SCHEMA)
    return explode_runs(runs, layout)


def _score_blocks(
    blocks: DataFrame,
    table: DataFrame | None,
    layout: BucketLayout,
    words: int,
    backoff: float,
) -> DataFrame:
    """Score blocks against ``table``, or against their own leave-one-out counts if it is None."""
    if backoff <= 0:
        raise ValueError("the backoff factor must be positive")
    ngrams = _explode_ngram_keys(blocks, layout)
    leave_one_out = table is None
    lookup_results = (
        join_to_other_blocks(ngrams)
        if leave_one_out
        else join_to_table(ngrams, table, layout)
    )

    def match_words(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        offsets = block["offsets"][0].values.to_numpy()
        doc_idx, position = word_positions(offsets)
        total = words - np.diff(offsets)[doc_idx] * leave_one_out
        counts = _ngram_counts(block, lookup_results, layout, leave_one_out)
        matches = _longest_matches(counts, position, np.maximum(total, 1))
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "place": np.arange(len(offsets) - 1),
                "doc_id": block["doc_ids"][0].values,
                **{
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in matches.items()
                },
            }
        )

    with settings(blocks.sparkSession, _SCORING_SETTINGS):
        grouped_blocks, grouped_results = _group_by_block(
            blocks, materialize(lookup_results)
        )
        matches = grouped_blocks.cogroup(grouped_results).applyInArrow(
            match_words, _MATCHES
        )
        return materialize(_sum_per_document(matches, backoff))


def _group_by_block(blocks: DataFrame, lookup_results: DataFrame) -> list[GroupedData]:
    """Group both inputs by block, partitioning round-robin because hashing would be uneven."""
    # A block id encodes its original partition and row index. Renumbering closes most of the gaps.
    partition_id = F.shiftright("block", 33)
    row_idx = F.col("block") % (1 << 33)
    num_partitions, max_rows = (
        (last or 0) + 1
        for last in blocks.agg(F.max(partition_id), F.max(row_idx)).first()
    )
    block_number = (row_idx * num_partitions + partition_id).cast("int")
    num_tasks = num_partitions * math.ceil(max_rows / _BLOCKS_PER_TASK)
    return [
        df.withColumn("number", block_number)
        .repartitionById(num_tasks, "number")
        .groupBy("number")
        for df in (blocks, lookup_results)
    ]


def _sum_per_document(matches: DataFrame, backoff: float) -> DataFrame:
    count, position = F.col("count"), F.col("at")
    context_count = F.col("contexts")[position]
    backoffs = F.col("backoffs")[position]
    score = F.log10(
        F.greatest(count, F.lit(1)) / context_count
    ) + backoffs * math.log10(backoff)
    return (
        matches.select("*", F.posexplode_outer("counts").alias("at", "count"))
        .groupBy("block", "place", "doc_id")
        .agg(
            F.count(position).alias("n_words"),
            F.count_if(count == 0).alias("n_unknown"),
            F.count_if(backoffs > 0).alias("n_backed_off"),
            F.coalesce(F.sum(score), F.lit(0.0)).alias("log10_score"),
        )
        .drop("block", "place")
        .withColumn("perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words")))
    )


def _ngram_counts(
    block: pa.Table,
    lookup_results: pa.Table,
    layout: BucketLayout,
    include_other_docs: bool,
) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the count of the n-gram ending at each word.

    The count is 0 if the word is too close to the start of its document to complete an n-gram.
    ``include_other_docs`` adds occurrences in this block's other documents to the lookup results.
    """
    doc_idx, position = word_positions(block["offsets"][0].values.to_numpy())
    for context_len, keys in enumerate(_ngram_keys(block, layout)):
        distinct_keys, inverse, block_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        key_counts = layout.counts_of(context_len, distinct_keys, lookup_results)[
            inverse
        ]
        has_context = position >= context_len
        if include_other_docs:
            repeated = np.flatnonzero(block_counts[inverse] > 1)
            doc_counts = _occurrence_counts(
                doc_idx[has_context][repeated] * len(block_counts) + inverse[repeated]
            )
            key_counts[repeated] += block_counts[inverse[repeated]] - doc_counts
        counts = np.zeros(len(position), np.int64)
        counts[has_context] = key_counts
        yield counts


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _longest_matches(
    counts_by_order: Iterator[np.ndarray], position: np.ndarray, total: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the n-gram count, context count and backoff steps of each word's longest match."""
    lower_order = next(counts_by_order)
    counts = lower_order.copy()
    contexts = total
    backoffs = (lower_order == 0).astype(np.int16)
    for context_len, higher_order in enumerate(counts_by_order, 1):
        backoffs += position >= context_len
        known = np.flatnonzero(higher_order)
        counts[known], backoffs[known] = higher_order[known], 0
        contexts[known] = np.maximum(lower_order[known - 1], higher_order[known])
        lower_order = higher_order
    return {"counts": counts, "contexts": contexts, "backoffs": backoffs}


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"], BLOCK_BYTES):
            words = split_words(batch["text"][chunk], pc.utf8_lower)
            # Assign ids by descending frequency, then alphabetically. Both improve compression.
            frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
            alphabetical = pc.sort_indices(words.vocabulary).to_numpy()
            ranked = alphabetical[np.argsort(-frequencies[alphabetical], kind="stable")]
            vocabulary = " ".join(
                words.vocabulary.take(ranked).to_numpy(zero_copy_only=False)
            )
            doc_ids = batch["doc_id"][chunk]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "offsets": [words.offsets],
                    "vocabulary": [zstandard.compress(vocabulary.encode())],
                    "words": [pack(np.argsort(ranked)[words.ids])],
                }
            )


def _ngram_keys(
    block: pa.Table | pa.RecordBatch, layout: BucketLayout
) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the keys of a block's n-grams in text order."""
    _, position = word_positions(block["offsets"][0].values.to_numpy())
    vocabulary = zstandard.decompress(block["vocabulary"][0].as_py()).split(b" ")
    vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    for context_len, hashes in enumerate(
        ngram_hashes(vocab_hashes[unpack_integers(block["words"][0])], layout.tables)
    ):
        yield layout.keys(context_len, hashes[position >= context_len])


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], layout: BucketLayout
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        for keys in filter(len, _ngram_keys(block, layout)):
            yield layout.runs(block["block"][0].as_py(), keys)
