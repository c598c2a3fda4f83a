"""Cached token counting, so that each text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import cached_property
from importlib import metadata
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail import files
from shoptrail.llm.blocks import skewed_left_join
from shoptrail.llm.texts import doc_id, apply_text_udf, sanitized_text
from shoptrail.runtime import can_broadcast, materialize, materialize_with_metrics
from shoptrail.sources.schemas import create_empty_df

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_KEYS = ["tokenizer_digest", "content_digest"]
_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_MAX_CACHED_CHARACTERS = 8_000_000


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, adding cache misses to the cache.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file on the
    driver. Texts are counted without truncation, added special tokens or padding. ``cache_dir`` is
    a shared, append-only directory: an interrupted run loses no entries, and duplicate entries
    from concurrent runs are deduplicated on read.

    Text is normalized only in ways that cannot change a count: null becomes the empty string and
    invalid UTF-8 becomes U+FFFD. Ids are passed through, so they may be null or duplicated. Empty
    input returns no rows and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    tokenizer_version = tokenizer_digest(tokenizer_file)
    keyed_df = docs.select(
        doc_id(),
        sanitized_text().alias("text"),
        F.lit(tokenizer_version).alias("tokenizer_digest"),
        F.unhex(F.sha2(sanitized_text(), 256)).alias("content_digest"),
    )
    doc_keys_df = materialize(
        keyed_df.select("doc_id", *_CACHE_KEYS, F.octet_length("text").alias("n_bytes"))
    )
    distinct_keys_df = doc_keys_df.groupBy(*_CACHE_KEYS).agg(
        F.min("doc_id").alias("doc_id")
    )
    is_miss = F.col("n_tokens").isNull()
    lookup_df, metrics = materialize_with_metrics(
        distinct_keys_df.join(
            _read_cached_counts(spark, cache_dir, tokenizer_version),
            _CACHE_KEYS,
            "left",
        ),
        misses=F.count_if(is_miss),
    )
    counts_df = lookup_df.filter(~is_miss).drop("doc_id")
    if metrics["misses"]:
        new_entries_df = materialize(
            _encode(keyed_df, lookup_df.filter(is_miss), tokenizer_file)
        )
        new_entries_df.write.mode("append").partitionBy("tokenizer_digest").parquet(
            cache_dir
        )
        counts_df = counts_df.unionByName(new_entries_df)
    result_df = skewed_left_join(doc_keys_df, counts_df, *_CACHE_KEYS)
    return result_df.select("doc_id", F.col("n_bytes").cast("bigint"), "n_tokens")


def tokenizer_digest(tokenizer_file: str) -> str:
    """Hash the tokenizer file's content with the name and version of the library that loads it."""
    library = _library(tokenizer_file)
    library_tag = f"{library} {metadata.version(library)}\n".encode()
    return hashlib.sha256(library_tag + Path(tokenizer_file).read_bytes()).hexdigest()


def _read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer_version: str
) -> DataFrame:
    if not files.exists(spark, cache_dir):
        return create_empty_df(spark, _CACHE_SCHEMA)
    cache_df = (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_dir)
        .filter(F.col("tokenizer_digest") == tokenizer_version)
    )
    return cache_df.groupBy(*_CACHE_KEYS).agg(F.min("n_tokens").alias("n_tokens"))


def _encode(
    keyed_df: DataFrame, misses_df: DataFrame, tokenizer_file: str
) -> DataFrame:
    """Build cache entries by tokenizing the minimum-id document for each cache miss.

    If the misses are small enough to broadcast, no text is shuffled.
    """
    join_key = F.struct("content_digest", "doc_id").alias("holder")
    miss_keys_df = materialize(misses_df.select(join_key))
    miss_keys_df = miss_keys_df.hint(
        "broadcast" if can_broadcast(miss_keys_df) else "shuffle_hash"
    )
    vocabulary = keyed_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    n_tokens = apply_text_udf(
        _TokenCounter(_library(tokenizer_file), vocabulary), "bigint"
    )
    uncached_df = keyed_df.select("text", "tokenizer_digest", join_key).join(
        miss_keys_df, "holder", "left_semi"
    )
    counts_df = uncached_df.withColumn("n_tokens", n_tokens)
    return counts_df.select(
        "tokenizer_digest", "holder.content_digest", "n_tokens"
    ).distinct()


def _library(tokenizer_file: str) -> str:
    if Path(tokenizer_file).suffix not in _LIBRARIES:
        raise ValueError(f"{tokenizer_file} ends in none of {', '.join(_LIBRARIES)}")
    return _LIBRARIES[Path(tokenizer_file).suffix]


class _TokenCounter:
    """Counts tokens per text within a task, loading the tokenizer lazily on first use."""

    def __init__(self, library: str, vocabulary: Broadcast):
        self._library = library
        self._vocabulary = vocabulary

    def __call__(self, texts: pa.Array) -> list[int]:
        return self._count(texts.to_pylist())

    @cached_property
    def _count(self) -> Callable[[list[str]], list[int]]:
        if self._library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self._vocabulary.value)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            return list(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )

        return (
            _CachedWordCounter(count) if _respects_word_boundaries(tokenizer) else count
        )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens are guaranteed not to span a word and its trailing whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or re.search(f"[{_WHITESPACE_CHARS}]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class _CachedWordCounter:
    """Sums memoized per-word token counts, so that repeated words are not re-encoded."""

    def __init__(self, count: Callable[[list[str]], list[int]]):
        self._count = count
        self._known: dict[str, int] = {}
        self._characters = 0

    def __call__(self, texts: list[str]) -> list[int]:
        if self._characters > _MAX_CACHED_CHARACTERS:
            self._known, self._characters = {}, 0
        word_lists = [_WORD_PATTERN.findall(text) for text in texts]
        uncached_words = list(set().union(*word_lists).difference(self._known))
        self._known.update(zip(uncached_words, self._count(uncached_words)))
        self._characters += sum(map(len, uncached_words))
        return [sum(map(self._known.__getitem__, words)) for words in word_lists]
