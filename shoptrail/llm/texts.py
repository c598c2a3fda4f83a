"""Helpers for passing texts to Python UDFs in bounded-size chunks and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptrail.llm.arrays import mix64

CHUNK_BYTES = 2 << 20
ROW_KEY_TYPE = "struct<doc_id bigint, text_hash bigint>"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique."""
    # A materialized key has nullable fields. Match that type to avoid a cast and an extra shuffle.
    return F.struct(doc_id(), F.xxhash64(sanitized_text())).cast(ROW_KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts, each at most ``max_bytes`` excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(func: Callable[[pa.Array], Collection], return_type: str) -> Column:
    """Apply ``func`` to ``sanitized_text`` as an Arrow UDF. It must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts):
                yield pa.array(func(texts[chunk]), arrow_type)

    return F.arrow_udf(apply, return_type)(sanitized_text())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> TokenizedTexts:
    """Split texts on whitespace, dropping words that are empty after ``normalize``."""
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    ids = encoded.indices.to_numpy()
    if normalize:
        normalized = normalize(vocabulary).dictionary_encode()
        vocabulary = normalized.dictionary
        ids = normalized.indices.to_numpy()[ids]
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[ids]
    cumulative_words = np.concatenate([[0], np.cumsum(is_word)])
    return TokenizedTexts(
        vocabulary, ids[is_word], cumulative_words[word_lists.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(word_hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hashes of the n-grams ending at each position.

    The first n - 1 values of each text cross a text boundary and are invalid.
    """
    hashes = word_hashes
    yield hashes
    for _ in range(order - 1):
        hashes = mix64(np.roll(hashes, 1)) + word_hashes
        yield hashes


def word_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and its position within that text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return text_indices, np.arange(len(text_indices)) - offsets[text_indices]
