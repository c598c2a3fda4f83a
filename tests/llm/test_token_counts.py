"""Test that token counts match the tokenizer libraries and that cached texts are not re-encoded."""

import hashlib
import os
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.token_counts import (
    _CachedWordCounter,
    count_tokens,
    tokenizer_digest,
)
from tests.llm.support import (
    sort_rows,
    documents,
    make_edge_case_rows,
    read_rows,
    table,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [*" \t\n\r\x1c\x85\xa0\u2003\u200b\u180eaé1!'", "'s", "<|endoftext|>"]


def vocabulary(name: str = queries.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def counter(name: str = queries.TOKENIZER):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=vocabulary(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected(rows, name: str = queries.TOKENIZER) -> list[tuple]:
    return sort_rows(
        (i, len((text or "").encode()), counter(name)(text or "")) for i, text in rows
    )


def test_report_counts_tokens_for_every_document(spark, sample_dir):
    counts = expected(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 512) for row in counts
    ]


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_tokenizer_library(spark, tmp_path, as_if_large, name):
    rows = [
        *make_edge_case_rows(),
        (1, "a  <|endoftext|> b"),
        (1, "e\u0301"),
        (2, "\u00e9"),
        (None, None),
    ]
    counts_df = count_tokens(
        documents(spark, rows), vocabulary(name), str(tmp_path / "cache")
    )
    assert collect_sorted_rows(counts_df) == expected(rows, name)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_per_word_counting_matches_full_text_count(fragments):
    text, count_fn = "".join(fragments), counter()
    assert _CachedWordCounter(lambda texts: list(map(count_fn, texts)))([text]) == [
        count_fn(text)
    ]


def test_only_distinct_cache_misses_are_appended(spark, tmp_path):
    cache_path = str(tmp_path / "cache")

    def run_and_count_cache_entries(texts, name=queries.TOKENIZER) -> int:
        rows = list(enumerate(texts))
        counts_df = count_tokens(documents(spark, rows), vocabulary(name), cache_path)
        assert collect_sorted_rows(counts_df) == expected(rows, name)
        return spark.read.parquet(cache_path).count()

    assert run_and_count_cache_entries(["tea", "tea", None, ""]) == 2
    assert run_and_count_cache_entries(["tea", "green tea"]) == 3
    assert run_and_count_cache_entries(["green tea"]) == 3
    assert run_and_count_cache_entries(["tea"], "piece_bpe_32k.model") == 4


def test_cache_hit_skips_encoding_and_ignores_duplicate_entries(spark, tmp_path):
    entry = (hashlib.sha256(b"tea").digest(), 99, tokenizer_digest(vocabulary()))
    schema = "content_digest binary, n_tokens bigint, tokenizer_digest string"
    cache_path = str(tmp_path / "cache")
    table(spark, schema, [entry, entry]).write.partitionBy("tokenizer_digest").parquet(
        cache_path
    )
    counts_df = count_tokens(documents(spark, [(1, "tea")]), vocabulary(), cache_path)
    assert collect_sorted_rows(counts_df) == [(1, 3, 99)]


def test_handles_invalid_utf8_and_empty_input(spark, tmp_path):
    # The invalid UTF-8 text is synthetic test data.
    invalid_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff' AS string) AS text")
    assert (
        collect_sorted_rows(
            count_tokens(invalid_df.limit(0), vocabulary(), str(tmp_path / "a"))
        )
        == []
    )
    counts_df = count_tokens(invalid_df, vocabulary(), str(tmp_path / "b"))
    assert collect_sorted_rows(counts_df) == expected([(1, "a\ufffd")])
