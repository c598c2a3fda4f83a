"""Test galloping search and cross-tokenizer alignment against reference implementations."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm import alignment, queries
from shoptrail.llm.galloping import galloping_search
from tests.llm.support import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    tokenizer_file,
)
from tests.support import get_executed_plan, collect_sorted_rows

SHORT_ROWS = [
    *((n, generate_text(n, n)) for n in range(1, 30)),
    (30, "<|endoftext|> and <s> and <0x41> are ordinary text"),
    (31, "a literal ▁ comes back as a space, so this text has no tokens"),
    (32, "   12345678901234567890 " + "=" * 70 + " " * 40 + "кириллица 学校 🙂\r\n"),
]


@pytest.fixture
def pair(spark):
    names = (queries.TOKENIZER, queries.PIECE_TOKENIZER)
    return alignment.TokenizerPair(spark, *map(tokenizer_file, names))


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char_to_byte = {chr(byte): byte for byte in printable_bytes}
    char_to_byte |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted({*range(256)} - {*printable_bytes}))
    }
    return (
        tokenizer_a,
        char_to_byte,
        SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_TOKENIZER)),
    )


def get_tokens_by_end_offset(text: str | None) -> list[dict[int, int]]:
    """Return a mapping from end byte offset to token ID for each of tokenizers A and B."""
    if not text:
        return [{}, {}]
    tokenizer_a, char_to_byte, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_bytes = [bytes(map(char_to_byte.get, tokenizer_a.id_to_token(i))) for i in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [{}, {}]
    encodings = ((a_bytes, a_ids), (b_bytes, b_ids))
    return [
        dict(zip(accumulate(map(len, token_bytes)), ids))
        for token_bytes, ids in encodings
    ]


def build_expected_report(rows: list[tuple]) -> list[tuple]:
    tokens = [get_tokens_by_end_offset(text) for _, text in rows]
    counts = Counter((a[end], b[end]) for a, b in tokens for end in a.keys() & b.keys())
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    report = []
    for (doc_id, _), (a, b) in zip(rows, tokens):
        boundaries = sorted(a.keys() & b.keys())
        groups = ";".join(
            "|".join(
                ",".join(str(token_map[end]) for end in offsets if end in token_map)
                for token_map in (a, b)
            )
            for offsets in (
                range(low + 1, high + 1) for low, high in pairwise([0, *boundaries])
            )
        )
        n_best = sum(counts[a[end], b[end]] == max_counts[b[end]] for end in boundaries)
        count_sum = sum(counts[a[end], b[end]] for end in boundaries)
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        report.append(
            (
                doc_id,
                len(a),
                len(b),
                len(boundaries),
                len(boundaries),
                n_best,
                count_sum,
                digest,
            )
        )
    return sort_rows(report)


@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(0, 2000), st.integers(0, 2000), st.integers(0, 99))
def test_galloping_search_matches_binary_search(n_needles, n_values, seed):
    rng = np.random.default_rng(seed)
    needles, haystack = (
        np.unique(rng.integers(0, 3000, n)) for n in (n_needles, n_values)
    )
    ranks, found = galloping_search(needles, haystack)
    assert ranks.tolist() == np.searchsorted(haystack, needles).tolist()
    assert found.tolist() == np.isin(needles, haystack).tolist()


def test_shared_boundaries_and_overlaps_match_brute_force(spark, pair):
    aligned = alignment.align(documents(spark, [(None, None), *SHORT_ROWS]), pair)
    assert "Exchange" not in get_executed_plan(aligned)
    assert len(rows := aligned.collect()) == len(SHORT_ROWS) + 1
    assert {np.sign(len(row.a_ids) - len(row.b_ids)) for row in rows} == {-1, 0, 1}
    for row in rows:
        a, b = get_tokens_by_end_offset(dict(SHORT_ROWS).get(row.doc_id))
        assert (row.a_ids, row.b_ids) == ([*a.values()], [*b.values()])
        assert row.a_cuts == [n for n, end in enumerate(a, 1) if end in b]
        assert row.b_cuts == [n for n, end in enumerate(b, 1) if end in a]
        expected_overlaps = [
            [
                n
                for n, (b_start, b_end) in enumerate(pairwise([0, *b]))
                if b_start < a_end and a_start < b_end
            ]
            for a_start, a_end in pairwise([0, *a])
        ]
        assert [
            [*range(*bounds)] for bounds in zip(row.b_from, row.b_until)
        ] == expected_overlaps


def test_report_matches_reference_on_edge_cases(spark, tmp_path):
    rows = [*make_edge_case_rows(), *SHORT_ROWS]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        queries.tokenizer_agreement(spark, str(tmp_path))
    ) == build_expected_report(rows)


def test_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        queries.tokenizer_agreement(spark, data_dir)
    ) == build_expected_report(rows)


def test_links_missing_from_reference_corpus_score_zero(spark, pair):
    empty_counts = alignment.count_links(documents(spark, []), pair)
    assert (
        empty_counts.isEmpty() and alignment.align(documents(spark, []), pair).isEmpty()
    )
    scored = alignment.score_alignments(
        documents(spark, [(1, "the")]), pair, empty_counts
    )
    assert collect_sorted_rows(scored, "groups", "n_best", "count_sum") == [
        ("262|272", 0, 0)
    ]


def test_alignment_is_empty_when_tokenizer_does_not_round_trip(spark):
    names = (queries.FILE_TOKENIZER, queries.PIECE_TOKENIZER)
    pair = alignment.TokenizerPair(spark, *map(tokenizer_file, names))
    aligned = alignment.align(documents(spark, [(1, "Two words")]), pair)
    assert collect_sorted_rows(aligned) == [(1, [], [], [], [], [], [])]
