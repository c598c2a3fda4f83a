"""Tests for the range coder and token file round trips, checked against the tokenizer."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.range_coder import CorruptBlockError, decode_block, encode_block
from shoptrail.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    tokenizer_file,
)
from tests.support import get_executed_plan, collect_sorted_rows

RNG = np.random.default_rng(0)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def build_expected_token_stream(rows: list[tuple]) -> list[tuple]:
    """Tokenize the sorted rows sequentially into ``(doc_id, start, n_tokens, ids)`` tuples."""
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.FILE_TOKENIZER))
    stream = []
    start = 0
    for doc_id, text in sort_rows(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        stream.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return stream


def write(spark, rows, folder, **sizes) -> str:
    docs_df = documents(spark, rows).repartition(3)
    write_token_files(
        docs_df, tokenizer_file(queries.FILE_TOKENIZER), str(folder), 1, **sizes
    )
    return str(folder)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=40),
    st.integers(1, 30),
)
def test_arbitrary_ids_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_independent_ids_compress_close_to_entropy():
    probs = 1 / np.arange(1, 501) / np.sum(1 / np.arange(1, 501))
    entropy = -np.sum(probs * np.log2(probs))
    assert entropy < bits_per_id(RNG.choice(500, 400_000, p=probs)) < entropy + 0.4
    assert bits_per_id(np.zeros(400_000)) < 0.3


@pytest.mark.parametrize("order", [1, 2])
def test_coder_learns_each_context_order(order):
    transitions = RNG.permuted(np.broadcast_to(np.arange(32), (32,) * order), axis=-1).T
    ids = RNG.integers(0, 32, (300, 1000))
    for step in range(order, len(ids)):
        predictable = RNG.random(1000) < 0.9
        ids[step, predictable] = transitions[
            tuple(ids[step - order : step, predictable])
        ]
    # The IDs are uniformly distributed (5 bits each), but their conditional entropy is 0.95 bits.
    assert bits_per_id(ids.T.ravel()) < 1.3


def test_detects_corruption_anywhere_in_block():
    # These blocks are intentionally corrupted for the test.
    block = encode_block(RNG.integers(0, 50, 200))
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped, block[:-1], block + b"\0", b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((n * 7 % 300, generate_text(n, n)) for n in range(300)),
        (400, "<|endoftext|>"),
    ]
    rows += [(150, generate_text(150, 150))] * 200
    output_dir = write(spark, rows, tmp_path, block_tokens=5_000, shard_bytes=100_000)
    blocks = pq.read_table(tmp_path / "blocks")
    assert len(blocks) > len(blocks["shard"].unique()) > 5
    expected = build_expected_token_stream(rows)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected

    start, stop = expected[40][1] + 1, expected[60][1]
    assert (
        collect_sorted_rows(read_token_files(spark, output_dir, start, stop))
        == expected[40:60]
    )
    assert read_token_files(spark, output_dir, start, start).isEmpty()


def test_order_of_duplicate_doc_ids_is_independent_of_input_order(spark, tmp_path):
    rows = [(1, generate_text(n, 5)) for n in range(20)]
    dir_a = write(spark, rows, tmp_path / "one")
    dir_b = write(spark, rows[::-1], tmp_path / "other")
    assert collect_sorted_rows(read_token_files(spark, dir_a)) == collect_sorted_rows(
        read_token_files(spark, dir_b)
    )


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert read_token_files(spark, write(spark, [], tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, [(1, "text")], tmp_path)


def test_corrupt_block_fails_only_overlapping_reads(spark, tmp_path):
    rows = [(n, generate_text(n, 50)) for n in range(4)]
    write(spark, rows, tmp_path / "sound", block_tokens=1)
    # The last block of the copy is intentionally corrupted for the test.
    blocks = pq.read_table(tmp_path / "sound" / "blocks").sort_by("offset")
    *intact_blocks, last_block = blocks["content"].to_pylist()
    blocks = blocks.set_column(
        5, "content", pa.array([*intact_blocks, last_block[:-4]])
    )
    pq.write_to_dataset(blocks, tmp_path / "blocks")
    pq.write_to_dataset(
        pq.read_table(tmp_path / "sound" / "shards"), tmp_path / "shards"
    )
    expected = build_expected_token_stream(rows)
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path), stop=expected[3][1]))
        == expected[:3]
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("copies", [0, 2])
def test_missing_or_duplicate_shard_fails_only_overlapping_reads(
    spark, tmp_path, copies
):
    rows = [(n, generate_text(n, 50)) for n in range(30)]
    write(spark, rows, tmp_path / "sound", shard_bytes=3000)
    # The last shard of the copy is intentionally dropped or duplicated for the test.
    blocks = pq.read_table(tmp_path / "sound" / "blocks").sort_by("shard")
    *intact_blocks, last_block = (blocks.slice(i, 1) for i in range(len(blocks)))
    pq.write_to_dataset(
        pa.concat_tables(intact_blocks + [last_block] * copies), tmp_path / "blocks"
    )
    pq.write_to_dataset(
        pq.read_table(tmp_path / "sound" / "shards"), tmp_path / "shards"
    )
    head_df = read_token_files(spark, str(tmp_path), stop=1)
    assert "DataFilters: [isnotnull(shard" in get_executed_plan(
        head_df
    ) and " <= 0)" in get_executed_plan(head_df)
    assert collect_sorted_rows(head_df) == build_expected_token_stream(rows)[:1]
    with pytest.raises(CorruptBlockError, match="no longer has"):
        read_token_files(spark, str(tmp_path))


def test_token_file_index_matches_tokenizer_on_sample_data(spark, sample_dir):
    stream = build_expected_token_stream(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(*index_fields, zlib.crc32(ids)) for *index_fields, ids in stream]
    assert collect_sorted_rows(queries.token_file_index(spark, sample_dir)) == expected
