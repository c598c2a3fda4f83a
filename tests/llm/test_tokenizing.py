"""Tests that encoding with the word cache yields the same token IDs as the reference libraries."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, normalizers

from shoptrail.llm import tokenizing
from shoptrail.llm.tokenizing import pretokenize, load_encoder
from tests.llm.support import generate_text, tokenizer_file

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0\u2003\u2028\u3000▁,.'!-/?<s1aZéÿªµßœŉİΣ学🙂\u0301",
    *[
        "  ",
        "\n\n",
        "'ll",
        " the",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<0x41>",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    max_size=4,
)


def load_reference_encoder(path: str, plain_specials: bool = False):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return (
        encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        .to_arrow()
        .to_pylist()
    )


@pytest.mark.parametrize(
    "name, plain_specials",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
        ("piece_bpe_32k.model", True),
    ],
)
def test_cached_encoding_matches_full_text_encoding(spark, name, plain_specials):
    encoder = load_encoder(spark, tokenizer_file(name), plain_specials)
    reference_encode = load_reference_encoder(tokenizer_file(name), plain_specials)
    assert encoder._memory

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("change", ["phrase", "word", "normaliser"])
def test_cross_word_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    if change == "normaliser":
        tokenizer.normalizer = normalizers.Replace("w Y", "-")
    else:
        added_token = "New York" if change == "phrase" else "orkish"
        tokenizer.add_tokens([AddedToken(added_token, normalized=False)])
    tokenizer.save(path := str(tmp_path / "changed.json"))
    text = "in New York, Yorkish"
    assert encode_texts(load_encoder(spark, path), [text]) == [
        load_reference_encoder(path)(text)
    ]


def test_word_cache_is_cleared_when_full(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 500)
    path = tokenizer_file("piece_bpe_32k.model")
    encoder = load_encoder(spark, path)
    reference_encode = load_reference_encoder(path)
    for text in (generate_text(seed, 80) for seed in range(5)):
        assert encode_texts(encoder, [text]) == [reference_encode(text)]
        assert len(encoder._memory._words) <= 80


def test_pretokenize_preserves_leading_whitespace():
    words, offsets = pretokenize(pa.array(["one  two, 3.5\nend ", "", "x"]))
    assert words.to_pylist() == [b"one", b"  two", b",", b" 3.5", b"\nend", b" ", b"x"]
    assert offsets.tolist() == [0, 6, 6, 7]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        load_encoder(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
