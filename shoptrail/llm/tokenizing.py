"""Tokenize texts into the same token ids that the underlying tokenizer library produces.

The libraries spend most of their time re-encoding repeated words. When a tokenizer's configuration
guarantees that no token spans a word boundary, each task encodes a word once, caches its ids and
builds each text's ids from the cache. All other tokenizers encode the full texts.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched, compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm.arrays import RaggedArray

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
MAX_REMEMBERED_BYTES = 64 << 20

# A word ends before one of these whitespace characters, or before this punctuation after a letter.
_BREAKS, _MARKS = b" \n", b'!"#$%&()*+,-./:;?'
# Pre-tokenizer regex that drops whitespace and separates letters from all other characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output for a word does not depend on the surrounding words.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Such tokenizers map each of these letters independently and never pre-split a run of them.
_LETTERS = "".join(c for c in map(chr, range(0x180)) if c.lower().isalpha())
_PLAIN_WORD = re.compile(f"[ \n]?[{_LETTERS}]+")
_TEXTS_PER_CALL = 512
_NOTHING = pa.chunked_array([[]], pa.large_binary())


class Encoder(ABC):
    """Base class for tokenizers whose file is broadcast and loaded lazily on the executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._file = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    @abstractmethod
    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, without added special tokens, truncation or padding."""

    @abstractmethod
    def encode_after_space(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text with a leading space. Empty texts have no ids."""

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""


def load_encoder(
    spark: SparkSession, tokenizer_file: str, plain_specials: bool = False
) -> Encoder:
    """Load a local Hugging Face tokenizers ``.json`` file or SentencePiece ``.model`` file.

    With ``plain_specials``, special token strings are encoded as ordinary text, which SentencePiece
    always does.
    """
    if Path(tokenizer_file).suffix == ".json":
        return _JsonEncoder(spark, tokenizer_file, plain_specials)
    if Path(tokenizer_file).suffix == ".model":
        return _SentencePieceEncoder(spark, tokenizer_file)
    raise ValueError(f"{tokenizer_file} ends in neither .json nor .model")


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading whitespace, and the offset of each text's first word."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    candidates = np.flatnonzero(raw[2:] <= max(_BREAKS + _MARKS))
    prev_bytes = raw.take(candidates).astype(np.int32) << 8 | raw[1:].take(candidates)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[2:][candidates] = _ENDS_WORD.take(prev_bytes) & _STARTS_WORD.take(
        raw[2:].take(candidates)
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(raw)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build bitmask tables of the word boundary types allowed after a byte pair and before a byte.

    No boundary is allowed after whitespace, or after a character with the same trailing bytes as
    whitespace. This is safe because a missed boundary does not change the token ids.
    """
    whitespace_bit, punctuation_bit = 1, 2
    ends = np.full((256, 256), whitespace_bit, np.uint8)
    starts = np.zeros(256, np.uint8)
    starts[list(_BREAKS)], starts[list(_MARKS)] = whitespace_bit, punctuation_bit
    whitespace = [*filter(str.isspace, map(chr, range(0x3001))), SPACE_MARK]
    for character in [*_LETTERS, *whitespace]:
        *leading_bytes, last_byte = character.encode()
        allowed = 0 if character in whitespace else whitespace_bit | punctuation_bit
        ends[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = allowed
    return ends.ravel(), starts


_ENDS_WORD, _STARTS_WORD = _build_boundary_tables()


def _are_single_words(tokens: list[str]) -> bool:
    # Pad with two spaces so that every position inside a token is checked for a boundary.
    words, _ = pretokenize(pa.array([f"  {token}" for token in tokens], pa.string()))
    return len(words) == len(tokens)


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)


class _WordCache:
    """Encodes texts word by word, using a size-bounded cache of token ids."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self._encode = encode
        # Both arrays grow by appending chunks, so cached entries are never copied.
        self._words = self._ids = _NOTHING

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._words = self._ids = _NOTHING
        words, text_offsets = pretokenize(texts)
        words = words.dictionary_encode()
        # Probing this batch with the cached words is faster than building a hash table of the cache.
        matches = pc.index_in(self._words, words.dictionary)
        hit_indices = matches.drop_null().to_numpy()
        cached_ids = self._ids.filter(matches.is_valid())
        miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
        new_words = words.dictionary.take(miss_indices)
        new_strings = (
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = RaggedArray.of_ints(self._encode(new_strings)).as_bytes()
        if len(new_words):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])

        dictionary_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        ids = (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .take(dictionary_order)
            .take(words.indices)
        )
        ids_by_word = RaggedArray.of_bytes(ids, np.dtype(np.int32))
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[text_offsets])


class _JsonEncoder(Encoder):
    def __init__(self, spark: SparkSession, tokenizer_file: str, plain_specials: bool):
        super().__init__(spark, tokenizer_file)
        self._plain_specials = plain_specials

    def encode(self, texts: pa.Array) -> RaggedArray:
        return (
            self._memory(texts)
            if self._memory
            else RaggedArray.of_ints(self._ask(texts.to_pylist()))
        )

    def encode_after_space(self, texts: pa.Array) -> RaggedArray:
        return self.encode(add_prefix_space(texts))

    @cached_property
    def token_bytes(self) -> pa.Array:
        # Byte-level vocabularies keep printable bytes as is and remap the rest starting at U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
        ]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        vocabulary = self._tokenizer.get_vocab()
        bytes_by_id = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            bytes_by_id[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        return pa.array(bytes_by_id, pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable the library's thread pool because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self._file.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def _ask_words(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words, passing plain ones directly to the model, which is three times faster."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        plain_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, words)))
        fallback_ids = iter(self._ask(["\n", *compress(words, map(not_, plain_mask))]))
        newline_ids = next(fallback_ids)
        for word, is_plain in zip(words, plain_mask):
            if is_plain:
                ids = [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
                yield newline_ids + ids if word[0] == "\n" else ids
            else:
                yield next(fallback_ids)

    @cached_property
    def _spelling(self) -> list[str]:
        """Translation table from plain-word code points to their normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        char_map = {letter: preprocess(letter) for letter in _LETTERS}
        char_map[" "] = preprocess(" a").removesuffix("a")
        return [
            char_map.get(chr(code_point), "")
            for code_point in range(ord(max(_LETTERS)) + 1)
        ]

    @cached_property
    def _memory(self) -> _WordCache | None:
        normalizers = _steps(self._tokenizer.normalizer, "normalizers")
        first, *rest = _steps(self._tokenizer.pre_tokenizer, "pretokenizers") or [{}]
        splits_words = first.get("use_regex") or (
            first.get("pattern") == {"Regex": _WORD_PATTERN}
            and (first["behavior"], first["invert"]) == ("Removed", True)
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        respects_word_boundaries = (
            splits_words
            and all(step in _LOCAL_NORMALISERS for step in normalizers)
            and all(step["type"] == "ByteLevel" for step in rest)
            and not any(step.get("add_prefix_space") for step in (first, *rest))
            and not any(
                token.rstrip or token.single_word or token.normalized
                for token in added_tokens
            )
            and all(token.content.strip(f" \n{_LETTERS}") for token in added_tokens)
            and _are_single_words([token.content for token in added_tokens])
        )
        return _WordCache(self._ask_words) if respects_word_boundaries else None


def _steps(part: object | None, sequence_key: str) -> list[dict]:
    """Return the config of each step of a normalizer or pre-tokenizer, which may be a sequence."""
    if part is None:
        return []
    config = json.loads(part.__getstate__())
    return config.get(sequence_key, [config])


class _SentencePieceEncoder(Encoder):
    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._memory:
            return self._memory(add_prefix_space(texts))
        return RaggedArray.of_ints(
            self._processor.encode(texts.to_pylist(), num_threads=1)
        )

    def encode_after_space(self, texts: pa.Array) -> RaggedArray:
        return self.encode(texts)

    @cached_property
    def token_bytes(self) -> pa.Array:
        bytes_by_id = [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(self._pieces)
        ]
        return pa.array(bytes_by_id, pa.large_binary())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file.value)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )

    def _ask_inside_text(self, words: list[str]) -> list[list[int]]:
        """Encode words as if mid-text, with a dummy letter to absorb SentencePiece's prefix space."""
        prefix_length = len(self._processor.encode("a"))
        encoded = self._processor.encode([f"a{word}" for word in words], num_threads=1)
        return [ids[prefix_length:] for ids in encoded]

    @cached_property
    def _memory(self) -> _WordCache | None:
        probe = f"  {''.join(map(chr, range(1, 0xD800)))}  "
        respects_word_boundaries = (
            self._processor.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
            and "<0x00>" in self._pieces
            and _are_single_words(
                [piece.replace(SPACE_MARK, " ") for piece in self._pieces]
            )
        )
        return _WordCache(self._ask_inside_text) if respects_word_boundaries else None
