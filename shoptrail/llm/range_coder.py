"""Compress token ids into self-contained blocks with an adaptive, context-mixing range coder.

Each id is encoded under a mixture of three models: the frequency of every id so far (order 0), the
id predicted from the previous id (order 1), and the id predicted from the previous two (order 2).
The mixture weights depend on the confidence in those two predictions and are learned online. The
decoder applies the same updates from the ids it has decoded, so no model is stored, and every block
starts with a fresh model. All computation uses exact integer arithmetic.

A block is split into lanes of consecutive ids. Each lane has its own coder, all lanes share the
model, and one vectorized step encodes the next id of every lane. The format is little-endian::

    4 bytes   magic bytes TKB1
    uint32    CRC-32 of the rest of the block
    uint64    number of ids
    uint32    CRC-32 of the ids as uint32
    uint32    number of lanes
    uint32    size of the directory
    directory zlib-compressed uint32s: word count per lane, then the delta-encoded distinct ids
    words     uint32s: the coder output, concatenated in lane order
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np
import pyarrow as pa

MAGIC = b"TKB1"
MAX_DISTINCT_IDS = 1 << 19

_SEAL, _HEADER = "<4sI", "<QIII"
_SEAL_SIZE, _HEADER_SIZE = map(struct.calcsize, (_SEAL, _HEADER))
_WORD_BITS = 32
# An interval is a weight times a normalized frequency (share), and must fit in a 32-bit integer.
_WEIGHT_BITS = 10
_MAX_SHARE_BITS = 20
_ORDER_2_BITS = 18
_HASH_FACTOR = 0x9E3779B97F4A7C15
# Counts and weights converge quickly, so after warmup they are updated from a sample of the steps.
_WARMUP_STEPS = 32
_STEPS_PER_UPDATE = 7
_MAX_UPDATES_PER_REFRESH = 8

# A context stores a prediction and its confidence: 0 if empty, raised by hits, lowered by misses.
_CONFIDENCE_BITS = 3
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
# Two weight sets per pair of confidence levels: one if the predictions agree, one if they differ.
_WEIGHT_SETS = 2 * _CONFIDENCE_LEVELS**2


class CorruptBlockError(ValueError):
    """Raised when a token block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Encode any number of uint32 ids, with at most ``MAX_DISTINCT_IDS`` distinct values."""
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet, symbols = _ids_to_symbols(ids)
    # Each lane adds about 7 bytes of overhead, so avoid very short lanes.
    n_lanes = min(math.isqrt(15 * len(ids)), len(ids) // 250) or 1
    n_steps = math.ceil(len(ids) / n_lanes)
    grid = (
        np.pad(symbols, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = _MixtureModel(len(alphabet), n_lanes)
    encoder = _MultiLaneEncoder(n_lanes, n_steps, model.total_bits)
    for row in grid:
        encoder.put(*model.take_in(row))
    sizes, words = encoder.finish()
    directory = zlib.compress(
        np.concatenate([sizes, np.diff(alphabet, prepend=0)]).astype("<u4")
    )
    header = struct.pack(_HEADER, len(ids), zlib.crc32(ids), n_lanes, len(directory))
    body = b"".join([header, directory, words.astype("<u4").tobytes()])
    return struct.pack(_SEAL, MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's ids. Raises ``CorruptBlockError`` if the byte or id checksum fails."""
    body = memoryview(block)[_SEAL_SIZE:]
    if len(body) < _HEADER_SIZE or struct.unpack_from(_SEAL, block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    n_ids, checksum, n_lanes, directory_size = struct.unpack_from(_HEADER, body)
    directory = np.frombuffer(
        zlib.decompress(body[_HEADER_SIZE:][:directory_size]), "<u4"
    )
    alphabet = np.cumsum(directory[n_lanes:]).astype("<u4")
    words = np.frombuffer(body[_HEADER_SIZE + directory_size :], "<u4")
    model = _MixtureModel(len(alphabet), n_lanes)
    decoder = _MultiLaneDecoder(directory[:n_lanes], words, model.total_bits)
    grid = np.empty((math.ceil(n_ids / n_lanes), n_lanes), "<u4")
    for row in grid:
        symbols = model.symbols_at(decoder.positions())
        decoder.drop(*model.take_in(symbols))
        row[:] = alphabet.take(symbols)
    ids = grid.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _ids_to_symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the alphabet (the sorted distinct ids) and each id's symbol (its alphabet index)."""
    encoded = pa.array(ids).dictionary_encode()
    if len(encoded.dictionary) > MAX_DISTINCT_IDS:
        raise ValueError(f"a block can hold at most {MAX_DISTINCT_IDS} different ids")
    alphabet, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return (
        alphabet.astype(np.int64),
        inverse.astype(np.int32)[encoded.indices.to_numpy()],
    )


class _MixtureModel:
    """Next-symbol probabilities for each lane, as intervals that sum to ``2 ** total_bits``.

    A symbol's interval is its weighted order-0 frequency plus the mass of each matching prediction.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        n_symbols = max(n_symbols, 1)
        self._share_bits = min(n_symbols.bit_length() + 4, _MAX_SHARE_BITS)
        self.total_bits = self._share_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Contribution of orders 0, 1 and 2 to the coded symbols' probabilities, per weight set.
        self._credit = np.zeros((3, _WEIGHT_SETS), np.int64)
        self._contexts = np.zeros(n_symbols + (1 << _ORDER_2_BITS), np.int32)
        self._slots = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        self._steps, self._unlearned = 0, []
        self._refresh()
        self._predict()

    def symbols_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given positions."""
        (order1_pred, order2_pred), (order1_mass, order2_mass) = (
            self._guesses,
            self._masses,
        )
        pred_starts = self._starts.take(self._guesses) * self._base_weight
        pred_starts[0] += order2_mass * (order2_pred < order1_pred)
        pred_starts[1] += order1_mass * (order1_pred <= order2_pred)
        mass_below = np.minimum(
            positions - np.minimum(pred_starts, positions), self._masses
        )
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._shares), dtype=np.int32), self._shares
            )
        return self._owners.take(
            (positions - mass_below[0] - mass_below[1]) // self._base_weight
        )

    def take_in(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols' interval starts and sizes, and advance the model by one step."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        hit_mass = self._masses * hits
        mass_below = self._masses * (self._guesses < symbols)
        starts = (
            self._starts.take(indices) * self._base_weight
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._shares.take(indices) * self._base_weight + hit_mass[0] + hit_mass[1]
        )

        # Keep a prediction after a miss if its confidence is above 1. If several lanes write to
        # the same context, the last write wins.
        keep_pred = self._trust > 1
        new_preds = symbols + (self._guesses - symbols) * keep_pred
        confidence = (self._trust - 2) * keep_pred + 1 + hits + (hits & keep_pred)
        confidence -= confidence >> _CONFIDENCE_BITS
        self._contexts.put(self._slots, new_preds << _CONFIDENCE_BITS | confidence)
        pair_hashes = (self._slots[0] << _MAX_SHARE_BITS | indices).view(
            np.uint64
        ) * _HASH_FACTOR
        self._slots[1] = (pair_hashes >> 64 - _ORDER_2_BITS) + len(self._counts)
        self._slots[0] = indices

        self._steps += 1
        if self._steps < _WARMUP_STEPS or self._steps % _STEPS_PER_UPDATE == 0:
            hit_lanes = np.flatnonzero(hits[0] | hits[1])
            hit_stats = (
                values.take(hit_lanes) for values in (self._sets, sizes, *hit_mass)
            )
            self._unlearned.append((symbols, self._sets, *hit_stats))
        if len(self._unlearned) >= min(self._steps // 3, _MAX_UPDATES_PER_REFRESH):
            self._learn()
            self._refresh()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        entries = self._contexts.take(self._slots)
        self._guesses, self._trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _CONFIDENCE_LEVELS - 1,
        )
        preds_agree = self._guesses[0] == self._guesses[1]
        self._sets = (
            self._trust[0] << _CONFIDENCE_BITS | self._trust[1]
        ) << 1 | preds_agree
        weights = self._weights.take(self._sets, axis=1)
        self._base_weight, self._masses = weights[0], weights[1:]

    def _learn(self) -> None:
        """Update the symbol counts and each order's contribution from the buffered steps."""
        symbols, weight_sets, hit_sets, sizes, *hit_mass = map(
            np.concatenate, zip(*self._unlearned)
        )
        self._unlearned.clear()
        self._counts += 4 * np.bincount(symbols, minlength=len(self._counts))
        total = np.bincount(weight_sets, minlength=_WEIGHT_SETS) << _WEIGHT_BITS
        posteriors = (np.array(hit_mass, np.int64) << _WEIGHT_BITS) // sizes
        order1, order2 = (
            np.bincount(hit_sets, p, _WEIGHT_SETS).astype(np.int64) for p in posteriors
        )
        self._credit = self._credit // 2 + [total - order1 - order2, order1, order2]

    def _refresh(self) -> None:
        self._shares = _apportion(self._counts, 1 << self._share_bits)
        self._starts = np.cumsum(self._shares, dtype=np.int32) - self._shares
        self._owners = None
        self._weights = _apportion(
            self._credit + (1 << _WEIGHT_BITS), 1 << _WEIGHT_BITS
        )
        self._weights[1:] <<= self._share_bits


def _apportion(weights: np.ndarray, total: int) -> np.ndarray:
    """Split ``total`` along axis 0 into integers of at least 1, in proportion to ``weights``."""
    cumulative = np.cumsum(weights, axis=0)
    shares = 1 + np.diff(
        cumulative * (total - len(weights)) // cumulative[-1], axis=0, prepend=0
    )
    return shares.astype(np.int32)


class _MultiLaneEncoder:
    """One 64-bit range encoder per lane. Each emits a word when its range falls below 2 ** 32."""

    def __init__(self, n_lanes: int, n_steps: int, total_bits: int):
        self._total_bits = total_bits
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = ~self._low
        self._carry = np.zeros(n_lanes, bool)
        self._words = np.empty((n_steps + 2, n_lanes), np.uint32)
        self._carries = np.zeros(self._words.shape, bool)
        self._next = np.arange(n_lanes)

    def put(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        scale = self._range >> self._total_bits
        offsets = scale * starts
        self._low += offsets
        self._carry |= self._low < offsets
        self._range = scale * sizes
        self._shift(np.flatnonzero(self._range < 1 << _WORD_BITS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoders and return the word count per lane and the concatenated words."""
        n_lanes = len(self._low)
        for _ in range(2):
            self._shift(np.arange(n_lanes))
        sizes = self._next // n_lanes
        words = self._words[: sizes.max()]
        carries = self._carries[: sizes.max()]
        while carries.any():
            carries = np.roll(carries, -1, axis=0)
            words += carries
            carries &= words == 0
        return sizes, words.T[np.arange(len(words)) < sizes[:, None]]

    def _shift(self, lanes: np.ndarray) -> None:
        # Record the carry with its word; ``finish`` propagates it to the previous word.
        low = self._low.take(lanes)
        indices = self._next.take(lanes)
        self._words.put(indices, (low >> _WORD_BITS).astype(np.uint32))
        self._carries.put(indices, self._carry.take(lanes))
        self._next[lanes] = indices + len(self._low)
        self._carry[lanes] = False
        self._low[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _MultiLaneDecoder:
    def __init__(self, sizes: np.ndarray, words: np.ndarray, total_bits: int):
        self._total_bits = total_bits
        self._words = words.astype(np.uint64)
        lane_starts = np.cumsum(sizes, dtype=np.int64) - sizes
        self._code = (
            self._words[lane_starts] << _WORD_BITS | self._words[lane_starts + 1]
        )
        self._range = ~np.zeros(len(sizes), np.uint64)
        self._next = lane_starts + 2

    def positions(self) -> np.ndarray:
        return (self._code // (self._range >> self._total_bits)).view(np.int64)

    def drop(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        scale = self._range >> self._total_bits
        self._code -= scale * starts
        self._range = scale * sizes
        lanes = np.flatnonzero(self._range < 1 << _WORD_BITS)
        indices = self._next.take(lanes)
        self._code[lanes] = self._code.take(lanes) << _WORD_BITS | self._words.take(
            indices
        )
        self._range[lanes] <<= _WORD_BITS
        self._next[lanes] = indices + 1
