"""NumPy helpers for the work inside tasks."""

from __future__ import annotations

import io
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Lists of numbers, laid end to end: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_ints(cls, lists: Iterable[list[int]]) -> RaggedArray:
        values, offsets = [], [0]
        for numbers in lists:
            values += numbers
            offsets.append(len(values))
        return cls(np.array(values, np.int32), np.array(offsets))

    @classmethod
    def of_bytes(cls, packed: pa.Array, dtype: np.dtype) -> RaggedArray:
        """The reverse of ``as_bytes``, for an array that is not a slice."""
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(packed) + 1) // dtype.itemsize
        return cls(np.frombuffer(data, dtype, offsets[-1]), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> RaggedArray:
        return RaggedArray.of_bytes(self.as_bytes().take(rows), self.values.dtype)

    def as_bytes(self) -> pa.Array:
        """Each list as the bytes of its numbers, which are not copied."""
        parts = (self.offsets * self.values.itemsize, np.ascontiguousarray(self.values))
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        totals = np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])
        return np.diff(totals[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets, self.values.astype(np.int32, copy=False)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values, one to one (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the ranges, the number of its range and its value."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (stops - np.cumsum(sizes))[owner]


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Several arrays as one value of a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(value: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(value), []
    while buffer.tell() < len(value):
        arrays.append(np.load(buffer))
    return arrays
