"""Exact sets of 64-bit IDs as sparse bitmaps, stored as one row per non-zero 64-bit word.

The ``word`` with index ``n`` holds one bit for each of the 64 IDs starting at ``64 * n``. Union,
intersection and difference map to Spark's bitwise functions on each word, and large sets are
partitioned like any other table. Spark's built-in bitmaps take 4 KB each, too much for sparse IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OFFSET_BITS = 6
_WORD_SIZE = 1 << _OFFSET_BITS


def word_index(id_col: str) -> Column:
    return F.shiftright(id_col, _OFFSET_BITS).alias("word")


def bit_mask(id_col: str) -> Column:
    """Return the ID's bit mask within its word. Use ``bit_or`` to build sets and their unions."""
    bit_offset = F.pmod(id_col, F.lit(_WORD_SIZE)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def set_size(bits_col: str) -> Column:
    """Return an aggregate that counts the IDs across a set's words."""
    return F.sum(F.bit_count(bits_col))


def members(bitmaps: DataFrame, bits_col: str, id_col: str) -> DataFrame:
    """Explode bitmaps into one row per ID, replacing ``word`` and ``bits_col`` with ``id_col``."""
    offsets = bitmaps.withColumn(
        id_col, F.explode(F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1)))
    )
    decoded_id = F.shiftleft("word", _OFFSET_BITS) + F.col(id_col)
    set_bits = offsets.filter(F.bit_get(bits_col, F.col(id_col)) == 1)
    return set_bits.withColumn(id_col, decoded_id).drop("word", bits_col)
