"""Records serialized as pipe-delimited ``key=value`` fields, without escaping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.functions.text import null_if_empty


def get_field(record: ColumnOrName, key: str) -> Column:
    """Extract the first non-empty value of ``key`` that contains no ``=``; null if none exists."""
    # Padding both ends with the delimiter gives the regex a literal prefix, which is much faster.
    padded = F.concat(F.lit("|"), record, F.lit("|"))
    return null_if_empty(F.regexp_extract(padded, rf"\Q|{key}=\E([^|=]++)\|", 1))


def set_field(record: ColumnOrName, key: str, value: Column) -> Column:
    """Return the record with its first ``key`` field set to ``value``.

    The record is unchanged if the field is missing or the value is null.
    """
    record = as_column(record)
    parts = F.split(record, rf"(?<![^|])\Q{key}\E(?:=[^|]*)?(?![^|])", 2)
    updated = F.concat(F.get(parts, 0), F.lit(f"{key}="), value, F.get(parts, 1))
    return F.coalesce(updated, record)


def pack_fields(fields: Mapping[str, ColumnOrName]) -> Column:
    """Serialize the fields into one record, in order. Nulls become empty values."""
    pairs = [
        F.concat_ws("", F.lit(f"{key}="), as_column(value).cast("string"))
        for key, value in fields.items()
    ]
    return F.concat_ws("|", *pairs)
