"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column | None]) -> Column:
    """Combine the non-None conditions with AND. Evaluates to true if there are none."""
    return reduce(
        lambda a, b: a & b, (c for c in conditions if c is not None), F.lit(True)
    )


def switch(key: ColumnOrName, cases: Mapping[Any, Column]) -> Column:
    """Build a CASE expression that looks up ``key`` in ``cases``; null if no case matches."""
    key = as_column(key)
    (first_key, first_value), *remaining_cases = cases.items()
    result = F.when(key == first_key, first_value)
    for case_key, value in remaining_cases:
        result = result.when(key == case_key, value)
    return result


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return f"`{name.replace('`', '``')}`"
