"""Optional filter predicates.

Each function returns None when its parameter is unset, which ``columns.all_of`` treats as no
filter. A configured predicate never matches a null or empty value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column


def in_range(col: ColumnOrName, lower: int | None, upper: int | None) -> Column | None:
    """Build an inclusive range predicate, or return None unless both bounds are set."""
    if lower is None or upper is None:
        return None
    return as_column(col).between(lower, upper)


def is_in(col: ColumnOrName, allowed_values: Sequence[str] | None) -> Column | None:
    """Check whether the column, cast to string, exactly matches one of ``allowed_values``."""
    if allowed_values is None:
        return None
    return (
        as_column(col).cast("string").isin([value for value in allowed_values if value])
    )


def equal_to(col: ColumnOrName, expected: str | None) -> Column | None:
    return is_in(col, None if expected is None else [expected])


def any_in(col: ColumnOrName, allowed_values: Sequence[str] | None) -> Column | None:
    """Aggregate to true if any value is in ``allowed_values``, without collecting a list."""
    predicate = is_in(col, allowed_values)
    return None if predicate is None else F.bool_or(predicate)
