"""String helpers for comma-separated lists, labels and text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.functions.numbers import parse_integer


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def id_entries(text: ColumnOrName) -> Column:
    """Parse a comma-separated list into an array of bigints, with null for each invalid entry."""
    return F.transform(F.split(text, ","), lambda entry: parse_integer(entry))


def id_list(text: ColumnOrName) -> Column:
    """Parse comma-separated ids in order, keeping duplicates and dropping invalid entries."""
    return F.array_compact(id_entries(text))


def comma_join(values: ColumnOrName) -> Column:
    return F.array_join(as_column(values).cast("array<string>"), ",")


def concat_distinct(col: ColumnOrName) -> Column:
    """Aggregate distinct non-null values into a sorted, comma-separated string; '' if none."""
    return comma_join(F.sort_array(F.collect_set(col)))


def concat_ordered(
    col: Column, *order_by: ColumnOrName, separator: str = ","
) -> Column:
    """Aggregate non-null values into a string sorted by ``order_by``. Meant for small groups."""
    entry = F.when(
        col.isNotNull(), F.struct(*order_by, col.cast("string").alias("text"))
    )
    return F.array_join(F.sort_array(F.collect_list(entry))["text"], separator)


def id_label(
    identifier: ColumnOrName, name: ColumnOrName, separator: str = ":"
) -> Column:
    """Build an ``id:name`` label; null if either part is null."""
    return F.concat(as_column(identifier).cast("string"), F.lit(separator), name)


def trim_commas(text: ColumnOrName) -> Column:
    """Strip one comma from each end of a list."""
    return F.regexp_replace(text, r"\A,|,\z", "")


def pad_code(text: ColumnOrName) -> Column:
    """Zero-pad a one-character code to two characters. Longer codes are not truncated."""
    text = as_column(text).cast("string")
    return F.when(F.length(text) == 1, F.lpad(text, 2, "0")).otherwise(text)
