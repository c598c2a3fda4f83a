"""Binned range joins for intervals that share no equi-join key.

Spark would run a nested loop join for such a condition. Instead, each interval is assigned a bin
width close to its own length, from an exponential series of widths, so it covers at most five bins
whether it is a second or a century long. Rows are then equi-joined on the bin, so the only false
candidates are nearby intervals.

A span names the integer columns holding an interval's start and end, both inclusive. Rows with a
null or reversed span match nothing. The two tables must have no column name in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import HotKeys, skew_join
from shoptrail.runtime import materialize_with_metrics

Span = tuple[str, str]

_SCALE, _BIN = "_scale", "_bin"
_BITS_PER_LEVEL = 2


def containment_join(
    outer_df: DataFrame, outer_span: Span, inner_df: DataFrame, inner_span: Span
) -> DataFrame:
    """Return every pair of rows in which ``outer_span`` fully contains ``inner_span``."""
    binned_outer, metrics = materialize_with_metrics(
        _filter_valid_spans(outer_df, outer_span)
        .withColumn(_SCALE, _scale(outer_span))
        .withColumn(_BIN, F.explode(F.sequence(*map(_bin, outer_span)))),
        scales=F.collect_set(_SCALE),
    )
    # An interval only fits in intervals of its own scale or above, so probe its start bin at each.
    binned_inner = (
        _filter_valid_spans(inner_df, inner_span)
        .withColumn(
            _SCALE, F.explode(F.lit(sorted(metrics["scales"])).cast("array<int>"))
        )
        .filter(F.col(_SCALE) >= _scale(inner_span))
        .withColumn(_BIN, _bin(inner_span[0]))
    )
    candidates = skew_join(
        binned_inner, binned_outer, HotKeys(binned_inner, _SCALE, _BIN)
    )
    is_contained = (F.col(inner_span[0]) >= F.col(outer_span[0])) & (
        F.col(inner_span[1]) <= F.col(outer_span[1])
    )
    return candidates.filter(is_contained).select(*outer_df.columns, *inner_df.columns)


def overlap_join(
    left: DataFrame, left_span: Span, right: DataFrame, right_span: Span
) -> DataFrame:
    """Return each overlapping pair of rows once, by matching the later start to the other span."""
    left = _filter_valid_spans(left, left_span)
    right = _filter_valid_spans(right, right_span)
    left_start = left_span[0]
    right_start = right_span[0]
    right_starts_in_left = containment_join(
        left, left_span, right, (right_start, right_start)
    )
    left_starts_in_right = containment_join(
        right, right_span, left, (left_start, left_start)
    )
    return right_starts_in_left.unionByName(
        left_starts_in_right.filter(F.col(left_start) > F.col(right_start))
    )


def _filter_valid_spans(df: DataFrame, span: Span) -> DataFrame:
    return df.filter(F.col(span[0]) <= F.col(span[1]))


def _scale(span: Span) -> Column:
    """Return log2 of the largest available bin width that does not exceed the span length, or 0."""
    bits = F.length(F.bin(F.col(span[1]).cast("bigint") - F.col(span[0]))) - 1
    return bits - bits % _BITS_PER_LEVEL


def _bin(point: str) -> Column:
    return F.call_function("shiftright", F.col(point).cast("bigint"), F.col(_SCALE))
