"""Skew-tolerant window functions over ordered groups of any size.

A Spark window sends each group to one task, which stalls on hot keys such as a crawler's session or
a shared account. Here, regular groups use a plain window and one shuffle, with the partition count
based on their row count. Hot groups are range-partitioned into equal-sized slices; each slice is
scanned independently, and a one-row summary per slice carries state across slice boundaries. Both
strategies return the same rows.

Ordering is ascending with nulls first. Tied rows must be interchangeable for the window features.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.operators.skew import (
    HotKeys,
    broadcast_if_small,
    repartition_by_row_count,
)
from shoptrail.runtime import materialize, get_shuffle_partitions

_SLICE = "_slice"
_ORIGIN = "_origin"
_IS_SPLIT = "_is_cut"


@dataclass(frozen=True, eq=False)
class WindowFeature:
    """A per-row value computed from the other rows in the same group."""

    value: Column
    # Applies the window function, given the value and the window.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a whole slice into one summary, given the value and the row's sort key.
    summarize: Callable[[Column, Column], Column]
    # Combines the within-slice and cross-slice results, given both and the window.
    merge: Callable[[Column, Column, WindowSpec], Column]


WindowFeatures = Mapping[str, WindowFeature]
Scan = Callable[[DataFrame, Sequence[str], Sequence[str], WindowFeatures], DataFrame]


def _offset_feature(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowFeature:
    def merge(within_slice: Column, cross_slice: Column, window: WindowSpec) -> Column:
        is_slice_boundary = offset_fn(F.col(_SLICE)).over(window).isNull()
        return F.when(is_slice_boundary, cross_slice).otherwise(within_slice)

    return WindowFeature(
        as_column(value),
        lambda v, window: offset_fn(v).over(window),
        boundary_agg,
        merge,
    )


def _running_aggregate(
    value: ColumnOrName, aggregate: Callable, combine: Callable
) -> WindowFeature:
    return WindowFeature(
        as_column(value),
        lambda v, window: aggregate(v).over(_preceding_rows_frame(window)),
        lambda v, _: aggregate(v),
        lambda within_slice, cross_slice, _: combine(within_slice, cross_slice),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: ColumnOrName) -> WindowFeature:
    """Return a feature for the previous row's value (lag); null on a group's first row."""
    return _offset_feature(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> WindowFeature:
    """Return a feature for the next row's value (lead); null on a group's last row."""
    return _offset_feature(value, F.lead, F.min_by)


def preceding_min(value: ColumnOrName) -> WindowFeature:
    """Return a feature for the minimum non-null value over all preceding rows."""
    return _running_aggregate(value, F.min, F.least)


def preceding_max(value: ColumnOrName) -> WindowFeature:
    """Return a feature for the maximum non-null value over all preceding rows."""
    return _running_aggregate(value, F.max, F.greatest)


def preceding_sum(value: ColumnOrName) -> WindowFeature:
    """Return a feature for the sum over all preceding rows; 0 on a group's first row."""
    return WindowFeature(
        as_column(value),
        lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda within_slice, cross_slice, _: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def rows_before() -> WindowFeature:
    return preceding_sum(F.lit(1))


def scan_unsliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lookups: WindowFeatures
) -> DataFrame:
    """Add the window features in ``lookups``, processing each group in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: feature.over(feature.value, window) for name, feature in lookups.items()}
    )


def scan_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lookups: WindowFeatures
) -> DataFrame:
    """Add the window features in ``lookups``, spreading each group over many tasks.

    Keys must not be null. With no keys, the whole table is one group.
    """
    num_slices = get_shuffle_partitions(rows.sparkSession)
    # The source partition id breaks ties, so that a long run of equal rows can also be split.
    # Range boundaries are sampled, so materialize the slices before two branches depend on them.
    sliced_df = materialize(
        rows.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(num_slices, *keys, *order, _ORIGIN)
        .withColumn(_SLICE, F.spark_partition_id())
        .drop(_ORIGIN)
    )
    carry_cols = {name: f"_outside_{name}" for name in lookups}
    summaries = sliced_df.groupBy(*keys, _SLICE).agg(
        *[
            feature.summarize(feature.value, F.struct(*order)).alias(carry_cols[n])
            for n, feature in lookups.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    carry_exprs = {
        carry_cols[name]: feature.over(
            F.col(carry_cols[name]), group_window.orderBy(_SLICE)
        )
        for name, feature in lookups.items()
    }
    # Only the first and last groups of a slice can be split, which bounds the size of carry_df.
    is_split = F.count("*").over(group_window) > 1
    carry_df = summaries.withColumns({**carry_exprs, _IS_SPLIT: is_split}).filter(
        _IS_SPLIT
    )
    joined_df = sliced_df.join(
        broadcast_if_small(carry_df, 2 * num_slices), [*keys, _SLICE], "left"
    )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    feature_exprs = {
        name: feature.merge(
            feature.over(feature.value, slice_window),
            F.col(carry_cols[name]),
            slice_window,
        )
        for name, feature in lookups.items()
    }
    result_df = joined_df.repartitionById(num_slices, _SLICE).withColumns(feature_exprs)
    return result_df.drop(_SLICE, _IS_SPLIT, *carry_cols.values())


def scan_groups(
    rows: DataFrame, hot: HotKeys, compute: Callable[[DataFrame, Scan], DataFrame]
) -> DataFrame:
    """Run ``compute`` separately on regular and hot groups, each with the appropriate scan."""

    def scan_regular(
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookups: WindowFeatures,
    ) -> DataFrame:
        # Spark eliminates this shuffle if an earlier scan has already partitioned the groups.
        df = repartition_by_row_count(df, hot.columns, hot.row_estimate)
        return scan_unsliced(df, keys, order, lookups)

    if not hot:
        return compute(rows, scan_regular)
    regular_df = compute(rows.filter(~hot.matches()), scan_regular)
    return regular_df.unionByName(compute(rows.filter(hot.matches()), scan_in_slices))


def with_window_features(
    rows: DataFrame, hot: HotKeys, order: Sequence[str], **lookups: WindowFeature
) -> DataFrame:
    """Add one column per window feature, partitioning by the key columns of ``hot``."""
    return scan_groups(
        rows, hot, lambda df, scan: scan(df, hot.columns, order, lookups)
    )
