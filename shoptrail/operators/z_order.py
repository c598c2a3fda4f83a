"""Z-order clustering, which enables data skipping for filters on any of several keys.

Rows are recursively bisected on each key in turn, and each split contributes one bit of a row's
position on the Z-order curve. Splitting at sample medians rather than range midpoints keeps cells
balanced regardless of skew, and lets each file cover a rectangular region of the key space. A hash
breaks ties between rows with equal keys.

Sampling only determines the split points; no rows are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from shoptrail.functions.columns import quoted
from shoptrail.operators.digests import row_hash

CELLS_PER_FILE = 16
MAX_SAMPLE_ROWS = 2_000_000

_SAMPLE_ROWS_PER_CELL = 100
_CELL = "_cell"


def z_ordered(
    df: DataFrame, keys: Sequence[str], num_partitions: int, row_count: int
) -> DataFrame:
    """Repartition into ``num_partitions`` roughly equal partitions, each sorted in Z-order."""
    values = [
        *(F.col(quoted(key)) for key in keys),
        row_hash(df, F.spark_partition_id()),
    ]
    *axes, tiebreaker = names = [f"_axis_{i}" for i in range(len(values))]
    indexed = df.withColumns(dict(zip(names, values)))
    sample_size = min(
        num_partitions * CELLS_PER_FILE * _SAMPLE_ROWS_PER_CELL, MAX_SAMPLE_ROWS // 2
    )
    sample_df = indexed.select(*names).sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    sample = (
        sample_df.withColumn("json", F.to_json(F.struct(*names)))
        .limit(MAX_SAMPLE_ROWS)
        .toArrow()
    )
    if not len(sample):
        return df.coalesce(1)

    sort_orders = [[*axes[i:], *axes[:i], tiebreaker] for i in range(len(axes))]
    indexed = indexed.withColumn(_CELL, F.lit(0))
    for sort_order, split_indices, partition_by_cell in _bisect_cells(
        sample, sort_orders, num_partitions
    ):
        split_schema = StructType([sample_df.schema[name] for name in sort_order])
        is_above = F.struct(*sort_order) >= _lookup_by_cell(
            sample["json"].take(split_indices).to_pylist(), split_schema
        )
        indexed = indexed.withColumn(_CELL, 2 * F.col(_CELL) + is_above.cast("int"))
    partition_id = _lookup_by_cell(list(map(str, partition_by_cell)), IntegerType())
    partitioned = indexed.drop(*names).repartitionById(num_partitions, partition_id)
    return partitioned.sortWithinPartitions(_CELL, *map(quoted, keys)).drop(_CELL)


def _lookup_by_cell(json_values: list[str], data_type: DataType) -> Column:
    return F.from_json(F.lit(f"[{','.join(json_values)}]"), ArrayType(data_type))[
        F.col(_CELL)
    ]


def _bisect_cells(
    sample: pa.Table, sort_orders: list[list[str]], num_partitions: int
) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Yield each level's sort order, split indices into the sample, and child cell partition IDs.

    A cell spanning an odd number of partitions is split proportionally.
    """
    sort_keys = [
        [(name, "ascending") for name in sort_order] for sort_order in sort_orders
    ]
    ranks = [
        np.argsort(pc.sort_indices(sample, k, null_placement="at_start"))
        for k in sort_keys
    ]
    cells = np.zeros(len(sample), int)
    first_partition = np.array([0])
    partition_counts = np.array([num_partitions])
    for level in range((num_partitions * CELLS_PER_FILE - 1).bit_length()):
        axis = level % len(sort_orders)
        sizes = np.bincount(cells, minlength=len(partition_counts))
        left_partitions = partition_counts // 2
        left_sizes = np.where(
            left_partitions, sizes * left_partitions // partition_counts, sizes // 2
        )
        split_indices = np.lexsort((ranks[axis], cells)).take(
            np.cumsum(sizes) - sizes + left_sizes, mode="clip"
        )
        cells = 2 * cells + (ranks[axis] >= ranks[axis][split_indices][cells])
        first_partition = np.column_stack(
            [first_partition, first_partition + left_partitions]
        ).ravel()
        partition_counts = np.column_stack(
            [np.maximum(left_partitions, 1), partition_counts - left_partitions]
        ).ravel()
        yield sort_orders[axis], split_indices, first_partition
