"""Store daily HyperLogLog sketches to estimate visitors for any date range without the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.estimates import visitor_sketches
from shoptrail.runtime import materialize, scratch_scope
from shoptrail.sinks.versioned import VersionedTable, partition_by_days


def sketch_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "day date, page_id bigint, sketch binary"
    return VersionedTable(spark, path, schema, partition_by_days("day", 28))


@scratch_scope()
def add_actions(actions: DataFrame, table: VersionedTable) -> None:
    """Merge actions into the stored sketches. Late actions count; duplicates have no effect."""
    new_sketches = materialize(visitor_sketches(actions))
    partitions = table.parts_of(new_sketches)
    grouped = table.read(partitions).unionByName(new_sketches).groupBy("day", "page_id")
    table.replace(partitions, grouped.agg(F.hll_union_agg("sketch").alias("sketch")))
