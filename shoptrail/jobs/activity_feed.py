"""Load the raw JSON activity feed and merge it into the stored activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.runtime import materialize, scratch_scope
from shoptrail.sinks.partitions import overwrite_table
from shoptrail.sinks.versioned import VersionedTable, partition_by_id_range
from shoptrail.sources.actions import parse_time_column
from shoptrail.sources.jsonlines import (
    LOG_ENTRY_COLUMNS,
    LOG_ENTRY_SCHEMA,
    select_accepted_lines,
    latest_entries,
    parse_feed,
    select_rejected_lines,
)

# origin is the row's change type relative to the original log; line_id is its source feed line.
MERGED_LOG_SCHEMA = f"{LOG_ENTRY_SCHEMA}, origin string, line_id bigint"


@scratch_scope()
def load(lines: DataFrame, output: str) -> DataFrame:
    """Parse the feed and overwrite ``<output>/feed_entries`` and ``<output>/feed_quarantine``.

    Returns one row per line, read back from both tables.
    """
    parsed_df = parse_feed(lines)
    # Parse once for both tables, keeping the raw text only for rejected lines.
    rejected_text = F.when(F.col("reject_reason").isNotNull(), F.col("line_text"))
    parsed_df = materialize(parsed_df.withColumn("line_text", rejected_text))
    entries_df = overwrite_table(
        select_accepted_lines(parsed_df), output, "feed_entries"
    )
    quarantine_df = overwrite_table(
        select_rejected_lines(parsed_df), output, "feed_quarantine"
    )
    combined_df = entries_df.unionByName(quarantine_df, allowMissingColumns=True)
    return combined_df.select(
        "line_id", F.col("reject_reason").isNull().alias("accepted"), *LOG_ENTRY_COLUMNS
    )


def merged_log(spark: SparkSession, path: str) -> VersionedTable:
    """Open the stored log. Ids increase over time, so a merge rewrites only recent partitions."""
    return VersionedTable(
        spark, path, MERGED_LOG_SCHEMA, partition_by_id_range("log_id")
    )


def start_from(log_df: DataFrame, table: VersionedTable) -> None:
    """Initialize a new table from the original log. Does nothing if already initialized."""
    if table.version == 0:
        derived_cols = {
            "action_time": parse_time_column(log_df),
            "origin": F.lit("kept"),
            "line_id": F.lit(None),
        }
        table.append(log_df.withColumns(derived_cols))


@scratch_scope()
def merge(lines: DataFrame, table: VersionedTable) -> None:
    """Atomically upsert the accepted lines by ``log_id``.

    The line with the highest ``line_id`` replaces all stored rows with the same ``log_id``, so the
    merge is idempotent and a feed can be applied in batches in any order.
    """
    latest_df = materialize(latest_entries(select_accepted_lines(parse_feed(lines))))
    partitions = table.parts_of(latest_df)
    target_df = table.read(partitions)
    matched_df = (
        target_df.join(latest_df, "log_id", "left_semi")
        .groupBy("log_id")
        .agg(
            F.bool_or(F.col("origin") != "inserted").alias("in_original"),
            F.max("line_id").alias("stored_line_id"),
        )
    )
    upserts_df = (
        latest_df.join(matched_df, "log_id", "left")
        .filter("stored_line_id IS NULL OR stored_line_id < line_id")
        .withColumn(
            "origin", F.when(F.col("in_original"), "updated").otherwise("inserted")
        )
        .select(*target_df.columns)
    )
    is_superseded = (target_df.log_id == latest_df.log_id) & (
        target_df.line_id.isNull() | (target_df.line_id < latest_df.line_id)
    )
    table.replace(
        partitions,
        target_df.join(latest_df, is_superseded, "left_anti").unionByName(upserts_df),
    )
