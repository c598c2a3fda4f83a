"""Audit a merge by finding the rows added, removed or changed between two versions of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.activity_feed import merged_log
from shoptrail.operators.digests import diff_tables
from shoptrail.runtime import scratch_scope, set_utc_timezone
from shoptrail.sinks.partitions import publish_table
from shoptrail.sources.actions import parse_time_column
from shoptrail.sources.jsonlines import LOG_ENTRY_SCHEMA
from shoptrail.sources.schemas import conform_to_schema


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log from a merged feed table or plain Parquet, and parse its timestamps."""
    set_utc_timezone(spark)
    merged_table = merged_log(spark, path)
    log = merged_table.read() if merged_table.version else spark.read.parquet(path)
    return conform_to_schema(
        log.withColumn("action_time", parse_time_column(log)), LOG_ENTRY_SCHEMA
    )


@scratch_scope()
def run(spark: SparkSession, old: str, new: str, output: str) -> DataFrame:
    """Write and return a new version of ``<output>/log_differences``; see ``diff_tables``."""
    diff = diff_tables(read_log(spark, old), read_log(spark, new), "log_id")
    return publish_table(diff, f"{output}/log_differences")
