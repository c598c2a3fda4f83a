"""Incrementally upsert daily loads into a session table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import merge_summaries, summarize
from shoptrail.runtime import materialize_with_metrics, scratch_scope
from shoptrail.sinks.versioned import (
    VersionedTable,
    partition_by_day_and_key,
    partition_by_key,
)
from shoptrail.sources.actions import parse_load_date, filter_by_load_dates
from shoptrail.sources.schemas import conform_to_schema

SESSION_TABLE_SCHEMA = (
    "session_id string, user_id bigint, start_time timestamp, end_time timestamp, "
    "step_length bigint, load_days bigint, last_load_date date"
)


def session_table(spark: SparkSession, path: str) -> VersionedTable:
    partition_expr = partition_by_day_and_key(spark, "last_load_date", "session_id")
    return VersionedTable(spark, path, SESSION_TABLE_SCHEMA, partition_expr)


def session_index(table: VersionedTable) -> VersionedTable:
    """Return the index from session id hash to every partition that may contain the session."""
    spark = table.spark
    schema = "session_hash bigint, home bigint"
    return VersionedTable(
        spark, f"{table.path}/index", schema, partition_by_key(spark, "session_hash")
    )


def loaded_days(table: VersionedTable) -> set[date]:
    return {date.fromisoformat(day) for day in table.notes.get("loaded_days", [])}


def available_days(actions: DataFrame) -> list[date]:
    """Return the valid load dates of the clickstream in ascending order."""
    dates = actions.select("action_date").distinct()
    return sorted(
        row[0] for row in dates.select(parse_load_date(dates)).dropna().collect()
    )


@scratch_scope()
def load_days(actions: DataFrame, table: VersionedTable, days: Iterable[date]) -> None:
    """Upsert the sessions of complete load ``days`` into the table. Days may arrive in any order.

    Only those days' actions are read. The index shards for the incoming sessions identify the
    partitions that hold a continued session, however old, and no others are read or rewritten. The
    rows and the list of loaded days are committed atomically, so loading a day is idempotent, even
    after an interrupted run. A day without actions is not marked as loaded.
    """
    new_days = set(days) - loaded_days(table)
    if not new_days:
        return
    daily_summaries = summarize(
        filter_by_load_dates(actions, new_days), by=["action_date"]
    ).withColumns({"load_days": F.lit(1), "last_load_date": F.col("action_date")})
    updates, metrics = materialize_with_metrics(
        conform_to_schema(daily_summaries, SESSION_TABLE_SCHEMA),
        days=F.collect_set(F.col("last_load_date").cast("string")),
    )
    partitions = _index_and_find_parts(table, updates)
    merged = merge_summaries(
        table.read(partitions).unionByName(updates),
        load_days=F.sum("load_days"),
        last_load_date=F.max("last_load_date"),
    )
    all_loaded_days = sorted([*table.notes.get("loaded_days", []), *metrics["days"]])
    table.replace(partitions, merged, loaded_days=all_loaded_days)


def _index_and_find_parts(table: VersionedTable, updates: DataFrame) -> list[int]:
    """Index the incoming sessions and return the partitions that may already contain them.

    The index is written before the table, so an interrupted run can leave an extra entry, which
    only costs an unnecessary rewrite, but never a missing one.
    """

    def to_index_entries(sessions: DataFrame) -> DataFrame:
        return sessions.selectExpr(
            "xxhash64(session_id) session_hash", f"{table.part_rule} home"
        )

    index = session_index(table)
    new_entries = to_index_entries(updates)
    if table.version and not index.version:
        index.append(to_index_entries(table.read()))
    matched_entries = index.read(index.parts_of(new_entries)).join(
        new_entries, "session_hash", "left_semi"
    )
    partitions = [
        row.home for row in matched_entries.select("home").distinct().collect()
    ]
    index.append(new_entries)
    return partitions
