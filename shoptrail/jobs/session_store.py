"""Store actions and session summaries as two catalog tables, identically bucketed by session.

The clickstream is shuffled once, when the store is built. After that, Spark can join the two
tables, or group either by session, without a shuffle. A store named ``shop.store`` consists of the
tables ``shop.store_actions`` and ``shop.store_sessions``.

Each build writes new files and only then points the tables at them, so an interrupted build leaves
the previous one in use. ``files.outdated_versions`` lists the files that are no longer needed.
"""

from __future__ import annotations

import json
import math
import uuid
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.sessions import summarize
from shoptrail.operators.skew import (
    HotKeys,
    broadcast_if_small,
    get_min_hot_rows,
    salt,
    required_task_count,
)
from shoptrail.sources.actions import find_hot_sessions, filter_valid_session_actions

TABLES = ("actions", "sessions")

_BUILD_PROPERTY = "shoptrail.build"
_LARGE_PROPERTY = "shoptrail.largeSessionActions"


def build(
    actions: DataFrame, store_name: str, folder: str, num_buckets: int | None = None
) -> None:
    """Build the store from actions with a session and a valid time, replacing any previous build.

    Each bucket is sorted, summarized and joined by one task, so the default bucket count is chosen
    for a bucket to fit in a task's memory. A session too large for one task is salted across many,
    which write additional files to its bucket.
    """
    spark = actions.sparkSession
    _check_ownership(spark, store_name)
    num_buckets = num_buckets or _bucket_count(actions)
    bucket_id = F.pmod(F.hash("session_id"), F.lit(num_buckets))
    hot_keys = find_hot_sessions(actions)
    salted_id = salt([F.spark_partition_id(), "action_time"], num_buckets)
    partition_id = F.when(hot_keys.matches(), salted_id).otherwise(bucket_id)

    def write_tables(path: str) -> None:
        with ExitStack() as cleanup:
            valid_actions = filter_valid_session_actions(actions)
            actions_path = f"{path}/actions"
            stored_actions = _write_buckets(
                valid_actions, actions_path, num_buckets, partition_id, cleanup
            )
            summaries = _summarize_buckets(stored_actions, actions_path, hot_keys)
            sessions = _write_buckets(
                summaries, f"{path}/sessions", num_buckets, bucket_id, cleanup
            )
            layout = {
                "buckets": num_buckets,
                "large": max(
                    math.ceil(stored_actions.count() / num_buckets),
                    get_min_hot_rows(spark),
                ),
                "actions": stored_actions.schema.toDDL(),
                "sessions": sessions.schema.toDDL(),
            }
        files.create_text(spark, f"{path}/layout.json", json.dumps(layout))

    files.write_version(spark, folder, write_tables)
    register_tables(spark, store_name, folder)


def register_tables(spark: SparkSession, store_name: str, folder: str) -> None:
    """Register the latest build in the catalog. An in-memory catalog needs this on every run."""
    if not (path := files.latest_version(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no session store")
    _check_ownership(spark, store_name)
    layout = json.loads(files.read_text(spark, f"{path}/layout.json"))
    num_buckets = layout["buckets"]
    large_threshold = layout["large"]
    for table in TABLES:
        sql_args = {"table": f"{store_name}_{table}", "location": f"{path}/{table}"}
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_args)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({layout[table]}) USING parquet LOCATION :location "
            f"CLUSTERED BY (session_id) SORTED BY (session_id) INTO {num_buckets} BUCKETS "
            f"TBLPROPERTIES ('{_BUILD_PROPERTY}' = :build, '{_LARGE_PROPERTY}' = {large_threshold})",
            {**sql_args, "build": path},
        )


def open_tables(spark: SparkSession, store_name: str) -> list[DataFrame]:
    """Return the actions and sessions tables, after checking that they are from the same build."""
    if (
        len(
            {
                _table_properties(spark, f"{store_name}_{table}").get(_BUILD_PROPERTY)
                for table in TABLES
            }
        )
        > 1
    ):
        raise RuntimeError(
            f"the tables of {store_name} are of different builds; attach the store again"
        )
    return [spark.table(f"{store_name}_{table}") for table in TABLES]


def actions_with_sessions(spark: SparkSession, store_name: str) -> DataFrame:
    """Join each stored action to its session summary, whose user becomes ``session_user_id``.

    Neither table is shuffled. Sessions larger than an average bucket (at most as many as there are
    buckets) bypass the sort-merge join, so that their files can be read by many tasks.
    """
    actions, sessions = open_tables(spark, store_name)
    sessions = sessions.withColumnRenamed("user_id", "session_user_id")
    large_threshold = int(
        _table_properties(spark, f"{store_name}_sessions")[_LARGE_PROPERTY]
    )
    large_sessions = sessions.filter(F.col("step_length") >= large_threshold)
    large_ids = [
        row.session_id for row in large_sessions.select("session_id").collect()
    ]
    is_large = F.col("session_id").isin(large_ids)
    merge_joined = actions.filter(~is_large).join(sessions.hint("merge"), "session_id")
    if not large_ids:
        return merge_joined
    large_lookup = broadcast_if_small(large_sessions, len(large_ids))
    return merge_joined.union(actions.filter(is_large).join(large_lookup, "session_id"))


def _bucket_count(actions: DataFrame) -> int:
    spark = actions.sparkSession
    target_count = max(
        required_task_count(spark, actions.count()),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _write_buckets(
    df: DataFrame, path: str, num_buckets: int, partition_id: Column, cleanup: ExitStack
) -> DataFrame:
    """Write ``df`` bucketed by session, with ``partition_id`` choosing the task for each row.

    Returns the rows as a bucketed staging table, which is dropped when ``cleanup`` exits.
    """
    # Spark only supports bucketed writes to tables. Dropping an external table keeps its files.
    staging_table = f"shoptrail_draft_{uuid.uuid4().hex}"
    writer = df.repartitionById(num_buckets, partition_id).write.bucketBy(
        num_buckets, "session_id"
    )
    writer.sortBy("session_id").saveAsTable(staging_table, format="parquet", path=path)
    cleanup.callback(df.sparkSession.sql, f"DROP TABLE {staging_table}")
    return df.sparkSession.table(staging_table)


def _summarize_buckets(bucketed: DataFrame, path: str, hot_keys: HotKeys) -> DataFrame:
    """Summarize sessions per bucket, reading hot sessions unbucketed to spread them over tasks."""
    if not hot_keys:
        return summarize(bucketed)
    unbucketed = bucketed.sparkSession.read.schema(bucketed.schema).parquet(path)
    return summarize(bucketed.filter(~hot_keys.matches())).union(
        summarize(unbucketed.filter(hot_keys.matches()))
    )


def _table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table}).collect()
    )


def _check_ownership(spark: SparkSession, store_name: str) -> None:
    for table in (f"{store_name}_{table}" for table in TABLES):
        if spark.catalog.tableExists(
            table
        ) and _BUILD_PROPERTY not in _table_properties(spark, table):
            raise ValueError(
                f"the table {table} exists and is not part of a session store"
            )
