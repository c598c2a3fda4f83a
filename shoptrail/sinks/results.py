"""Schemas and storage for the result tables of stored tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.analyses.sessions import DETAIL_SCHEMA, STATS_SCHEMA
from shoptrail.sinks.partitions import overwrite_path_partitions
from shoptrail.sources.database import Database
from shoptrail.sources.schemas import conform_to_schema, create_empty_df

SESSION_STATS = "session_aggr_stat"
SESSION_SAMPLE = "session_random_extract"
TOP_CATEGORIES = "top10_category"
TOP_SESSIONS = "top10_category_session"
SESSION_DETAIL = "session_detail"
PAGE_RATES = "page_convert_rate"
AREA_PRODUCTS = "area_top_products"
COMPLETED_TASKS = "done_tasks"

# Schema of each table, excluding the leading task_id column.
RESULT_SCHEMAS = {
    SESSION_STATS: STATS_SCHEMA,
    SESSION_SAMPLE: (
        "session_id string, start_time timestamp, search_keywords string, click_category_ids string"
    ),
    TOP_CATEGORIES: (
        "rank bigint, category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
    ),
    TOP_SESSIONS: "category_id bigint, rank bigint, session_id string, click_count bigint",
    SESSION_DETAIL: f"{DETAIL_SCHEMA}, source string",
    PAGE_RATES: "convert_rate string",
    AREA_PRODUCTS: (
        "area string, area_level string, rank bigint, product_id bigint, click_count bigint, "
        "city_infos string, product_name string, product_status string"
    ),
    COMPLETED_TASKS: "result_rows bigint",
}


def get_result_schema(table: str) -> str:
    return f"task_id bigint, {RESULT_SCHEMAS[table]}"


@dataclass(frozen=True)
class ResultStore:
    """A directory of plain Parquet tables, each partitioned by ``task_id``."""

    spark: SparkSession
    folder: str

    def replace(
        self, table: str, rows: DataFrame, task_ids: Sequence[int]
    ) -> DataFrame:
        """Overwrite the given tasks' partitions with ``rows`` and read them back."""
        rows = conform_to_schema(rows, get_result_schema(table))
        overwrite_path_partitions(rows, f"{self.folder}/{table}", "task_id", task_ids)
        return self.read(table, task_ids)

    def read(self, table: str, task_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given tasks' rows (all by default). A missing table is treated as empty."""
        table_path = f"{self.folder}/{table}"
        schema = get_result_schema(table)
        requested_paths = (
            [table_path]
            if task_ids is None
            else [f"{table_path}/task_id={i}" for i in task_ids]
        )
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return conform_to_schema(reader.parquet(*existing_paths), schema)

    def read_together(
        self, tables: Sequence[str], task_ids: Sequence[int] | None
    ) -> DataFrame:
        """Union the tasks' rows across tables, with a ``table`` column naming each row's source."""
        tagged_dfs = [
            self.read(table, task_ids).withColumn("table", F.lit(table))
            for table in tables
        ]
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )

    def publish(
        self, tables: Sequence[str], task_ids: Sequence[int], database: Database
    ) -> None:
        """Replace the tasks' rows in the given database tables in a single transaction."""
        dfs_by_table = {table: self.read(table, task_ids) for table in tables}
        database.replace_together(dfs_by_table, "task_id", task_ids)


def to_text_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize result rows as ``table_name, task_id, row_text`` for comparing two copies."""

    def format_column(name: str, dtype: str) -> Column:
        value = F.col(name).cast("decimal(20,2)") if dtype == "double" else F.col(name)
        return F.coalesce(value.cast("string"), F.lit("<null>"))

    def serialize_table(table: str, rows: DataFrame) -> DataFrame:
        values = [
            format_column(name, dtype)
            for name, dtype in rows.dtypes
            if name != "task_id"
        ]
        row_text = F.concat_ws("|", *values).alias("row_text")
        return rows.select(F.lit(table).alias("table_name"), "task_id", row_text)

    return reduce(lambda a, b: a.union(b), starmap(serialize_table, tables.items()))
