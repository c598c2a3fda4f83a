"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
TASKS = "analysis_task"
REGISTRATIONS = "user_base_info"
ACTIVITY_LOG = "user_action_log"
FEED_LINES = "action_log_lines"
SESSION_RECORDS = "session_records"

SCHEMAS = {
    ACTIONS: (
        "action_date string, user_id bigint, session_id string, page_id bigint, "
        "action_time string, search_keyword string, click_category_id bigint, "
        "click_product_id bigint, order_category_ids string, order_product_ids string, "
        "pay_category_ids string, pay_product_ids string, city_id bigint"
    ),
    USERS: (
        "user_id bigint, username string, full_name string, age int, professional string, "
        "city string, sex string"
    ),
    PRODUCTS: "product_id bigint, product_name string, extend_info string",
    CITIES: "city_id bigint, city_name string, area string",
    TASKS: (
        "task_id bigint, task_name string, create_time string, start_time string, "
        "finish_time string, task_type string, task_status string, task_param string"
    ),
    REGISTRATIONS: "user_id bigint, username string, regist_time string",
    ACTIVITY_LOG: (
        "log_id bigint, user_id bigint, action_time string, action_type bigint, "
        "purchase_money double"
    ),
    FEED_LINES: "line_id bigint, line_text string",
    SESSION_RECORDS: "record_id bigint, user_id bigint, packed_text string",
}

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Values of the activity log's action_type column.
VISIT = 0
PURCHASE = 1


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise a ValueError listing any ``table`` columns that are missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"the input is not a {table} table: {'; '.join(mismatches)}")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the order, names and types in ``schema``."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *[
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        ]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
    ]
    return spark.range(0).selectExpr(*null_columns).limit(0)
