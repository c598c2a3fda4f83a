"""Read, write and parse the activity log and registrations in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.json_text import CORRUPT_RECORD_FIELD, parse_object
from shoptrail.functions.numbers import is_valid_amount
from shoptrail.functions.times import parse_time
from shoptrail.runtime import set_utc_timezone
from shoptrail.sources.schemas import ACTIVITY_LOG, REGISTRATIONS, SCHEMAS

# Maps each table's column names to their JSON field names.
JSON_FIELDS = {
    ACTIVITY_LOG: {
        "log_id": "logId",
        "user_id": "userId",
        "action_time": "actionTime",
        "action_type": "actionType",
        "purchase_money": "purchaseMoney",
    },
    REGISTRATIONS: {
        "user_id": "userId2",
        "username": "username",
        "regist_time": "registTime",
    },
}
LOG_ENTRY_COLUMNS = tuple(JSON_FIELDS[ACTIVITY_LOG])
LOG_ENTRY_SCHEMA = (
    "log_id bigint, user_id bigint, action_time timestamp, action_type bigint, "
    "purchase_money double"
)


def _build_json_schema(table: str) -> str:
    fields = StructType.fromDDL(SCHEMAS[table])
    return ", ".join(
        f"{JSON_FIELDS[table][f.name]} {f.dataType.simpleString()}" for f in fields
    )


def read_json_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table from JSON Lines with its declared schema. Mistyped values become null."""
    set_utc_timezone(spark)
    return (
        spark.read.schema(_build_json_schema(table))
        .json(path)
        .toDF(*JSON_FIELDS[table])
    )


def write_json_lines(df: DataFrame, path: str, table: str) -> None:
    """Write a table as JSON Lines to a new directory, leaving its values unchanged."""
    fields = JSON_FIELDS[table]
    df.select(*fields).toDF(*fields.values()).write.json(path)


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add the typed log columns and a ``reject_reason`` to raw feed lines.

    A line is accepted (null ``reject_reason``) if it is a single JSON object with integer
    ``logId``, ``userId`` and ``actionType``, a valid ``actionTime`` and either no amount or a valid
    one. The log columns of rejected lines are null.
    """
    schema = f"{_build_json_schema(ACTIVITY_LOG)}, {CORRUPT_RECORD_FIELD} string"
    # Use a generator (inline) so Spark does not re-parse the line for every referenced field.
    parsed = lines.select("*", F.inline(F.array(parse_object("line_text", schema))))
    renames = {field: column for column, field in JSON_FIELDS[ACTIVITY_LOG].items()}
    entries = parsed.withColumnsRenamed(renames).withColumn(
        "action_time", parse_time("action_time")
    )
    has_missing_field = F.expr(
        "log_id IS NULL OR user_id IS NULL OR action_type IS NULL"
    )
    reject_reason = (
        F.when(F.coalesce(F.trim("line_text"), F.lit("")) == "", "blank")
        .when(F.col(CORRUPT_RECORD_FIELD).isNotNull(), "malformed")
        .when(has_missing_field, "missing_field")
        .when(F.col("action_time").isNull(), "bad_time")
        .when(~is_valid_amount("purchase_money"), "bad_amount")
    )
    validated = entries.withColumn("reject_reason", reject_reason).drop(
        CORRUPT_RECORD_FIELD
    )
    is_accepted = F.col("reject_reason").isNull()
    return validated.withColumns(
        {name: F.when(is_accepted, F.col(name)) for name in LOG_ENTRY_COLUMNS}
    )


def select_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "line_id", *LOG_ENTRY_COLUMNS
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    return rejected.select("line_id", "line_text", "reject_reason")


def latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by ``log_id``, keeping the highest ``line_id`` (latest resend or correction)."""
    latest_values = [
        F.max_by(name, "line_id").alias(name)
        for name in LOG_ENTRY_COLUMNS
        if name != "log_id"
    ]
    return entries.groupBy("log_id").agg(
        *latest_values, F.max("line_id").alias("line_id")
    )
