"""Read, update and build session archive records, which are serialized as ``key=value`` text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.analyses.sessions import select_profiles, rollup
from shoptrail.functions.numbers import parse_integer
from shoptrail.functions.records import get_field, pack_fields, set_field
from shoptrail.functions.times import format_time, parse_time
from shoptrail.operators.skew import skew_join
from shoptrail.sources.actions import find_hot_users

# Maps record keys to column names, in serialization order.
RECORD_FIELDS = {
    "sessionid": "session_id",
    "searchKeywords": "search_keywords",
    "clickCategoryIds": "click_category_ids",
    "stepLength": "step_length",
    "visitLength": "visit_length",
    "startTime": "start_time",
    "city": "city",
    "sex": "sex",
    "age": "age",
    "professional": "professional",
}


def unpack_records(records: DataFrame) -> DataFrame:
    """Parse archived records into typed columns. Missing or malformed values become null."""
    raw_fields = records.select(
        "record_id",
        *[get_field("packed_text", k).alias(name) for k, name in RECORD_FIELDS.items()],
    )
    int_columns = {
        name: parse_integer(name) for name in ("step_length", "visit_length", "age")
    }
    return raw_fields.withColumns(
        {**int_columns, "start_time": parse_time("start_time")}
    )


def refresh_profile_field(
    records: DataFrame, users: DataFrame, key: str = "city"
) -> DataFrame:
    """Update one profile field in every record to the user's current value, where available."""
    current = users.select(
        "user_id", F.col(RECORD_FIELDS[key]).cast("string").alias("value")
    )
    joined = skew_join(records, current, find_hot_users(records), "left")
    refreshed = joined.withColumn(
        "refreshed", set_field("packed_text", key, F.col("value"))
    )
    return refreshed.select(
        "record_id",
        F.col("refreshed").alias("packed_text"),
        (~F.col("refreshed").eqNullSafe(F.col("packed_text"))).alias("changed"),
    )


def pack_sessions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Serialize each session of a known user into one record, including the user's profile."""
    sessions = skew_join(
        rollup(actions), select_profiles(users), find_hot_users(actions)
    )
    record = pack_fields({**RECORD_FIELDS, "startTime": format_time("start_time")})
    return sessions.select("session_id", "user_id", record.alias("packed_text"))
