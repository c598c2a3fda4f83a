"""Filters and column parsers for log rows.

Every function accepts timestamps, dates and id lists as either raw strings or typed columns, so
the same analyses run on the raw logs and on the loaded tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptrail.functions.text import id_entries
from shoptrail.functions.times import parse_date, parse_time
from shoptrail.operators.skew import HotKeys
from shoptrail.period import Period

_MAX_LISTED_DAYS = 100


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def parse_time_column(df: DataFrame, column: str = "action_time") -> Column:
    """Return the column as a timestamp, with null for invalid values."""
    return parse_time(column) if _is_string_column(df, column) else F.col(column)


def parse_load_date(actions_df: DataFrame) -> Column:
    """Return ``action_date`` as a date, with null for invalid values."""
    return (
        parse_date("action_date")
        if _is_string_column(actions_df, "action_date")
        else F.col("action_date")
    )


def parse_id_list_column(actions_df: DataFrame, column: str) -> Column:
    """Return an id list column as an array, with null for each malformed entry."""
    return (
        id_entries(column) if _is_string_column(actions_df, column) else F.col(column)
    )


def filter_by_load_dates(actions_df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep actions whose ``action_date`` is in ``days``, using predicate pushdown."""
    date_literals = ", ".join(f"'{day.isoformat()}'" for day in days)
    return actions_df.filter(f"action_date IN ({date_literals or 'NULL'})")


def filter_by_load_periods(actions_df: DataFrame, *periods: Period) -> DataFrame:
    """Keep actions with a valid ``action_date`` in any of the periods, using predicate pushdown."""
    if all(period.day_count <= _MAX_LISTED_DAYS for period in periods):
        # An explicit IN list avoids validating every row's date.
        return filter_by_load_dates(
            actions_df, sorted({day for period in periods for day in period.days()})
        )
    in_any_period = reduce(
        or_, [period.holds_date("action_date") for period in periods]
    )
    return actions_df.filter(in_any_period & parse_load_date(actions_df).isNotNull())


def filter_valid_time(df: DataFrame, column: str = "action_time") -> DataFrame:
    """Parse ``column`` as a timestamp and drop rows where it is null or invalid."""
    if _is_string_column(df, column):
        # Spark would inline a plain projection into every downstream filter on the column, parsing
        # each row several times. Using a generator blocks that predicate pushdown.
        df = df.withColumn(column, F.explode(F.array(parse_time(column))))
    return df.filter(F.col(column).isNotNull())


def filter_by_time_period(
    df: DataFrame, period: Period, column: str = "action_time"
) -> DataFrame:
    """Keep rows with a valid timestamp in the period."""
    if _is_string_column(df, column):
        # Valid timestamps start with the date, so a string filter can skip files and row groups.
        df = df.filter(F.col(column).between(f"{period.start}", f"{period.end}~"))
    return filter_valid_time(df, column).filter(period.holds_time(column))


def filter_has_user(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_id").isNotNull())


def filter_has_session(actions_df: DataFrame) -> DataFrame:
    return actions_df.filter(F.col("session_id") != "")


def filter_valid_session_actions(actions_df: DataFrame) -> DataFrame:
    """Keep actions with a session id and a valid timestamp."""
    return filter_valid_time(filter_has_session(actions_df))


def find_hot_sessions(actions_df: DataFrame) -> HotKeys:
    return HotKeys(filter_has_session(actions_df), "session_id")


def find_hot_users(df: DataFrame) -> HotKeys:
    return HotKeys(df, "user_id")


def is_action_kind(kind: str) -> Column:
    """Return a predicate for ``search``, ``click``, ``order`` or ``pay``. Kinds may overlap."""
    if kind == "search":
        return F.col("search_keyword").isNotNull() & (F.col("search_keyword") != "")
    column_by_kind = {
        "click": "click_category_id",
        "order": "order_category_ids",
        "pay": "pay_category_ids",
    }
    return F.col(column_by_kind[kind]).isNotNull()
