"""Strict parsing and formatting of the logs' times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

# A cast alone accepts many other spellings, so a pattern checks the shape and the cast checks the
# calendar. Together they are faster than parsing by format.
_DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
DATE_PATTERN = rf"\A{_DAY_PATTERN}\z"
TIME_PATTERN = rf"\A{_DAY_PATTERN} \d\d?:\d\d:\d\d\z"


def parse_time(text: ColumnOrName) -> Column:
    """A timestamp if the text is exactly ``yyyy-MM-dd H:mm:ss`` and a real time, else null."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def parse_date(text: ColumnOrName) -> Column:
    """A date if the text is exactly ``yyyy-MM-dd`` and a real date, else null."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def format_time(time: ColumnOrName) -> Column:
    return F.date_format(time, "yyyy-MM-dd HH:mm:ss")


def date_hour(time: ColumnOrName) -> Column:
    """The label of a time's clock hour, such as ``2016-10-18_09``."""
    return F.date_format(time, "yyyy-MM-dd_HH")


def hour_start(time: ColumnOrName) -> Column:
    return F.date_trunc("hour", time)


def start_of_day(day: date, days_later: int = 0) -> Column:
    """The start of a day in the session's time zone, whatever zone this process runs in."""
    return F.expr(
        f"cast(date_add(date '{day.isoformat()}', {days_later}) AS timestamp)"
    )


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def time_slot(time: ColumnOrName, seconds: int) -> Column:
    """The number of the slot that holds ``time`` when time is cut into slots of ``seconds``."""
    return F.floor(F.unix_seconds(time) / seconds)
