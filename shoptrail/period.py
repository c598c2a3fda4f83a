"""Inclusive calendar date ranges."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.times import start_of_day


def parse_day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, raising ValueError for any other format or an invalid date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{text!r} is not a date of the form yyyy-MM-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a calendar date") from error


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end`` inclusive. Empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def month_of(cls, day: date) -> Period:
        last_day = calendar.monthrange(day.year, day.month)[1]
        return cls(day.replace(day=1), day.replace(day=last_day))

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Period:
        periods = list(periods)
        return cls(min(p.start for p in periods), max(p.end for p in periods))

    @property
    def day_count(self) -> int:
        return max(0, (self.end - self.start).days + 1)

    def days(self) -> list[date]:
        return [self.start + timedelta(offset) for offset in range(self.day_count)]

    def month_before(self) -> Period:
        return Period.month_of(self.start.replace(day=1) - timedelta(1))

    def month_after(self) -> Period:
        return Period.month_of(Period.month_of(self.end).end + timedelta(1))

    def holds_date(self, column: str) -> Column:
        """Return a range predicate for dates or valid ISO date strings, which sort identically."""
        return F.col(column).between(self.start.isoformat(), self.end.isoformat())

    def holds_time(self, column: str) -> Column:
        ts = F.col(column)
        return (ts >= start_of_day(self.start)) & (
            ts < start_of_day(self.end, days_later=1)
        )
