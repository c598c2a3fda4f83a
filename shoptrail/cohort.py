"""Filter criteria that define a cohort of sessions to analyse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from shoptrail.functions.columns import all_of
from shoptrail.functions.filters import is_in, any_in, equal_to, in_range


@dataclass(frozen=True)
class Cohort:
    """Sessions of known users that pass all configured filters. Strings must match exactly."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[str, ...] | None = None

    def accepts_user(self) -> Column:
        """Build the user table predicate. ``city`` is the user's home city, not the action's."""
        return all_of(
            [
                in_range("age", self.start_age, self.end_age),
                is_in("professional", self.professionals),
                is_in("city", self.cities),
                equal_to("sex", self.sex),
            ]
        )

    def session_tests(self) -> list[Column]:
        """Return session-level aggregate predicates, each true if any action matches its filter."""
        predicates = [
            any_in("search_keyword", self.keywords),
            any_in("click_category_id", self.category_ids),
        ]
        return [predicate for predicate in predicates if predicate is not None]
