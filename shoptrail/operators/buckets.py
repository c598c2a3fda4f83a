"""Histograms over fixed integer ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import rounded_ratio


@dataclass(frozen=True)
class Buckets:
    """Labelled inclusive ranges over one column. An upper bound of None means unbounded."""

    column: str
    ranges: Mapping[str, tuple[int, int | None]]

    def label(self) -> Column:
        """Return the label of the row's bucket, or null if no bucket matches."""
        return F.coalesce(
            *[F.when(F.expr(self._test(label)), label) for label in self.ranges]
        )

    def counts(self) -> list[Column]:
        """Return one count aggregate per bucket, named ``<column>_<label>``."""
        return [
            F.expr(f"count_if({self._test(label)}) AS `{self.column}_{label}`")
            for label in self.ranges
        ]

    def _test(self, label: str) -> str:
        low, high = self.ranges[label]
        return f"{self.column} >= {low}" + (
            "" if high is None else f" AND {self.column} <= {high}"
        )


def with_shares(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``share`` of its group total, to two decimal places. For small tables only."""
    with_totals = counts.withColumn(
        "_total", F.sum(count_col).over(Window.partitionBy(*by))
    )
    return with_totals.withColumn("share", rounded_ratio(count_col, "_total")).drop(
        "_total"
    )
