"""Ranking operators that never sort a large table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName
from shoptrail.functions.numbers import floor_div
from shoptrail.operators.ordered import rows_before, scan_in_slices, preceding_sum
from shoptrail.runtime import materialize_with_metrics


def top_k(
    df: DataFrame, k: int, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group, or of the table, with a 1-based ``rank``.

    Spark applies both the global and the per-group limit before the shuffle, so each task emits at
    most ``k`` rows per group, however large it is. End ``order`` with a unique column to break ties.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ranked_df = df.withColumn("rank", row_number).filter(F.col("rank") <= k)
    return ranked_df.withColumn("rank", F.col("rank").cast("bigint"))


def rank_all(
    df: DataFrame, descending_cols: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Add a global 1-based ``rank``, ordered by the numeric ``descending_cols``, then ``tiebreaker``."""
    negated_cols = {f"_minus_{name}": -F.col(name) for name in descending_cols}
    ranked_df = scan_in_slices(
        df.withColumns(negated_cols),
        [],
        [*negated_cols, tiebreaker],
        {"rank": rows_before()},
    )
    return ranked_df.withColumn("rank", F.col("rank") + 1).drop(*negated_cols)


def with_quantile_grades(
    df: DataFrame, grade_cols: Mapping[str, str], num_grades: int
) -> DataFrame:
    """Add quantile grades. ``grade_cols`` maps each new column to an integer or decimal column.

    A grade is exactly ``1 + floor(num_grades * rows with a smaller value / all rows)``, so equal
    values get equal grades. Only the lower bound of each grade is collected to the driver.
    """
    df, metrics = materialize_with_metrics(df, count=F.count("*"))
    unpivoted_df = df.unpivot([], list(grade_cols.values()), "measure", "value")
    histogram = unpivoted_df.groupBy("measure", "value").count()
    cumulative_df = scan_in_slices(
        histogram, ["measure"], ["value"], {"smaller": preceding_sum("count")}
    )
    grade = floor_div(F.col("smaller") * num_grades, F.lit(metrics["count"])) + 1
    thresholds_df = cumulative_df.groupBy("measure", grade.alias("grade")).agg(
        F.min("value").alias("value")
    )
    sorted_thresholds = sorted(thresholds_df.collect(), key=lambda row: -row.grade)

    def build_grade_column(measure: str) -> Column:
        measure_thresholds = [
            row for row in sorted_thresholds if row.measure == measure
        ]
        cases = [
            F.when(F.col(measure) >= row.value, row.grade) for row in measure_thresholds
        ]
        return F.coalesce(*cases, F.lit(1)).cast("bigint")

    return df.withColumns(
        {name: build_grade_column(measure) for name, measure in grade_cols.items()}
    )
