"""Exact arithmetic for integers, monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

MAX_AMOUNT = 1e12
INTEGER_PATTERN = r"\A[+-]?\d+\z"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; null if malformed or out of range."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_valid_amount(amount: ColumnOrName) -> Column:
    """Check that an amount is in range. Infinities fail, as does NaN, which Spark sorts highest."""
    return F.abs(amount) < MAX_AMOUNT


def money(amount: ColumnOrName) -> Column:
    """Round an amount to the nearest cent as a decimal for exact sums. Invalid amounts become 0."""
    amount = as_column(amount)
    return F.when(is_valid_amount(amount), amount).otherwise(0.0).cast("decimal(15,2)")


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Floor-divide non-negative integers; null if the denominator is zero."""
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def _hundredths_sql(numerator: str, denominator: str) -> str:
    divisor = f"if({denominator} = 0, NULL, 2 * {denominator})"
    return f"((200 * {numerator} + {denominator}) div {divisor})"


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, rounding to two decimal places; null if the denominator is zero.

    Rounding is exact and half-up: 29/200 gives 0.15, whereas floating-point division gives 0.14.
    """
    return F.expr(f"{_hundredths_sql(numerator, denominator)} / 100")


def format_ratio(numerator: str, denominator: str) -> Column:
    """Format ``rounded_ratio`` as a string, dropping one trailing zero: 0.25, 1.5, 0.0 or null."""
    ratio_str = F.expr(f"string({_hundredths_sql(numerator, denominator)} * 0.01BD)")
    return F.coalesce(F.regexp_replace(ratio_str, r"0\z", ""), F.lit("null"))
