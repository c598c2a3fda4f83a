"""Test text parsing and formatting functions. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.json_text import parse_object
from shoptrail.functions.numbers import (
    money,
    parse_integer,
    format_ratio,
    rounded_ratio,
)
from shoptrail.functions.records import get_field, pack_fields, set_field
from shoptrail.functions.text import (
    id_entries,
    id_label,
    id_list,
    pad_code,
    trim_commas,
)
from shoptrail.functions.times import date_hour, parse_date, parse_time
from shoptrail.period import Period
from tests.awkward import INVALID_DATES, INVALID_TIMES


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies an expression to each value and maps inputs to results."""

    def apply_expression(expression, values):
        df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
        return dict(
            zip(values, (row[0] for row in df.select(expression("value")).collect()))
        )

    return apply_expression


def test_parse_time_accepts_one_or_two_digit_hours(evaluate):
    expected = {
        "2017-10-27 7:05:09": datetime(2017, 10, 27, 7, 5, 9),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        "2015-02-29 23:59:59": None,
        **dict.fromkeys(INVALID_TIMES),
    }
    assert evaluate(parse_time, expected) == expected


def test_parse_date_is_strict(evaluate):
    expected = {"2016-10-01": date(2016, 10, 1), **dict.fromkeys(INVALID_DATES)}
    assert evaluate(parse_date, expected) == expected


def test_date_hour_zero_pads_hour(evaluate):
    expected = {"2016-10-01 7:05:09": "2016-10-01_07", "x": None}
    assert evaluate(lambda text: date_hour(parse_time(text)), expected) == expected


def test_parse_integer_is_strict(evaluate):
    expected = {
        "0": 0,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        ["", " 1", "1 ", "1\n", "1.0", "1e1", "-", "٣", str(2**63)]
    )
    assert evaluate(parse_integer, expected) == expected


def test_id_list_parsing_handles_invalid_entries(evaluate):
    assert evaluate(id_list, ["1,,x,2,", "", None]) == {
        "1,,x,2,": [1, 2],
        "": [],
        None: None,
    }
    assert evaluate(id_entries, ["1,,x,2"]) == {"1,,x,2": [1, None, None, 2]}


def test_money_rounds_to_cents_and_maps_invalid_amounts_to_zero(evaluate):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        999999999999.999: Decimal(10**12),
    }
    expected |= dict.fromkeys(
        [None, 1e12, -1e12, float("inf"), float("nan")], Decimal(0)
    )
    assert evaluate(money, expected) == expected


@pytest.mark.parametrize(
    ("numerator", "denominator", "ratio", "text"),
    [
        (29, 200, 0.15, "0.15"),
        (3, 40, 0.08, "0.08"),
        (1, 8, 0.13, "0.13"),
        (3, 2, 1.5, "1.5"),
        (0, 5, 0.0, "0.0"),
        (10**12, 1, 1e12, "1000000000000.0"),
        (1, 0, None, "null"),
    ],
)
def test_ratios_round_half_up(spark, numerator, denominator, ratio, text):
    counts_df = spark.range(1).selectExpr(f"{numerator}L AS a", f"{denominator}L AS b")
    assert counts_df.select(
        rounded_ratio("a", "b"), format_ratio("a", "b")
    ).first() == (ratio, text)


def test_trim_pad_and_label_helpers(evaluate):
    assert evaluate(trim_commas, [",,a,b,,", ","]) == {",,a,b,,": ",a,b,", ",": ""}
    assert evaluate(pad_code, ["7", "123"]) == {"7": "07", "123": "123"}
    assert evaluate(lambda name: id_label(F.lit(4), name), ["a", None]) == {
        "a": "4:a",
        None: None,
    }


def test_get_field_returns_first_valid_value(evaluate):
    expected = {
        "b=|a=x=y|a=1|a=2": "1",
        "a=": None,
        "ba=1|A=1": None,
        "a=1\n": "1\n",
        None: None,
    }
    assert evaluate(lambda record: get_field(record, "a"), expected) == expected


def test_set_field_updates_only_first_occurrence(evaluate):
    expected = {
        "||a=x=y|a=2|": "||a=$1|a=2|",
        "ba=1|a": "ba=1|a=$1",
        "ab=1": "ab=1",
        None: None,
    }
    assert (
        evaluate(lambda record: set_field(record, "a", F.lit("$1")), expected)
        == expected
    )


def test_pack_fields_serializes_null_as_empty_string(evaluate):
    packed = evaluate(
        lambda value: pack_fields({"n": F.lit(1), "a": value}), ["x", None]
    )
    assert packed == {"x": "n=1|a=x", None: "n=1|a="}


def test_parse_object_requires_single_valid_json_object(evaluate):
    expected = {'{"a": 1}': 1, ' {"b": {"a": 2}, "a": 1}\r\n': 1}
    expected |= dict.fromkeys(["{'a': 1}", '[{"a": 1}]', '{"a": 1'])
    expected |= dict.fromkeys(['{"a": 1}}', '{"a": 1}{"a": 1}'])
    expected |= dict.fromkeys(['{"a": 1}] x', '{"a": 1}, 2'])
    assert (
        evaluate(lambda text: parse_object(text, "a bigint")["a"], expected) == expected
    )


@pytest.mark.parametrize(
    "text", ["2016-09-31", "20161001", "2016-10-1", "2016-W40-1", ""]
)
def test_period_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        Period.parse(text, "2016-10-01")


def test_previous_and_next_month():
    january = Period.month_of(date(2016, 1, 20))
    assert january.month_before() == Period.parse("2015-12-01", "2015-12-31")
    assert january.month_after() == Period.parse("2016-02-01", "2016-02-29")
    assert Period.parse("2016-01-02", "2016-01-01").days() == []
