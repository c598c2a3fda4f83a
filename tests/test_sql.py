"""The SQL functions match the library's Column expressions, including on malformed input."""

import pytest
from pyspark.sql import functions as F

from shoptrail import sql
from shoptrail.analyses.products import area_level
from shoptrail.functions import numbers, records, text, times
from shoptrail.sources.schemas import (
    ACTIONS,
    ACTIVITY_LOG,
    CITIES,
    SCHEMAS,
    SESSION_RECORDS,
)
from shoptrail.sources.tables import Warehouse
from tests.support import get_executed_plan, collect_sorted_rows

SQL_FUNCTION_CASES = {
    "parse_time(action_time)": (ACTIONS, lambda: times.parse_time("action_time")),
    "parse_date(action_date)": (ACTIONS, lambda: times.parse_date("action_date")),
    "parse_integer(pay_product_ids)": (
        ACTIONS,
        lambda: numbers.parse_integer("pay_product_ids"),
    ),
    "id_list(order_product_ids)": (ACTIONS, lambda: text.id_list("order_product_ids")),
    "unsalted_key(salted_key(search_keyword, page_id))": (
        ACTIONS,
        lambda: F.col("search_keyword"),
    ),
    "money(purchase_money)": (ACTIVITY_LOG, lambda: numbers.money("purchase_money")),
    "id_label(city_id, city_name)": (
        CITIES,
        lambda: text.id_label("city_id", "city_name"),
    ),
    "comma_list(collect_set(city_name))": (
        CITIES,
        lambda: text.concat_distinct("city_name"),
    ),
    "area_level(area)": (CITIES, area_level),
    "record_field(packed_text, 'city')": (
        SESSION_RECORDS,
        lambda: records.get_field("packed_text", "city"),
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    return Warehouse.from_folder(spark.newSession(), awkward_dir, SCHEMAS)


@pytest.mark.parametrize("call", SQL_FUNCTION_CASES)
def test_sql_function_matches_column_expression(warehouse, call):
    table, build_column = SQL_FUNCTION_CASES[call]
    result = sql.query(warehouse, f"SELECT {call} FROM {table}", [table])
    assert collect_sorted_rows(result) == collect_sorted_rows(
        warehouse.table(table).select(build_column())
    )
    assert "Python" not in get_executed_plan(result)


def test_every_sql_function_has_test_case():
    assert all(
        signature.split("(")[0] + "(" in "".join(SQL_FUNCTION_CASES)
        for signature in sql.SQL_FUNCTIONS
    )


def test_sql_functions_work_in_filters_group_by_and_aggregates(warehouse):
    statement = """
        SELECT area_level(area), comma_list(collect_set(id_label(city_id, city_name))), count(*)
        FROM user_visit_action JOIN city_info USING (city_id)
        WHERE parse_time(action_time) >= '2016-10-18' GROUP BY 1"""
    levels = collect_sorted_rows(sql.query(warehouse, statement, [ACTIONS, CITIES]))
    assert levels[0][:2] == ("A Level", "0:Aa,6:Aa") and len(levels) == 4
