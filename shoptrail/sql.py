"""The library's row-level transformations as SQL functions for ad hoc queries.

These are SQL UDFs, so Spark inlines them and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analyses.products import AREA_LEVELS, DEFAULT_AREA_LEVEL
from shoptrail.functions.numbers import INTEGER_PATTERN, MAX_AMOUNT
from shoptrail.functions.times import DATE_PATTERN, TIME_PATTERN
from shoptrail.runtime import set_utc_timezone
from shoptrail.sources.tables import Warehouse


def _validated_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"if({expr} RLIKE r'{pattern}', try_cast({expr} AS {data_type}), NULL)"


_AREA_LEVEL_MAP_ARGS = ", ".join(
    f"'{area}', '{level}'" for level in AREA_LEVELS for area in AREA_LEVELS[level]
)
_PARSE_ENTRY_EXPR = _validated_cast_sql("entry", INTEGER_PATTERN, "bigint")

SQL_FUNCTIONS = {
    "parse_time(text string)": _validated_cast_sql("text", TIME_PATTERN, "timestamp"),
    "parse_date(text string)": _validated_cast_sql("text", DATE_PATTERN, "date"),
    "parse_integer(entry string)": _PARSE_ENTRY_EXPR,
    "id_list(text string)": f"array_compact(transform(split(text, ','), entry -> {_PARSE_ENTRY_EXPR}))",
    "money(amount double)": f"cast(if(abs(amount) < {MAX_AMOUNT}D, amount, 0) AS decimal(15, 2))",
    "id_label(id bigint, name string, mark string DEFAULT ':')": "concat(id, mark, name)",
    "comma_list(items array<string>)": "array_join(sort_array(array_distinct(items)), ',')",
    "salted_key(key string, spread_by string, salts int DEFAULT 10)": (
        "concat(pmod(xxhash64(spread_by), salts), '_', key)"
    ),
    "unsalted_key(key string)": r"regexp_replace(key, r'\A\d+_', '')",
    "record_field(record string, key string)": (
        r"nullif(regexp_extract('|' || record || '|', r'\Q|' || key || r'=\E([^|=]++)\|'), '')"
    ),
    "area_level(area string)": f"decode(area, {_AREA_LEVEL_MAP_ARGS}, '{DEFAULT_AREA_LEVEL}')",
}


def register_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` as temporary functions in this session."""
    set_utc_timezone(spark)
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def query(warehouse: Warehouse, statement: str, tables: Iterable[str]) -> DataFrame:
    """Run SQL that can call ``SQL_FUNCTIONS`` and read ``tables`` by their standard names."""
    register_functions(warehouse.spark)
    for table in tables:
        if table in warehouse.names or warehouse.is_in_database(table):
            warehouse.table(table).createOrReplaceTempView(table)
    return warehouse.spark.sql(statement)
