"""Helpers for building small test tables and comparing results with reference SQL."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shoptrail import files
from shoptrail.operators.skew import MIN_HOT_ROWS_SETTING
from shoptrail.sinks.versioned import VersionedTable
from shoptrail.sources.schemas import ACTIONS, SCHEMAS

NOON = datetime(2016, 10, 18, 12)
# Force the large-data code paths on small inputs: hot-key handling and shuffle joins.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Streaming queries run their micro-batches in cloned sessions, which inherit this setting.
LABEL_SETTING = "tests.label"

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def at(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_action(session: str | None, seconds: int = 0, **columns) -> dict:
    """Build a raw action for user 1 at ``seconds`` after noon, with a matching ``action_date``."""
    event_time = at(seconds)
    base = {
        "action_date": f"{event_time:%Y-%m-%d}",
        "action_time": f"{event_time:%Y-%m-%d %H:%M:%S}",
    }
    return {**base, "user_id": 1, "session_id": session, **columns}


def path(session: str, *pages: int | None) -> list[dict]:
    """Build a session's page views, one second apart."""
    return [
        make_action(session, second, page_id=page) for second, page in enumerate(pages)
    ]


def create_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an input table in Arrow from tuples or mappings. Omitted columns are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_actions_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, ACTIONS, rows)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable], file_count: int = 1
) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name in SCHEMAS:
        rows = list(tables.get(table_name, []))
        table_path = data_dir / f"{table_name}.parquet"
        for i in range(file_count):
            file_path = table_path if file_count == 1 else table_path / f"{i}.parquet"
            file_path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(table_name, rows[i::file_count]), file_path
            )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        table_path = Path(data_dir) / f"{table_name}.parquet"
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring order. Doubles use a tolerance."""
    connection = connect_duckdb(data_dir)
    relation = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert dict(df.dtypes) == dict(zip(relation.columns, expected_types))
    actual = _sort_table(df.select(*relation.columns).toArrow())
    expected = _sort_table(relation.to_arrow_table())
    assert actual.num_rows == expected.num_rows
    for name, dtype in df.dtypes:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if dtype == "double":
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(p for p in pairs if p[0] != p[1])}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in doubles_last])


@contextmanager
def stopping_at_commit(number: int):
    """Fail the ``number``-th table update after its rows are written but before it commits."""
    original_create = files.create_text
    call_counter = itertools.count(1)

    def create_or_fail(*args):
        if next(call_counter) == number:
            raise InterruptedError("a stop made up for the test")
        original_create(*args)

    with mock.patch.object(files, "create_text", create_or_fail):
        yield


@contextmanager
def touched_rows():
    """Record the row count of each versioned table read and update, in call order."""
    original_read = VersionedTable.read
    original_update = VersionedTable._update
    row_counts = []

    def counting_read(table, parts=None):
        row_counts.append(original_read(table, parts).count())
        return original_read(table, parts)

    def counting_update(table, df, *args):
        row_counts.append(df.count())
        original_update(table, df, *args)

    with mock.patch.multiple(
        VersionedTable, read=counting_read, _update=counting_update
    ):
        yield row_counts


@contextmanager
def written_plans():
    """Record each written DataFrame's physical plan, keyed by its session's ``LABEL_SETTING``."""
    plans = defaultdict(list)

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **options):
            plans[writer._spark.conf.get(LABEL_SETTING, None)].append(
                get_executed_plan(writer._df)
            )
            return write(writer, *args, **options)

        return capture_and_write

    with ExitStack() as patches:
        for name in ("parquet", "json", "save", "insertInto"):
            write = with_plan_capture(getattr(DataFrameWriter, name))
            patches.enter_context(mock.patch.object(DataFrameWriter, name, write))
        yield plans
