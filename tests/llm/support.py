"""Helpers for small test corpora. All texts, insults and URLs in these tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.tables import SCHEMAS

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_ Key copy copies dropped dropped_lines fingerprint component_id node score found hits "
    "label draw size sources shard part line block holder content_digest n_tokens passage count "
    "vector weight tokens verdict rule host anchor"
).split()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, source]) rows, plus columns to test name collisions."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(result.select(*CONFLICTING_COLUMNS).collect()) <= {
        tuple(CONFLICTING_COLUMNS)
    }


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra se ti vo zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, non-ASCII and long texts, null or extreme IDs and a duplicate."""
    return [
        (-(2**63), None),
        (-7, ""),
        (-6, " \t\n\x0b\x0c\r "),
        (-5, "ÉCOLE École\u00a0école 学校 🙂\x00"),
        (-4, generate_text(-1004, 60_000)),
        (-3, "x" * 200_000),
        (-2, "a row that comes twice"),
        (-2, "a row that comes twice"),
        (None, "a row without any id"),
        (2**63 - 1, "One"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def write_corpus(spark: SparkSession, data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table(spark, schema, tables.get(name, [])).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "conversations"):
        path = Path(data_dir) / f"{name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
    return sort_rows(connection.execute(sql).fetchall())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
