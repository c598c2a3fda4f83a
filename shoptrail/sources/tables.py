"""Read input tables from a directory of Parquet files or from the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shoptrail.runtime import materialize, set_utc_timezone
from shoptrail.sources.database import Database
from shoptrail.sources.schemas import CITIES, SCHEMAS, TASKS


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the table's declared schema."""
    set_utc_timezone(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


@dataclass(frozen=True)
class Warehouse:
    """Resolves a job's input tables.

    Tables are looked up in the catalog by their standard names, unless overridden in ``names``.
    If ``database`` is set, the tables in ``database_tables`` are read from it instead.
    """

    spark: SparkSession
    names: Mapping[str, str] = field(default_factory=dict)
    database: Database | None = None
    database_tables: tuple[str, ...] = (CITIES, TASKS)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, tables: Iterable[str]
    ) -> Warehouse:
        """Register a directory's tables as temporary views, suffixed to avoid name collisions."""
        suffix = uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir)).hex
        view_names = {table: f"{table}_{suffix}" for table in tables}
        for table, view_name in view_names.items():
            read_table(spark, data_dir, table).createOrReplaceTempView(view_name)
        return cls(spark, view_names)

    def is_in_database(self, table: str) -> bool:
        return self.database is not None and table in self.database_tables

    def table(self, table: str) -> DataFrame:
        set_utc_timezone(self.spark)
        name = self.names.get(table, table)
        if self.is_in_database(table):
            # Materialize so every step sees the same snapshot and the optimizer knows its size.
            return materialize(self.database.read(self.spark, name, SCHEMAS[table]))
        return self.spark.table(name)
