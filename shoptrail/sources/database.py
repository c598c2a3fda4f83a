"""Relational database access through Spark's JDBC data source."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from itertools import batched

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.period import Period
from shoptrail.runtime import is_local_mode
from shoptrail.sources.schemas import conform_to_schema

_MAX_WRITE_ATTEMPTS = 3
_IDS_PER_STATEMENT = 1000
# Serialize commits from parallel jobs, since concurrent table changes can deadlock a database.
_commit_lock = threading.Lock()


@dataclass(frozen=True)
class JdbcPartitioning:
    """Partition column and bounds for a parallel read. Rows outside the bounds are still read."""

    column: str
    low: int | str
    high: int | str

    @classmethod
    def over_period(cls, time_column: str, period: Period) -> JdbcPartitioning:
        start_date, end_date = sorted([period.start, period.end])
        return cls(time_column, f"{start_date} 00:00:00", f"{end_date} 23:59:59")


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark JDBC options, such as credentials."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 1000

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database for test runs. Requires local mode."""
        if not is_local_mode(spark):
            raise ValueError(
                "executors cannot reach an in-process database; name a real one"
            )
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        # Disable predicate pushdown: Derby stores Spark strings as CLOBs, which it cannot compare.
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        return cls(url, {"pushDownPredicate": "false"})

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: str,
        partitioning: JdbcPartitioning | None = None,
    ) -> DataFrame:
        """Read a table and conform it to ``schema``. Pass ``partitioning`` for large tables."""
        reader = spark.read.format("jdbc").options(
            **self._for(table), fetchsize=self.batch_size
        )
        if partitioning:
            reader = reader.options(
                partitionColumn=partitioning.column,
                lowerBound=partitioning.low,
                upperBound=partitioning.high,
                numPartitions=self.connections,
            )
        return conform_to_schema(reader.load(), schema)

    def split_by(
        self, spark: SparkSession, table: str, column: str
    ) -> JdbcPartitioning:
        """Query the database for an integer column's min and max to use as partition bounds."""
        with self._connect(spark) as (statement, dialect):
            quoted_column = dialect.quoteIdentifier(column)
            bounds = statement.executeQuery(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
            )
            bounds.next()
            return JdbcPartitioning(column, bounds.getLong(1), bounds.getLong(2))

    def append(self, rows: DataFrame, table: str) -> None:
        """Append ``rows``, creating the table if needed. Raises if the write fails.

        Each partition is written atomically in one transaction, in batches of ``batch_size``.
        ``connections`` limits the number of concurrent connections.
        """
        rows.write.format("jdbc").options(
            **self._for(table),
            batchsize=self.batch_size,
            numPartitions=self.connections,
            isolationLevel="READ_COMMITTED",
        ).save(mode="append")

    def append_whole(self, rows: DataFrame, table: str) -> None:
        """Append ``rows`` atomically, writing each exactly once. Existing rows are preserved."""
        self._commit({table: rows})

    def replace(
        self, rows: DataFrame, table: str, column: str, ids: Sequence[int]
    ) -> None:
        """Replace the rows whose ``column`` is in ``ids`` with the matching ones in ``rows``."""
        self.replace_together({table: rows}, column, ids)

    def replace_together(
        self, tables: Mapping[str, DataFrame], column: str, ids: Sequence[int]
    ) -> None:
        """Apply ``replace`` to several tables atomically. A failure leaves existing rows intact."""
        filtered_tables = {
            table: df.filter(F.col(column).isin(*ids)) for table, df in tables.items()
        }
        self._commit(filtered_tables, column, ids)

    def _commit(
        self,
        tables: Mapping[str, DataFrame],
        column: str = "",
        ids_to_replace: Sequence[int] = (),
    ) -> None:
        """Write rows to staging tables in parallel, then load the targets in one transaction."""
        spark = next(iter(tables.values())).sparkSession
        with _commit_lock, self._connect(spark) as (
            statement,
            dialect,
        ), ExitStack() as scope:
            dml_statements = []
            for table, df in tables.items():
                self.append(df.limit(0), table)
                staging_table = self._stage(df, table, statement, scope)
                for ids in batched(ids_to_replace, _IDS_PER_STATEMENT):
                    id_literals = ", ".join(f"{value:d}" for value in ids)
                    predicate = f"{dialect.quoteIdentifier(column)} IN ({id_literals})"
                    dml_statements.append(f"DELETE FROM {table} WHERE {predicate}")
                columns = ", ".join(map(dialect.quoteIdentifier, df.columns))
                dml_statements.append(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for sql in dml_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()
                connection.setAutoCommit(True)

    def _stage(
        self, rows: DataFrame, table: str, statement: JavaObject, scope: ExitStack
    ) -> str:
        """Write ``rows`` to a new staging table, dropped when ``scope`` exits, and return its name.

        Losing an executor just after it commits duplicates its partition, so the write is retried
        on a row count mismatch. ``rows`` should be materialized, as it is read more than once.
        """
        staging_table = f"{table}_staged_{uuid.uuid4().hex[:12]}"
        expected_count = rows.count()
        self.append(rows.limit(0), staging_table)
        scope.callback(statement.executeUpdate, f"DROP TABLE {staging_table}")
        for _ in range(_MAX_WRITE_ATTEMPTS):
            self.append(rows, staging_table)
            with closing(
                statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
            ) as result_set:
                if result_set.next() and result_set.getLong(1) == expected_count:
                    return staging_table
            statement.executeUpdate(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"the database did not receive the {expected_count} rows sent for {table}"
        )

    def _for(self, table: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": table}

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[tuple[JavaObject, JavaObject]]:
        """Connect through Spark's connection factory and yield a JDBC statement and the dialect."""
        spark_sql = spark._jvm.org.apache.spark.sql
        scala_options = spark._jvm.PythonUtils.toScalaMap(self._for("unused"))
        dialect = spark_sql.jdbc.JdbcDialects.get(self.url)
        jdbc_options = spark_sql.execution.datasources.jdbc.JDBCOptions(scala_options)
        connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
        with closing(connection), closing(connection.createStatement()) as statement:
            yield statement, dialect
