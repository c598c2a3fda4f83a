"""Helpers for overwriting whole tables or selected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from shoptrail import files
from shoptrail.runtime import settings


def overwrite_table(df: DataFrame, output_dir: str, table: str) -> DataFrame:
    """Overwrite the Parquet table ``table`` in ``output_dir`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(f"{output_dir}/{table}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{table}")


def publish_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as a new table version and read it back. The previous version stays readable."""
    path = files.write_version(df.sparkSession, table_dir, df.write.parquet)
    return df.sparkSession.read.parquet(path)


def _find_empty_partitions(df: DataFrame, column: str, values: Collection) -> set:
    """Return the partition values with no rows, which dynamic overwrite would leave stale."""
    if not values:
        return set()
    return set(values) - {row[0] for row in df.select(column).distinct().collect()}


def overwrite_path_partitions(
    df: DataFrame,
    path: str,
    column: str,
    values: Collection,
    sort_columns: Sequence[str] = (),
) -> None:
    """Overwrite the given Parquet partitions with ``df``, sorted by ``sort_columns``."""
    existing_partitions = [
        v for v in values if files.exists(df.sparkSession, f"{path}/{column}={v}")
    ]
    empty_partitions = _find_empty_partitions(df, column, existing_partitions)
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    sorted_df = df.hint("rebalance", column).sortWithinPartitions(column, *sort_columns)
    writer = sorted_df.write.partitionBy(column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    for value in empty_partitions:
        df.drop(column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{column}={value}"
        )


def overwrite_table_partitions(
    df: DataFrame,
    table: str,
    column: str,
    values: Collection,
    location: str | None = None,
) -> None:
    """Overwrite the given partitions of a catalog table with ``df``.

    A missing table is created as Parquet, at ``location`` or in the catalog's default warehouse.
    Any partitions already at ``location`` are registered with the new table.
    """
    spark = df.sparkSession
    has_data = spark.catalog.tableExists(table)
    if not has_data:
        has_data = bool(location and files.list_names(spark, location))
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({df.schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY (`{column}`)"
            + (" LOCATION :location" if location else ""),
            args={"table": table, "location": location or ""},
        )
        if has_data:
            spark.catalog.recoverPartitions(table)
    df = df.select(*spark.table(table).columns)
    empty_partitions = _find_empty_partitions(df, column, values) if has_data else set()

    # Catalog table inserts read the overwrite mode only from the session configuration.
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        df.hint("rebalance", column).write.insertInto(table, overwrite=True)
        for value in empty_partitions:
            spark.sql(
                f"INSERT OVERWRITE TABLE IDENTIFIER(:table) PARTITION (`{column}` = :value) "
                "SELECT * FROM {nothing}",
                args={"table": table, "value": str(value)},
                nothing=df.drop(column).limit(0),
            )
