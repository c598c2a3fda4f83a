"""Streaming sources that watch a directory for new files or replay a stored table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail import files
from shoptrail.functions.columns import ColumnOrName
from shoptrail.operators.skew import salt
from shoptrail.runtime import set_utc_timezone
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import read_table, get_table_path

# Each micro-batch is cached while it is applied, so cap the size of its input files per core.
BATCH_BYTES_PER_CORE = 128 << 20


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` using the declared schema of ``table``.

    Micro-batches are limited to ``files_per_batch`` files if given, and by size otherwise.
    """
    set_utc_timezone(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return reader.option("maxBytesPerTrigger", _max_bytes_per_batch(spark)).parquet(
        source_dir
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str,
    batches: int = 3,
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Replay a stored table in about ``batches`` micro-batches, or more if they would be too large.

    A table with enough files is read in place. Otherwise it is split into files under
    ``output_dir``, range-partitioned by the ``order`` columns if given, or else salted regardless
    of event time. The split is written only once, so a restarted job sees the same files.
    """
    rows = read_table(spark, data_dir, table)
    source_dir = get_table_path(data_dir, table)
    batches = max(
        batches,
        math.ceil(files.size_in_bytes(spark, source_dir) / _max_bytes_per_batch(spark)),
    )
    replay_dir = f"{output_dir}/replayed_input"
    has_checkpoints = files.exists(spark, f"{output_dir}/checkpoints")
    if not has_checkpoints and len(rows.inputFiles()) < max(batches, 2):
        files.write_once(
            spark, replay_dir, partial(_write_replay_batches, rows, batches, order)
        )
    source_dir = files.latest_version(spark, replay_dir) or source_dir
    file_count = len(spark.read.schema(SCHEMAS[table]).parquet(source_dir).inputFiles())
    return read_parquet_stream(
        spark, source_dir, table, max(1, math.ceil(file_count / batches))
    ).drop("piece")


def _write_replay_batches(
    rows: DataFrame, batches: int, order: Sequence[ColumnOrName], path: str
) -> None:
    if order:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rows.repartitionByRange(batches * cores, *order).write.parquet(path)
        files.set_mtimes_in_name_order(rows.sparkSession, path)
    else:
        salted = rows.withColumn("piece", salt(rows.columns, batches))
        salted.write.partitionBy("piece").parquet(path)


def _max_bytes_per_batch(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
