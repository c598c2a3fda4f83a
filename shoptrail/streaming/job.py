"""Base class for streaming jobs: output directory, checkpointing and exactly-once updates.

No job drops late data. After a restart, Spark replays the unfinished micro-batch. Each table
commits the last applied batch ID atomically with the data, which makes its updates idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.runtime import (
    cached,
    is_local_mode,
    scratch_scope,
    settings,
    get_shuffle_partitions,
)
from shoptrail.sinks.versioned import SINGLE_PARTITION_EXPR, VersionedTable

# Most jobs never evict state, so use RocksDB to keep it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is newer than the last batch committed to ``table``."""
    return table.notes.get("batch", -1) < batch_id


class StreamJob(ABC):
    """A streaming job that stores all its tables and checkpoints under ``output``.

    To resume, recreate the job with the same ``output`` and pass it the same stream.
    """

    output_mode = "update"
    stream_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation whose output rows form each micro-batch."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``changes`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def set_aside(self, stream: DataFrame) -> DataFrame | None:
        """Return the rows to write to ``<output>/quarantine``, or None for no quarantine."""
        return None

    def table(
        self, name: str, schema: str, partition_expr: str = SINGLE_PARTITION_EXPR
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.output}/{name}", schema, partition_expr
        )

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Trigger every ``interval`` (e.g. '1 minute'), or else process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Spark never coalesces a stream's shuffle partitions, and each writes state files in every
        # batch. In local mode, having more partitions than cores only adds overhead.
        num_partitions = get_shuffle_partitions(self.spark)
        if is_local_mode(self.spark):
            num_partitions = min(
                num_partitions, self.spark.sparkContext.defaultParallelism
            )
        base_settings = {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }

        def start_query(writer: DataStreamWriter, name: str) -> StreamingQuery:
            writer = writer.option(
                "checkpointLocation", f"{self.output}/checkpoints/{name}"
            )
            with settings(self.spark, {**base_settings, **self.stream_settings}):
                return writer.trigger(**trigger).start()

        result_writer = self.changes(stream).writeStream.outputMode(self.output_mode)
        queries = [
            start_query(result_writer.foreachBatch(self._apply_cached), "result")
        ]
        rejected = self.set_aside(stream)
        if rejected is not None:
            quarantine_writer = rejected.writeStream.format("parquet")
            queries.append(
                start_query(
                    quarantine_writer.option("path", self.quarantine_path), "quarantine"
                )
            )
        return queries

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in the stream and return the result."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    @property
    def quarantine_path(self) -> str:
        return f"{self.output}/quarantine"

    def _apply_cached(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch):
            # Spark commits a batch's state only as its rows are computed, so force full evaluation
            # even if the batch has already been applied to the tables.
            if batch.count():
                self.apply(batch, batch_id)
