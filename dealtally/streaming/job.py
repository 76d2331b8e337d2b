"""Shared streaming infrastructure: file sources, checkpointing and ``foreachBatch`` sinks."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealtally.runtime import create_scratch_folder, session_settings
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.layouts import TableSpec
from dealtally.sources.stored_tables import PartitionedTable

# State is never evicted, so use RocksDB to keep it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive in ``landing_dir``."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay(df: DataFrame, spec: TableSpec, batches: int) -> DataFrame:
    """Replay a static raw table as a stream of about ``batches`` micro-batches for a backfill."""
    spark = df.sparkSession
    landing_dir = f"{create_scratch_folder(spark, 'replay')}/{spec.name}"
    rows_per_file = math.ceil(
        df.count() / batches / spark.sparkContext.defaultParallelism
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_dir)
    num_files = len(spark.read.schema(spec.schema).parquet(landing_dir).inputFiles())
    return read_landing_stream(spark, landing_dir, spec, math.ceil(num_files / batches))


def upsert_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Idempotently merge one batch of a stateful query's output into a table."""
    if not table.merge(str(batch_id), changes):
        # The batch is already merged, but it must still be executed for Spark to commit its state.
        changes.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for a resumable streaming job with its tables and checkpoint under ``location``.

    On restart, Spark retries the unfinished batch with the same batch ID. Every job keys its
    writes by batch ID, so rows are neither lost nor duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the raw input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the query's output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def batch_table(
        self, name: str, schema: str, *partition_by: str
    ) -> PartitionedTable:
        """Return an output table to which each batch writes its own ``batch_id`` partition."""
        path = f"{self.location}/{name}"
        schema = f"{schema}, batch_id bigint"
        return PartitionedTable(self.spark, path, schema, [*partition_by, "batch_id"])

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job. It stops once caught up unless ``every`` sets a trigger interval.

        ``every`` is a duration such as ``"1 minute"``. ``state_partitions`` overrides the session's
        shuffle partition count. Spark fixes that count on the first run, so choose it based on the
        eventual size of the state.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(*streams, state_partitions=state_partitions).awaitTermination()
        return self.result()
