"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse import storage
from tallyhouse.session import default_settings
from tallyhouse.warehouse.table import ParquetTable

# RocksDB keeps state on disk instead of the heap, and changelog checkpointing saves only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, location: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders.

    With ``max_bytes``, a backlog is processed in micro-batches of about that size instead of all at once.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(location)


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoint under one location.

    On restart, Spark replays the uncommitted micro-batch. Every job's ``apply`` is idempotent, even after
    a partial run, which gives exactly-once results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = storage.qualify_location(spark, location)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Define the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(streams, processingTime=every)

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._start(streams, availableNow=True).awaitTermination()

    def path(self, name: str) -> str:
        return storage.join(self.location, name)

    def _start(
        self, streams: tuple[DataFrame, ...], **trigger: str | bool
    ) -> StreamingQuery:
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.path("progress"))
                .foreachBatch(self.apply)
                .start()
            )


def skip_if_applied(table: ParquetTable, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether this micro-batch was already applied, based on the ``batch_id`` in the table's commit metadata.

    A replayed batch is still written to the noop sink, because Spark only commits its state if it is executed.
    """
    is_applied = table.version().note.get("batch_id", -1) >= batch_id
    if is_applied:
        batch_df.write.format("noop").mode("append").save()
    return is_applied
