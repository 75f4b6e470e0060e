"""Maintain current charges and daily revenue from an export stream with duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import storage
from tallyhouse.functions.object_keys import is_snapshot_name
from tallyhouse.operators.frames import inline_if_small, filter_by_values, local_frame
from tallyhouse.operators.merge import deduplicate_by_precedence, anti_join_on_key
from tallyhouse.schemas import CHARGES, STRING
from tallyhouse.sources.dataset import filter_live_mode
from tallyhouse.sources.snapshots import SnapshotSource
from tallyhouse.streaming.job import StreamJob, read_file_stream
from tallyhouse.streaming.revenue import (
    CHARGE_SHARDS,
    PRECEDENCE_COLUMNS,
    RunningRevenue,
)
from tallyhouse.warehouse.table import ParquetTable

_INPUT_SPEC = CHARGES.extended(folder_name=STRING)
_OUTPUT_SPEC = CHARGES.with_source_folder()


class CurrentCharges(StreamJob):
    """Maintains each charge's row from its latest snapshot, breaking ties by the highest column values.

    Taking a maximum is order-independent and idempotent, so late data and replays are both safe.
    Each micro-batch is deduplicated and appended without reading the table, and the appended versions are
    merged on read. Rows that arrive before their snapshot's completion marker are buffered until the first
    micro-batch or ``catch_up`` after the marker arrives.
    """

    def __init__(
        self, spark: SparkSession, location: str, source: SnapshotSource
    ) -> None:
        super().__init__(spark, location)
        self.source = source
        self.versions = ParquetTable(spark, self.path("charges"), _OUTPUT_SPEC.schema)
        self.waiting = ParquetTable(
            spark, self.path("waiting"), _INPUT_SPEC.schema, partition_by="folder_name"
        )

    def start_from(self, initial_df: DataFrame) -> None:
        """Bootstrap from a warehouse's charges. Any streamed row takes precedence over them."""
        self.versions.replace(
            initial_df.withColumn("source_folder", lit(None).cast("string"))
        )

    def prepare(self, export_df: DataFrame) -> DataFrame:
        is_valid = col("id").isNotNull() & is_snapshot_name(col("folder_name"))
        return filter_live_mode(export_df).where(is_valid).select(*_INPUT_SPEC.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        complete_df = inline_if_small(
            self.source.complete_snapshots().select("folder_name")
        )
        ready_df = filter_by_values(
            batch_df.unionByName(self.waiting.read()), complete_df, "folder_name"
        )
        latest_df = deduplicate_by_precedence(
            ready_df.withColumnRenamed("folder_name", "source_folder"),
            "id",
            PRECEDENCE_COLUMNS,
        )
        self.versions.append(self.versions.write_folders(latest_df))
        if flushed_partitions := self.waiting.partitions_among(complete_df):
            self.waiting.replace_partitions({}, flushed_partitions)
        if pending_folders := self.waiting.write_folders(
            anti_join_on_key(batch_df, complete_df, "folder_name")
        ):
            self.waiting.append(pending_folders)

    def catch_up(self, *streams: DataFrame) -> None:
        """Catch up, then flush buffered rows of complete snapshots, since a marker alone triggers no micro-batch."""
        super().catch_up(*streams)
        if self.waiting.partitions_among(self.source.complete_snapshots()):
            self.apply(local_frame(self.spark, [], _INPUT_SPEC.schema), batch_id=-1)

    def result(self) -> DataFrame:
        return deduplicate_by_precedence(
            self.versions.read(), "id", PRECEDENCE_COLUMNS
        ).select(*_OUTPUT_SPEC.columns)

    def compact(self) -> None:
        """Drop superseded versions to keep reads fast. Call only while the job is stopped."""
        self.versions.replace(self.result())


class LiveDailyRevenue:
    """Chains two streaming queries: one appends charge versions, and the other aggregates them into daily revenue."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: SnapshotSource,
        shards: int = CHARGE_SHARDS,
    ) -> None:
        self.charges = CurrentCharges(spark, location, source)
        self.revenue = RunningRevenue(spark, self.charges.path("revenue"), shards)
        versions_dir = storage.make_folder(
            storage.join(self.charges.versions.location, "data")
        )
        self._versions = read_file_stream(
            spark, storage.literal_pattern(versions_dir), _OUTPUT_SPEC.schema
        )

    def start(
        self, export_df: DataFrame, every: str = "1 minute"
    ) -> tuple[StreamingQuery, StreamingQuery]:
        return self.charges.start(export_df, every=every), self.revenue.start(
            self._versions, every=every
        )

    def catch_up(self, export_df: DataFrame) -> None:
        self.charges.catch_up(export_df)
        self.revenue.catch_up(self._versions)

    def result(self) -> DataFrame:
        return self.revenue.result()
