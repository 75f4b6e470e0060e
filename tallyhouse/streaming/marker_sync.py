"""Event-driven sync triggered by the bucket's object-created notifications."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.plans.sync import load_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bucket import Bucket
from tallyhouse.sources.snapshots import complete_snapshots, get_latest_snapshot_name
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.base import Warehouse
from tallyhouse.warehouse.loading import LOAD_LOG_SCHEMA, load_log
from tallyhouse.warehouse.table import ParquetTable


class MarkerSync(StreamJob):
    """Loads each snapshot when its completion marker arrives, if it is newer than the last one loaded.

    Snapshots are never purged. An invalid batch is skipped and logged. Any other failure stops the stream,
    and the load is retried on restart.
    """

    def __init__(self, bucket: Bucket, warehouse: Warehouse, location: str) -> None:
        super().__init__(bucket.spark, location)
        self.bucket = bucket
        self.warehouse = warehouse
        self.log = ParquetTable(
            self.spark,
            self.path("load_log"),
            LOAD_LOG_SCHEMA,
            partition_by="folder_name",
        )

    def prepare(self, objects_df: DataFrame) -> DataFrame:
        return complete_snapshots(objects_df, self.bucket.mode, self.bucket.marker)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.create()
        for folder, completed_at in batch_df.orderBy(
            "completed_at", "folder_name"
        ).collect():
            if folder > (get_latest_snapshot_name(self.warehouse.ledger()) or ""):
                load_fn = partial(load_table, self.bucket, self.warehouse, folder)
                load_results = run_concurrently(
                    self.spark, load_fn, self.warehouse.tables
                )
                self.log.replace_partitions(
                    self.log.write_folders(load_log(self.spark, folder, load_results))
                )
                self.warehouse.record(folder, completed_at)

    def result(self) -> DataFrame:
        """Return the load log, with one row per table for each loaded snapshot."""
        return self.log.read()
