"""Common warehouse interface for validating, staging and atomically merging a batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import time_literal
from tallyhouse.operators.frames import local_frame, union_with_table_name
from tallyhouse.schemas import LEDGER, SYNCED_TABLES, TableSpec


@dataclass(frozen=True)
class MergeStats:
    """Row counts for a merged batch and for the target table before and after the merge."""

    rows_read: int
    rows_before: int
    rows_after: int

    @property
    def rows_inserted(self) -> int:
        return self.rows_after - self.rows_before

    @property
    def rows_updated(self) -> int:
        """Number of batch rows that matched an existing key, whether or not their values changed."""
        return self.rows_read - self.rows_inserted


class Warehouse(ABC):
    """Base class for a warehouse of keyed tables, their staging tables, and a ledger of processed snapshots."""

    def __init__(
        self, spark: SparkSession, tables: Sequence[TableSpec] = SYNCED_TABLES
    ) -> None:
        self.spark = spark
        self.tables = tuple(tables)

    @abstractmethod
    def create(self) -> None:
        """Create the target tables, staging tables and ledger if they do not exist."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read a target table, a staging table or the ledger."""

    @abstractmethod
    def row_count(self, spec: TableSpec) -> int:
        """Return the row count of a target table, a staging table or the ledger."""

    @abstractmethod
    def stage(self, spec: TableSpec, batch_df: DataFrame) -> None:
        """Overwrite the staging table with a batch, clearing any rows left by an interrupted run.

        A batch that is empty or has a null or duplicate key raises ``BatchRejected`` and is not staged.
        """

    @abstractmethod
    def promote(self, spec: TableSpec, batch_id: str | None = None) -> MergeStats:
        """Atomically upsert the staged rows into the target table, and clear the staging table."""

    @abstractmethod
    def add_to_ledger(self, entries_df: DataFrame) -> None:
        """Insert the entries whose folder is not already in the ledger."""

    def merged(self, spec: TableSpec, batch_id: str) -> MergeStats | None:
        """Return the stats of the table's last merge if it is known to match ``batch_id``, otherwise None."""
        return None

    def load(
        self, spec: TableSpec, batch_df: DataFrame, batch_id: str | None = None
    ) -> MergeStats:
        """Upsert a batch, or raise ``BatchRejected`` and leave the table unchanged."""
        self.stage(spec, batch_df)
        return self.promote(spec, batch_id)

    def ledger(self) -> DataFrame:
        return self.read(LEDGER)

    def is_recorded(self, folder: str) -> bool:
        return not self.ledger().where(col("folder_name") == folder).isEmpty()

    def record(self, folders: DataFrame | str, loaded_at: datetime) -> None:
        """Mark snapshots as processed. Existing ledger entries keep their original ``loaded_at``."""
        if isinstance(folders, str):
            self.add_to_ledger(
                local_frame(self.spark, [(folders, loaded_at)], LEDGER.schema)
            )
        else:
            folder_names_df = folders.select("folder_name").distinct()
            self.add_to_ledger(
                folder_names_df.withColumn("loaded_at", time_literal(loaded_at))
            )

    def total_rows(self) -> int:
        return sum(self.row_count(spec) for spec in self.tables)

    def all_rows(self) -> DataFrame:
        """Union all target tables into one DataFrame, filling missing columns with null."""
        return union_with_table_name(
            {spec.name: self.read(spec) for spec in self.tables}
        )


def get_warehouse_table_specs(entities: Sequence[TableSpec]) -> list[TableSpec]:
    """Return the specs for the entity tables, their staging tables and the ledger."""
    return [*entities, *(spec.staging for spec in entities), LEDGER]
