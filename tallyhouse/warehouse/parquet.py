"""A warehouse of Parquet tables under one folder.

The merge is optimized for snapshots, which contain nearly every existing key. The batch is written once, to
staging, and those same files are committed to the target table. A single shuffle of the keys both validates
the batch and finds the few existing rows that are missing from it and must be carried over.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyhouse import storage
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.keys import (
    key_violation_counts,
    find_invalid_or_missing_keys,
    raise_on_key_violations,
)
from tallyhouse.operators.merge import insert_if_absent, anti_join_on_key
from tallyhouse.schemas import (
    LEDGER,
    SYNCED_TABLES,
    STRING,
    LONG,
    TableSpec,
    build_schema,
)
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse.base import MergeStats, Warehouse, get_warehouse_table_specs
from tallyhouse.warehouse.table import ParquetTable, TableVersion


class ParquetWarehouse(Warehouse):
    """Stores each table, staging table and the ledger as a :class:`ParquetTable` at ``<root>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[TableSpec] = SYNCED_TABLES,
    ) -> None:
        super().__init__(spark, tables)
        self.root = storage.qualify_location(spark, root)
        self._last_counted: dict[str, tuple[TableVersion, int]] = {}

    @classmethod
    def working_copy(
        cls, dataset: Dataset, tables: Sequence[TableSpec] = SYNCED_TABLES
    ) -> Self:
        """Create a scratch warehouse as a zero-copy clone of a dataset's tables and ledger."""
        warehouse = cls(
            dataset.spark, create_scratch_folder(dataset.spark, "warehouse"), tables
        )
        for spec in (*tables, LEDGER):
            warehouse.adopt(spec, dataset.location(spec.name))
        warehouse.create()
        return warehouse

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, storage.join(self.root, spec.name), spec.schema)

    def adopt(self, spec: TableSpec, location: str) -> None:
        """Point the table at existing Parquet files without moving or modifying them."""
        self.table(spec).commit(
            {"adopted": storage.qualify_location(self.spark, location)}
        )

    def create(self) -> None:
        for table in map(self.table, get_warehouse_table_specs(self.tables)):
            if table.version().number == 0:
                table.commit({})

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def row_count(self, spec: TableSpec) -> int:
        version = self.table(spec).version()
        if last_merge := version.note.get("merge"):
            return last_merge["rows_after"]
        num_rows, uncounted_folders = self._known_rows(spec, version)
        if uncounted_folders:
            num_rows += self.table(spec).read_folders(uncounted_folders).count()
            self._last_counted[spec.name] = version, num_rows
        return num_rows

    def stage(self, spec: TableSpec, batch_df: DataFrame) -> None:
        self._empty_staging(spec)
        self._admit(spec, self.table(spec.staging).write_folders(batch_df))

    def promote(self, spec: TableSpec, batch_id: str | None = None) -> MergeStats:
        table = self.table(spec)
        staged = self.table(spec.staging).version()
        if not staged.folders:
            num_rows = self.row_count(spec)
            return MergeStats(0, num_rows, num_rows)
        if staged.note["compared_with"] != table.version().number:
            self._admit(spec, staged.folders)
            return self.promote(spec, batch_id)

        stats = MergeStats(**staged.note["planned"])
        carryover_folders = {}
        missing_count = stats.rows_after - stats.rows_read
        if missing_count > stats.rows_read:
            carryover_folders = table.write_folders(
                anti_join_on_key(
                    table.read(), table.read_folders(staged.folders), spec.key
                )
            )
        elif missing_count:
            missing_keys_df = self._key_lists(spec).read_folders(
                staged.note["lacking_keys"]
            )
            carryover_folders = table.write_folders(
                table.read()
                .join(missing_keys_df, spec.key, "left_semi")
                .hint("rebalance")
            )
        table.commit(
            staged.folders | carryover_folders,
            batch_id=batch_id,
            merge=asdict(stats),
            carried_over=carryover_folders,
        )
        self._empty_staging(spec)
        return stats

    def merged(self, spec: TableSpec, batch_id: str) -> MergeStats | None:
        metadata = self.table(spec).version().note
        if metadata.get("batch_id") != batch_id:
            return None
        self._empty_staging(spec)
        return MergeStats(**metadata["merge"])

    def add_to_ledger(self, entries_df: DataFrame) -> None:
        self.table(LEDGER).replace(
            insert_if_absent(self.ledger(), entries_df, LEDGER.key).hint("rebalance")
        )

    def _admit(self, spec: TableSpec, batch_folders: dict[str, str]) -> None:
        """Compare a written batch's keys with the target table's, and commit it to staging only if they are valid."""
        table = self.table(spec)
        keys_table = self._key_lists(spec)
        target_df = table.read()
        batch_df = table.read_folders(batch_folders)
        flagged_key_folders = keys_table.write_folders(
            find_invalid_or_missing_keys(target_df, batch_df, spec.key)
        )
        known_count, uncounted_folders = self._known_rows(spec, table.version())
        uncounted_df = table.read_folders(uncounted_folders)
        one = lit(1)
        occurrences = col("occurrences")
        dfs = [
            keys_table.read_folders(flagged_key_folders),
            batch_df.select(one.alias("read")),
            uncounted_df.select(one.alias("had")),
        ]
        rows_read, remaining_count, missing_count, *violation_counts = (
            union_all(dfs)
            .agg(
                total("read"),
                total("had"),
                count_if(occurrences == 0),
                *key_violation_counts(spec.key),
            )
            .first()
        )
        raise_on_key_violations(spec.key, rows_read, *violation_counts)
        self.table(spec.staging).commit(
            batch_folders,
            compared_with=table.version().number,
            lacking_keys=flagged_key_folders,
            planned=asdict(
                MergeStats(
                    rows_read, known_count + remaining_count, rows_read + missing_count
                )
            ),
        )

    def _known_rows(
        self, spec: TableSpec, version: TableVersion
    ) -> tuple[int, dict[str, str]]:
        """Return the number of rows already counted in a table version, and the folders still to be counted.

        A version's files are immutable, and after a merge most belong to the batch, which was counted during staging.
        """
        if "carried_over" in version.note:
            return version.note["merge"]["rows_read"], version.note["carried_over"]
        cached_version, cached_count = self._last_counted.get(spec.name, (None, 0))
        return (cached_count, {}) if cached_version == version else (0, version.folders)

    def _key_lists(self, spec: TableSpec) -> ParquetTable:
        schema = build_schema(**{spec.key: STRING}, occurrences=LONG)
        return ParquetTable(
            self.spark, storage.join(self.root, spec.staging.name, "keys"), schema
        )

    def _empty_staging(self, spec: TableSpec) -> None:
        staging = self.table(spec.staging)
        if staging.version().folders:
            staging.commit({})
