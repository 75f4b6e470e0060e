"""A warehouse backed by a Spark catalog namespace, so that any metastore client can query it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import storage
from tallyhouse.dictionary.columns import flatten_columns
from tallyhouse.operators.keys import validate_unique_keys
from tallyhouse.operators.merge import insert_if_absent, upsert
from tallyhouse.schemas import LEDGER, SYNCED_TABLES, TableSpec
from tallyhouse.sources.catalog import quote_identifier, read_session_catalog
from tallyhouse.warehouse.base import MergeStats, Warehouse, get_warehouse_table_specs
from tallyhouse.warehouse.table import ParquetTable


class CatalogWarehouse(Warehouse):
    """External Parquet tables such as ``finance.charges``, with their files under one root.

    Each write goes to a new folder and then atomically updates the table location in the metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[TableSpec] = SYNCED_TABLES,
        namespace: str = "finance",
    ) -> None:
        super().__init__(spark, tables)
        self.root = storage.qualify_location(spark, root)
        self.namespace = namespace

    def create(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.namespace)} LOCATION ?",
            [self.root],
        )
        for spec in get_warehouse_table_specs(self.tables):
            columns_ddl = ", ".join(
                f"{quote_identifier(f.name)} {f.dataType.simpleString()}"
                for f in spec.schema
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(spec)} ({columns_ddl}) USING parquet LOCATION ?",
                [self._empty_folder(spec)],
            )

    def adopt(self, spec: TableSpec, location: str) -> None:
        """Point the table at existing Parquet files without moving or modifying them."""
        self.spark.sql(
            f"ALTER TABLE {self._name(spec)} SET LOCATION ?",
            [storage.qualify_location(self.spark, location)],
        )

    def describe(self) -> DataFrame:
        """Return every warehouse column from the live catalog, marking each table's first column as its key."""
        table_names = [spec.name for spec in get_warehouse_table_specs(self.tables)]
        columns_df = flatten_columns(
            read_session_catalog(self.spark, self.namespace, table_names)
        )
        return columns_df.drop("comment").withColumn("is_key", col("ordinal") == 1)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self._name(spec))

    def row_count(self, spec: TableSpec) -> int:
        return self.read(spec).count()

    def stage(self, spec: TableSpec, batch_df: DataFrame) -> None:
        self.adopt(spec.staging, self._empty_folder(spec.staging))
        validate_unique_keys(batch_df, spec.key)
        self._replace(spec.staging, batch_df)

    def promote(self, spec: TableSpec, batch_id: str | None = None) -> MergeStats:
        target_df = self.read(spec)
        batch_df = self.read(spec.staging)
        rows_read = batch_df.count()
        rows_before = target_df.count()
        self._replace(spec, upsert(target_df, batch_df, spec.key))
        self.adopt(spec.staging, self._empty_folder(spec.staging))
        return MergeStats(rows_read, rows_before, self.row_count(spec))

    def add_to_ledger(self, entries_df: DataFrame) -> None:
        self._replace(
            LEDGER,
            insert_if_absent(self.ledger(), entries_df, LEDGER.key).hint("rebalance"),
        )

    def _name(self, spec: TableSpec) -> str:
        return quote_identifier(self.namespace, spec.name)

    def _empty_folder(self, spec: TableSpec) -> str:
        return storage.make_folder(storage.join(self.root, spec.name, "empty"))

    def _replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite the table. The version file lists both old and new folders during the swap, so vacuum keeps both."""
        table = ParquetTable(
            self.spark, storage.join(self.root, spec.name), spec.schema
        )
        new_folders = table.write_folders(df)
        table.append(new_folders)
        self.adopt(spec, *new_folders.values())
        table.commit(new_folders)
