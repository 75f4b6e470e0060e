"""A data folder: a point-in-time capture of the bucket, warehouse and catalog as twelve Parquet tables.

``charges``, ``invoice_line_items``, ``prices``, ``products``, ``loaded_snapshots``
    The warehouse tables and the ledger.
``export_<table>`` for those four entities and ``customers``
    The rows of all the bucket's data files, each with its ``folder_name``, ``mode_name`` and ``file_name``.
``bucket_objects``, ``catalog_tables``
    The bucket listing and the metadata catalog.

All named queries use a data folder as read-only input.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse import storage
from tallyhouse.functions.object_keys import LIVE_MODE
from tallyhouse.operators.frames import inline_if_small, filter_by_values
from tallyhouse.schemas import CATALOG_SCHEMA, LEDGER, LISTING_SCHEMA, STRING, TableSpec
from tallyhouse.sources import snapshots

# Default capture timestamp for the named queries.
DEFAULT_AS_OF = datetime(2024, 1, 30, 19, 0)


class Dataset:
    """Typed access to the tables of a data folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = storage.qualify_location(spark, folder)

    def location(self, name: str) -> str:
        return storage.join(self.folder, f"{name}.parquet")

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema from its files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(storage.literal_pattern(self.location(name)))

    def stored(self, spec: TableSpec) -> DataFrame:
        return self.table(spec.name, spec.schema)

    def ledger(self) -> DataFrame:
        return self.stored(LEDGER)

    def objects(self) -> DataFrame:
        return self.table("bucket_objects", LISTING_SCHEMA)

    def catalog(self) -> DataFrame:
        return self.table("catalog_tables", CATALOG_SCHEMA)

    def complete_snapshots(self) -> DataFrame:
        return self._complete

    @cached_property
    def _complete(self) -> DataFrame:
        return inline_if_small(snapshots.complete_snapshots(self.objects()))

    @cached_property
    def newest_folder(self) -> str | None:
        return snapshots.get_latest_snapshot_name(
            snapshots.complete_snapshots(self.objects())
        )

    def exported(self, spec: TableSpec) -> DataFrame:
        """Return all exported rows, with the spec's columns plus the source folder, mode and file name."""
        export_spec = spec.extended(
            folder_name=STRING, mode_name=STRING, file_name=STRING
        )
        return self.table(f"export_{spec.name}", export_spec.schema)

    def live_rows(self, spec: TableSpec) -> DataFrame:
        """Return live-mode rows from all snapshots, including incomplete ones."""
        return filter_live_mode(self.exported(spec))

    def snapshot_rows(self, spec: TableSpec, folders_df: DataFrame) -> DataFrame:
        """Return live-mode rows from the given snapshots."""
        return filter_by_values(self.live_rows(spec), folders_df, "folder_name")

    def complete_rows(self, spec: TableSpec) -> DataFrame:
        """Return live-mode rows from complete snapshots."""
        return self.snapshot_rows(spec, self.complete_snapshots())

    def batch(self, spec: TableSpec, folder: str | None) -> DataFrame:
        """Return one folder's live-mode rows with the spec's columns, or no rows if ``folder`` is None."""
        return (
            self.live_rows(spec)
            .where(col("folder_name") == folder)
            .select(*spec.columns)
        )

    def newest_batch(self, spec: TableSpec) -> DataFrame:
        return self.batch(spec, self.newest_folder)


def filter_live_mode(export_df: DataFrame) -> DataFrame:
    """Keep live-mode (production) rows, excluding the provider's test-mode data."""
    return export_df.where(col("mode_name") == LIVE_MODE)
