"""Named queries that load one table, or the ledger, in a working copy of a data folder's warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import validate_required_columns
from tallyhouse.operators.frames import union_with_table_name
from tallyhouse.schemas import (
    CHARGES,
    CUSTOMERS,
    ENTITY_TABLES,
    LEDGER,
    LINE_ITEMS,
    PRICES,
    PRODUCTS,
    SYNCED_TABLES,
    TableSpec,
)
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import quote_identifier
from tallyhouse.sources.dataset import DEFAULT_AS_OF, Dataset
from tallyhouse.warehouse.namespace import CatalogWarehouse
from tallyhouse.warehouse.parquet import ParquetWarehouse


def create_warehouse_schema(
    spark: SparkSession, data_dir: str, namespace: str = "finance"
) -> DataFrame:
    """Create the warehouse tables in the session catalog and return the catalog's column metadata for them.

    The tables use scratch storage, so an existing namespace is left untouched and a new one with a random
    suffix is created instead.
    """
    if spark.catalog.databaseExists(quote_identifier(namespace)):
        namespace = f"{namespace}_{uuid.uuid4().hex}"
    dataset = Dataset(spark, data_dir)
    source_specs = {spec.name: spec for spec in (*SYNCED_TABLES, LEDGER)} | {
        "export_customers": CUSTOMERS
    }
    for source_name, spec in source_specs.items():
        validate_required_columns(dataset.table(source_name).columns, spec, source_name)
    warehouse = CatalogWarehouse(
        spark, create_scratch_folder(spark, "warehouse"), ENTITY_TABLES, namespace
    )
    warehouse.create()
    return warehouse.describe()


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of all processed snapshots."""
    return (
        ParquetWarehouse.working_copy(Dataset(spark, data_dir), ())
        .ledger()
        .select("folder_name")
    )


def record_snapshot(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = (
        DEFAULT_AS_OF,
        DEFAULT_AS_OF + timedelta(hours=1),
    ),
) -> DataFrame:
    """Record every complete snapshot at each timestamp and return the ledger. Entries keep their first timestamp."""
    dataset = Dataset(spark, data_dir)
    warehouse = ParquetWarehouse.working_copy(dataset, ())
    for timestamp in timestamps:
        warehouse.record(dataset.complete_snapshots(), timestamp)
    return warehouse.ledger()
