"""Named queries over a data folder's bucket and catalog contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.schemas import CHARGES, LINE_ITEMS, PRICES, PRODUCTS, TableSpec
from tallyhouse.sources import snapshots
from tallyhouse.sources.dataset import Dataset, filter_live_mode


def snapshot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total size of each snapshot folder, including incomplete ones."""
    return snapshots.summarize_snapshot_folders(Dataset(spark, data_dir).objects())


def complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that have a completion marker, oldest first."""
    return snapshots.complete_snapshots(Dataset(spark, data_dir).objects()).orderBy(
        "folder_name"
    )


def latest_pending_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that a sync would load now, if any."""
    dataset = Dataset(spark, data_dir)
    return snapshots.get_latest_pending_snapshot(
        snapshots.complete_snapshots(dataset.objects()), dataset.ledger()
    )


def project_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete snapshot's charges, projected to the declared columns."""
    return _project_latest_snapshot(Dataset(spark, data_dir), CHARGES)


def project_invoice_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete snapshot's line items, projected to the declared columns."""
    return _project_latest_snapshot(Dataset(spark, data_dir), LINE_ITEMS)


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete snapshot's prices, projected to the declared columns."""
    return _project_latest_snapshot(Dataset(spark, data_dir), PRICES)


def project_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete snapshot's products, projected to the declared columns."""
    return _project_latest_snapshot(Dataset(spark, data_dir), PRODUCTS)


def _project_latest_snapshot(dataset: Dataset, spec: TableSpec) -> DataFrame:
    live_df = filter_live_mode(dataset.table(f"export_{spec.name}"))
    return conform_to_schema(
        live_df.where(col("folder_name") == dataset.newest_folder), spec
    )
