"""Named queries that run a job on a data folder using a scratch warehouse. Persistent results go to ``output``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import archive, backfill, by_month, quarantine
from tallyhouse.plans.daily_revenue import DailyRevenue, find_restatements
from tallyhouse.schemas import CHARGES, CUSTOMERS, ENTITY_TABLES, SYNCED_TABLES
from tallyhouse.scratch import resolve_output_folder, create_scratch_folder
from tallyhouse.sources import snapshots
from tallyhouse.sources.dataset import DEFAULT_AS_OF, Dataset, filter_live_mode
from tallyhouse.warehouse.monthly import MonthlyTable
from tallyhouse.warehouse.parquet import ParquetWarehouse
from tallyhouse.warehouse.table import overwrite_table


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every complete snapshot, in order, into an empty customers table and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = ParquetWarehouse(
        spark, create_scratch_folder(spark, "warehouse"), [CUSTOMERS]
    )
    warehouse.create()
    backfill.load_snapshots(dataset, dataset.complete_snapshots(), warehouse, CUSTOMERS)
    return warehouse.read(CUSTOMERS)


def backfill_pending_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill all pending snapshots and return every table's rows, each with its source snapshot."""
    dataset = Dataset(spark, data_dir)
    warehouse = ParquetWarehouse.working_copy(
        dataset, [spec.with_source_folder() for spec in SYNCED_TABLES]
    )
    backfill.backfill(dataset, warehouse, as_of)
    df = warehouse.all_rows()
    return df.select(*df.drop("source_folder").columns, "source_folder")


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load each pending batch and return its counts of rows loaded, dropped as duplicates and quarantined."""
    dataset = Dataset(spark, data_dir)
    warehouse = ParquetWarehouse.working_copy(dataset)
    return quarantine.load_with_quarantine(
        dataset, warehouse, resolve_output_folder(spark, output, "quarantine"), as_of
    )


def upsert_charges_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into a month-partitioned charges table and summarize the changes per month."""
    dataset = Dataset(spark, data_dir)
    return by_month.upsert_by_month(
        _build_monthly_charges_table(dataset), dataset.newest_batch(CHARGES)
    )


def refresh_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot and return the restated daily revenue figures."""
    dataset = Dataset(spark, data_dir)
    charges = _build_monthly_charges_table(dataset)
    summary = DailyRevenue(spark, create_scratch_folder(spark, "daily-revenue"))
    summary.follow(charges)
    before = summary.read()
    by_month.upsert_or_skip(charges, dataset.newest_batch(CHARGES))
    summary.follow(charges)
    return find_restatements(before, summary.read())


def _build_monthly_charges_table(dataset: Dataset) -> MonthlyTable:
    charges = MonthlyTable(
        dataset.spark, create_scratch_folder(dataset.spark, "charges"), CHARGES
    )
    charges.fill(dataset.stored(CHARGES))
    return charges
