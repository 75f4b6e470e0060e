"""Named audit queries that run against a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import batches, bucket, integrity, ledger, reconcile, sketches
from tallyhouse.operators.frames import union_with_table_name
from tallyhouse.schemas import (
    CHARGES,
    CUSTOMERS,
    ENTITY_TABLES,
    LINE_ITEMS,
    SYNCED_TABLES,
    TableSpec,
)
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot folder, showing whether it is complete, loaded or next to load."""
    dataset = Dataset(spark, data_dir)
    return bucket.build_snapshot_inventory(dataset.objects(), dataset.ledger())


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bucket listing with the exported rows for each table directory."""
    dataset = Dataset(spark, data_dir)
    return bucket.audit_files(
        dataset.objects(), {spec.name: dataset.exported(spec) for spec in ENTITY_TABLES}
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate ids, across all folders, that would cause the warehouse to reject a batch."""
    dataset = Dataset(spark, data_dir)
    return _audit_tables(
        spark,
        ENTITY_TABLES,
        lambda spec: batches.key_violations(dataset.live_rows(spec), spec),
    )


def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each complete snapshot for missing tables and unusually low or high row counts."""
    dataset = Dataset(spark, data_dir)
    return batches.check_batch_volumes(
        _read_complete_snapshots(dataset), dataset.complete_snapshots()
    )


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every customer column in every complete snapshot."""
    return batches.profile_columns(
        Dataset(spark, data_dir).complete_rows(CUSTOMERS), CUSTOMERS
    )


def ledger_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's load lag and any missed loads."""
    return ledger.compute_freshness(Dataset(spark, data_dir).ledger())


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from upserting the latest snapshot, per table and column."""
    dataset = Dataset(spark, data_dir)
    latest_folder = dataset.newest_folder
    return _audit_tables(
        spark,
        SYNCED_TABLES,
        lambda spec: reconcile.preview_upsert(
            dataset.stored(spec), dataset.batch(spec, latest_folder), spec
        ),
    )


def stale_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows that the source no longer exports and that upserts would never delete."""
    dataset = Dataset(spark, data_dir)
    latest_folder = dataset.newest_folder
    snapshots = _read_complete_snapshots(dataset)
    return _audit_tables(
        spark,
        SYNCED_TABLES,
        lambda spec: reconcile.find_stale_rows(
            dataset.stored(spec), snapshots[spec.name], latest_folder, spec
        ),
    )


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse charges with the latest snapshot, by day and currency."""
    dataset = Dataset(spark, data_dir)
    return reconcile.compare_control_totals(
        dataset.newest_batch(CHARGES), dataset.stored(CHARGES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice, price and product foreign keys with no matching row in the warehouse."""
    return integrity.check_referential_integrity(
        *map(Dataset(spark, data_dir).stored, SYNCED_TABLES)
    )


def approx_snapshot_id_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each table's distinct id count, per complete snapshot and cumulatively."""
    sketch_store = sketches.IdSketchStore(
        spark, resolve_output_folder(spark, output, "id-summaries")
    )
    sketch_store.add(_read_complete_snapshots(Dataset(spark, data_dir)))
    return sketch_store.id_counts()


def heavy_hitter_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prices that appear on at least 1% of the priced line items in each complete snapshot."""
    return sketches.find_frequent_prices(
        Dataset(spark, data_dir).complete_rows(LINE_ITEMS)
    )


def _audit_tables(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    audit: Callable[[TableSpec], DataFrame],
) -> DataFrame:
    return union_with_table_name(
        {
            spec.name: result
            for spec, result in zip(specs, run_concurrently(spark, audit, specs))
        }
    )


def _read_complete_snapshots(dataset: Dataset) -> dict[str, DataFrame]:
    return {spec.name: dataset.complete_rows(spec) for spec in ENTITY_TABLES}
