"""Discover snapshots in a bucket listing and use the ledger to select which to load."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from tallyhouse.functions.object_keys import (
    LIVE_MODE,
    MARKER_NAME,
    is_marker,
    is_snapshot_name,
    extract_snapshot_folder,
)
from tallyhouse.schemas import TableSpec


class SnapshotSource(Protocol):
    """Source interface for multi-snapshot jobs, implemented by a live ``Bucket`` or a captured ``Dataset``."""

    def complete_snapshots(self) -> DataFrame:
        """Return the ``folder_name`` of each snapshot that has a completion marker."""

    def snapshot_rows(self, spec: TableSpec, folders_df: DataFrame) -> DataFrame:
        """Return a table's live-mode rows from the given folders, with ``folder_name`` and ``file_name``."""


def filter_snapshot_objects(objects_df: DataFrame) -> DataFrame:
    """Keep the objects under a snapshot folder and add their ``folder_name``."""
    with_folder_df = objects_df.withColumn(
        "folder_name", extract_snapshot_folder(col("object_key"))
    )
    return with_folder_df.where(col("folder_name").isNotNull())


def summarize_snapshot_folders(objects_df: DataFrame) -> DataFrame:
    """Compute ``object_count`` and ``total_bytes`` for each snapshot folder, including incomplete ones."""
    return (
        filter_snapshot_objects(objects_df)
        .groupBy("folder_name")
        .agg(count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes"))
    )


def complete_snapshots(
    objects_df: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME
) -> DataFrame:
    """Return each completion marker's folder and timestamp. Object keys are unique, so no shuffle is needed."""
    key = col("object_key")
    return objects_df.where(is_marker(key, mode, marker)).select(
        extract_snapshot_folder(key).alias("folder_name"),
        col("last_modified").alias("completed_at"),
    )


def get_latest_snapshot_name(folders_df: DataFrame) -> str | None:
    """Return the latest snapshot name, if any, ignoring non-snapshot names such as manual ledger entries."""
    folder_name = col("folder_name")
    latest_row = (
        folders_df.select(folder_name)
        .where(is_snapshot_name(folder_name))
        .orderBy(folder_name.desc())
        .first()
    )
    return latest_row[0] if latest_row else None


def get_latest_pending_snapshot(
    complete_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return the latest complete snapshot, unless it is already in the ledger.

    The limit must come before the anti join with the ledger. Otherwise, an older snapshot that was
    skipped would be loaded and overwrite newer data.
    """
    return (
        complete_df.orderBy(desc("folder_name"))
        .limit(1)
        .join(ledger_df, "folder_name", "left_anti")
    )


def get_pending_snapshots(complete_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return all complete snapshots newer than the latest snapshot in the ledger."""
    return complete_df.where(
        col("folder_name") > (get_latest_snapshot_name(ledger_df) or "")
    )


def get_expected_batches(
    folders_df: DataFrame, table_names: Iterable[str]
) -> DataFrame:
    """Return one row per expected batch: every combination of ``folder_name`` and ``table_name``."""
    return folders_df.select(
        "folder_name", explode(lit(list(table_names))).alias("table_name")
    )
