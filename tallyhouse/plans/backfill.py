"""Backfill after an outage, preserving rows that appear only in the missed snapshots.

Upserting snapshots in order leaves each key with its row from the latest snapshot that contains it. This
module selects that row directly, so each table is merged once regardless of how many snapshots were missed.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.frames import (
    inline_if_small,
    filter_by_values,
    union_with_table_name,
)
from tallyhouse.operators.keys import summarize_key_quality
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import (
    SnapshotSource,
    get_latest_snapshot_name,
    get_pending_snapshots,
)
from tallyhouse.warehouse.base import Warehouse

log = logging.getLogger(__name__)


def backfill(
    source: SnapshotSource, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Load and record every complete snapshot newer than the ledger. Return each batch's validation result."""
    warehouse.create()
    pending = get_pending_snapshots(source.complete_snapshots(), warehouse.ledger())
    results = run_concurrently(
        warehouse.spark,
        lambda spec: load_snapshots(source, pending, warehouse, spec),
        warehouse.tables,
    )
    if not pending.isEmpty():
        warehouse.record(pending, run_time)
    return union_with_table_name(
        {spec.name: result for spec, result in zip(warehouse.tables, results)}
    )


def load_snapshots(
    source: SnapshotSource, folders: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> DataFrame:
    """Upsert snapshots into one table, oldest first, skipping any batch that contains invalid keys."""
    df = source.snapshot_rows(spec.as_delivered(), folders)
    summary = summarize_key_quality(df, spec.key, ["folder_name"])
    validation_results = inline_if_small(
        folders.select("folder_name").join(summary, "folder_name", "left")
    )
    validation_results = validation_results.fillna(0).fillna(False)
    for skipped in validation_results.where("NOT loadable").drop("loadable").collect():
        log.warning("Skipped %s: %s", spec.name, skipped.asDict())
    accepted = validation_results.where("loadable")
    upsert_latest(
        warehouse,
        spec,
        filter_by_values(df, accepted, "folder_name"),
        get_latest_snapshot_name(accepted),
    )
    return validation_results


def upsert_latest(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    last_folder: str | None,
    last_seen: DataFrame | None = None,
) -> None:
    """Upsert each key's row from its latest snapshot. Keys must be unique and non-null within a snapshot.

    Nearly all rows come directly from the latest snapshot. Only keys are shuffled to find the rest.
    Pass ``last_seen`` if the maximum ``folder_no`` per key has already been materialized.
    """
    if last_folder is None:
        return
    numbered = df.withColumn("folder_no", col("folder_name").try_cast("long"))
    is_before_latest = col("folder_no") < int(last_folder)
    if last_seen is None:
        last_seen = numbered.groupBy(spec.key).agg(
            F.max("folder_no").alias("folder_no")
        )
        last_seen = materialize(last_seen.where(is_before_latest), "dropped-keys")
    missing_keys = last_seen.where(is_before_latest)
    older = numbered.where(col("folder_name") < last_folder).join(
        missing_keys, [spec.key, "folder_no"], "left_semi"
    )
    latest = numbered.where(col("folder_name") == last_folder).unionByName(older)
    warehouse.load(spec, latest.withColumnRenamed("folder_name", "source_folder"))
