"""Derive a change feed of inserts, updates and deletes from full snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.frames import inline_if_small, filter_by_values
from tallyhouse.operators.keys import summarize_key_quality
from tallyhouse.schemas import TableSpec


def change_feed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Diff each loadable batch against the previous loadable batch. The first serves only as the baseline.

    All batches are compared in a single shuffle by key. Keys are unique within a loadable batch, so each
    window partition has at most one row per snapshot.
    """
    # This unpartitioned window processes only one row per snapshot.
    folder_window = Window.orderBy("folder_name")
    loadable_batches = inline_if_small(
        summarize_key_quality(df, spec.key, ["folder_name"])
        .where("loadable")
        .select(
            "folder_name",
            row_number().over(folder_window).alias("batch_no"),
            lag("folder_name").over(folder_window).alias("previous_folder"),
        )
    )
    batch_rows = filter_by_values(df, loadable_batches, "folder_name").join(
        loadable_batches, "folder_name"
    )
    changes = _changes(
        batch_rows.select(
            spec.key, "batch_no", struct(*spec.value_columns).alias("row")
        ),
        spec,
    )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return changes.join(loadable_batches.where("batch_no > 1"), "batch_no").select(
        "folder_name",
        spec.key,
        "previous_folder",
        change_type.alias("change_type"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in spec.value_columns
            for side in ("old", "new")
        ),
    )


def _changes(batch_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Emit an upsert for each new or changed row, and a delete in the next batch if its key is missing there."""
    key_window = Window.partitionBy(spec.key).orderBy("batch_no")
    batch_no, row = col("batch_no"), col("row")
    annotated_rows = batch_rows.withColumns(
        {
            "row_before": when(
                lag(batch_no).over(key_window) == batch_no - 1,
                lag(row).over(key_window),
            ),
            "vanishes": ~lead(batch_no).over(key_window).eqNullSafe(batch_no + 1),
        }
    )

    def build_change(change_batch_no: Column, old: Column, new: Column) -> Column:
        return struct(
            change_batch_no.alias("batch_no"), old.alias("old"), new.alias("new")
        )

    upsert = when(
        ~row.eqNullSafe(col("row_before")),
        build_change(batch_no, col("row_before"), row),
    )
    delete = when(col("vanishes"), build_change(batch_no + 1, row, lit(None)))
    return annotated_rows.select(spec.key, inline(array(upsert, delete))).where(
        batch_no.isNotNull()
    )
