"""Read-only reconciliation of the warehouse against a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import is_broadcastable, union_all
from tallyhouse.operators.keys import (
    drop_duplicate_and_invalid_rows,
    find_invalid_or_missing_keys,
)
from tallyhouse.operators.merge import join_before_and_after
from tallyhouse.schemas import CHARGES, TableSpec
from tallyhouse.scratch import materialize


def preview_upsert(
    target_df: DataFrame, batch_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count, per column, the target values an upsert would keep, change, set to null or populate."""
    is_matched = col("before").isNotNull()

    def count_changes(column_name: str) -> Column:
        old = col("before")[column_name]
        new = col("after")[column_name]
        return struct(
            lit(column_name).alias("column_name"),
            count_if(is_matched & old.eqNullSafe(new)).alias("unchanged"),
            count_if(old != new).alias("changed"),
            count_if(old.isNotNull() & new.isNull()).alias("erased"),
            count_if(is_matched & old.isNull() & new.isNotNull()).alias("filled"),
            count_if(~is_matched).alias("new_ids"),
        )

    joined_df = join_before_and_after(
        target_df, drop_duplicate_and_invalid_rows(batch_df, spec), spec
    )
    return joined_df.agg(
        array(*map(count_changes, spec.value_columns)).alias("columns")
    ).select(inline("columns"))


def find_stale_rows(
    target_df: DataFrame,
    snapshots_df: DataFrame,
    latest_folder: str | None,
    spec: TableSpec,
) -> DataFrame:
    """Return the target keys missing from the latest snapshot, with the last folder each appeared in.

    A table absent from the latest snapshot does not imply deletes, so it yields no stale rows. Stale keys are
    materialized first to check their size. If they can be broadcast, older snapshots are filtered without a shuffle.
    """
    latest_df = snapshots_df.where(col("folder_name") == latest_folder)
    history_df = snapshots_df.where(col("folder_name") < latest_folder).select(
        spec.key, "folder_name"
    )
    missing_keys = (
        find_invalid_or_missing_keys(target_df, latest_df, spec.key)
        .where("occurrences = 0")
        .select(spec.key)
    )
    stale_keys = materialize(missing_keys.where(latest_df.exists()), "stale-keys")
    last_seen = (
        (
            history_df.join(stale_keys, spec.key, "left_semi")
            if is_broadcastable(stale_keys)
            else history_df
        )
        .groupBy(spec.key)
        .agg(F.max("folder_name").alias("last_seen_folder"))
    )
    return stale_keys.join(last_seen, spec.key, "left")


def compare_control_totals(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compare source and target charge counts and amounts by day and currency, and count unmatched rows."""
    source_count = col("in_source")
    target_count = col("in_stored")
    amount = col("amount")
    return (
        _count_rows_by_side(CHARGES, in_source=source_df, in_stored=target_df)
        .groupBy(truncate_to_day("created").alias("charge_date"), "currency")
        .agg(
            total(source_count).alias("source_rows"),
            total(target_count).alias("stored_rows"),
            total(amount * source_count).alias("source_amount"),
            total(amount * target_count).alias("stored_amount"),
            total(source_count, where=target_count == 0).alias("source_only"),
            total(target_count, where=source_count == 0).alias("stored_only"),
        )
        .withColumn(
            "reconciled",
            expr("source_only = 0 AND stored_only = 0 AND source_rows = stored_rows"),
        )
    )


def compute_load_progress(
    source_df: DataFrame,
    target_df: DataFrame,
    spec: TableSpec,
    later: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row with the target's row count and the number of source rows that have no exact match in it.

    Each ``later`` version of the target adds a row, in order. The source is read and shuffled once for all versions.
    """
    versions = {f"in_state_{index}": df for index, df in enumerate([target_df, *later])}

    def build_progress_metrics(count_column: str) -> Column:
        rows_behind = total("in_source", where=col(count_column) == 0)
        return struct(
            total(count_column).alias("table_rows"), rows_behind.alias("rows_behind")
        )

    row_counts = _count_rows_by_side(spec, in_source=source_df, **versions)
    return row_counts.agg(
        array(*map(build_progress_metrics, versions)).alias("states")
    ).select(inline("states"))


def _count_rows_by_side(spec: TableSpec, **sides: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per named side. A union avoids join fan-out and skew from duplicates."""
    tagged_dfs = (
        df.select(*spec.columns, lit(index).alias("side"))
        for index, df in enumerate(sides.values())
    )
    count_exprs = (
        count_if(col("side") == index).alias(name) for index, name in enumerate(sides)
    )
    return union_all(tagged_dfs).groupBy(*spec.columns).agg(*count_exprs)
