"""Track row versions and field-level changes for each key across snapshots.

Each batch is deduplicated first, so a window partition has at most one row per snapshot.
A key that is missing from a snapshot is treated as unchanged, not deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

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

from tallyhouse.functions.times import microsecond_text
from tallyhouse.operators.keys import drop_duplicate_and_invalid_rows
from tallyhouse.schemas import TIMESTAMP_NTZ, TableSpec


def build_row_history(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and version, valid from its first snapshot to the next version."""
    key_window = Window.partitionBy(spec.key).orderBy("folder_name")
    return _get_new_or_changed_rows(df, spec, spec.value_columns).select(
        spec.key,
        row_number().over(key_window).alias("version_no"),
        "new.*",
        col("folder_name").alias("valid_from"),
        lead("folder_name").over(key_window).alias("valid_to"),
    )


def detect_field_changes(
    df: DataFrame, spec: TableSpec, ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row per field that changed since the key last appeared, with old and new values as strings."""
    tracked_columns = [name for name in spec.value_columns if name not in ignore]

    def diff_field(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        as_text = (
            microsecond_text
            if spec.schema[name].dataType == TIMESTAMP_NTZ
            else lambda value: value.cast("string")
        )
        change = struct(
            lit(name).alias("column_name"),
            as_text(old).alias("old_value"),
            as_text(new).alias("new_value"),
        )
        return when(~old.eqNullSafe(new), change)

    updated_rows = _get_new_or_changed_rows(df, spec, tracked_columns).where(
        col("old").isNotNull()
    )
    changes = updated_rows.select(
        spec.key, "folder_name", inline(array(*map(diff_field, tracked_columns)))
    )
    return changes.where(col("column_name").isNotNull())


def _get_new_or_changed_rows(
    df: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's first row, plus rows whose ``new`` values differ from the preceding (``old``) values."""
    return (
        drop_duplicate_and_invalid_rows(df, spec, ["folder_name"])
        .select(spec.key, "folder_name", struct(*tracked_columns).alias("new"))
        .withColumn(
            "old", lag("new").over(Window.partitionBy(spec.key).orderBy("folder_name"))
        )
        .where(~col("old").eqNullSafe(col("new")))
    )
