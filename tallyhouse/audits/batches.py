"""Data quality checks for snapshot batches: key violations, volume anomalies and column profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    last,
    length,
    struct,
    trim,
    when,
)

from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_with_table_name
from tallyhouse.operators.keys import find_invalid_key_candidates
from tallyhouse.schemas import STRING, TableSpec
from tallyhouse.sources.snapshots import get_expected_batches


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the null and duplicate keys in each folder, with their row, file and distinct version counts."""
    return (
        find_invalid_key_candidates(df, spec.key, ["folder_name"])
        .groupBy("folder_name", spec.key)
        .agg(
            count("*").alias("occurrences"),
            count_distinct("file_name").alias("file_count"),
            count_distinct(struct(*spec.value_columns)).alias("versions"),
        )
        .where(col(spec.key).isNull() | (col("occurrences") > 1))
    )


def check_batch_volumes(
    snapshots_by_table: Mapping[str, DataFrame],
    folders: DataFrame,
    tolerance_percent: int = 5,
) -> DataFrame:
    """Compare each batch's row count with the previous non-empty batch of the same table.

    Snapshots are full exports, so a sudden change suggests a truncated or duplicated export.
    """
    batch_keys = ["folder_name", "table_name"]
    folder_names = union_with_table_name(
        {name: df.select("folder_name") for name, df in snapshots_by_table.items()}
    )
    row_counts = folder_names.groupBy(*batch_keys).agg(count("*").alias("row_count"))
    preceding_window = (
        Window.partitionBy("table_name")
        .orderBy("folder_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    row_count = col("row_count")
    baseline = col("baseline_rows")
    volume_status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "first")
        .when(row_count * 100 < baseline * (100 - tolerance_percent), "shrunk")
        .when(row_count * 100 > baseline * (100 + tolerance_percent), "swollen")
        .otherwise("ok")
    )
    return (
        get_expected_batches(folders, snapshots_by_table)
        .join(row_counts, batch_keys, "left")
        .withColumn(
            "baseline_rows", last(row_count, ignorenulls=True).over(preceding_window)
        )
        .fillna({"row_count": 0})
        .withColumns({"change_ratio": row_count / baseline, "verdict": volume_status})
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute exact counts of null, distinct, most frequent and blank values per folder and column.

    All columns share one scan and one shuffle, with identical values pre-aggregated on the map side.
    """
    string_df = df.select(
        "folder_name", *(col(name).cast("string") for name in spec.columns)
    )
    unpivoted_df = string_df.unpivot(
        "folder_name", spec.columns, "column_name", "value"
    )
    frequencies = unpivoted_df.groupBy("folder_name", "column_name", "value").agg(
        count("*").alias("frequency")
    )

    value = col("value")
    frequency = col("frequency")
    is_string = col("column_name").isin(
        [field.name for field in spec.schema if field.dataType == STRING]
    )
    return frequencies.groupBy("folder_name", "column_name").agg(
        total(frequency).alias("row_count"),
        total(frequency, where=value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        F.max(when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
        when(is_string, total(frequency, where=trim(value) == "")).alias("blank_count"),
        when(is_string, F.max(length(value))).alias("max_length"),
    )
