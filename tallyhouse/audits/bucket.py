"""Reconcile the bucket's object listing with the ledger and the exported rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, split, when

from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_with_table_name, union_all
from tallyhouse.sources.snapshots import complete_snapshots, summarize_snapshot_folders

SMALL_FILE_BYTES = 1 << 20
_DIRECTORY_COLUMNS = ("folder_name", "mode_name", "table_name")


def build_snapshot_inventory(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each snapshot folder as ``incomplete``, ``loaded``, ``next`` (to load) or ``passed_over``."""
    complete_folders = complete_snapshots(objects)
    state = (
        when(col("marked").isNull(), "incomplete")
        .when(col("recorded"), "loaded")
        .when(
            col("folder_name") == complete_folders.agg(F.max("folder_name")).scalar(),
            "next",
        )
        .otherwise("passed_over")
    )
    return (
        summarize_snapshot_folders(objects)
        .join(complete_folders.withColumn("marked", lit(True)), "folder_name", "left")
        .join(ledger.withColumn("recorded", lit(True)), "folder_name", "left")
        .withColumn("state", state)
        .drop("marked", "recorded")
    )


def audit_files(
    objects: DataFrame, exports_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Report size, small files, non-data objects and listing/row mismatches for each table directory.

    ``exports_by_table`` maps table names to their exported rows. Row-based metrics are null for tables
    that are not in the mapping.
    """
    segments = split("object_key", "/", 4)
    file_name = get(segments, 3)
    is_data_file = file_name.endswith(".parquet") & ~file_name.contains("/")
    listed_files = objects.where(file_name.isNotNull()).select(
        *(
            get(segments, index).alias(name)
            for index, name in enumerate(_DIRECTORY_COLUMNS)
        ),
        file_name.alias("file_name"),
        is_data_file.cast("int").alias("data"),
        (~is_data_file).cast("int").alias("stray"),
        when(is_data_file, col("size_bytes")).alias("bytes"),
    )
    row_locations = {
        name: df.select("folder_name", "mode_name", "file_name")
        for name, df in exports_by_table.items()
    }
    file_stats = (
        union_all(
            [
                listed_files,
                union_with_table_name(row_locations).withColumn("rows", lit(1)),
            ]
        )
        .groupBy(*_DIRECTORY_COLUMNS, "file_name")
        .agg(*(total(name).alias(name) for name in ("data", "stray", "bytes", "rows")))
    )
    is_listed_data = col("data") > 0
    has_rows = col("rows") > 0
    is_known_table = col("table_name").isin(*exports_by_table)
    return file_stats.groupBy(*_DIRECTORY_COLUMNS).agg(
        count_if(is_listed_data).alias("data_files"),
        total("bytes").alias("data_bytes"),
        count_if(is_listed_data & (col("bytes") < SMALL_FILE_BYTES)).alias(
            "small_files"
        ),
        total("stray").alias("stray_objects"),
        when(is_known_table, total("rows")).alias("row_count"),
        when(is_known_table, count_if(is_listed_data & ~has_rows)).alias(
            "rowless_files"
        ),
        when(is_known_table, count_if(has_rows & ~is_listed_data)).alias(
            "unlisted_files"
        ),
    )
