"""Copy expiring snapshots into a compacted archive to preserve history after a purge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, xxhash64

from tallyhouse import storage
from tallyhouse.errors import ArchiveMismatch
from tallyhouse.operators.frames import (
    estimate_size_bytes,
    filter_by_values,
    union_with_table_name,
)
from tallyhouse.session import default_settings, run_concurrently
from tallyhouse.sources.snapshots import get_expected_batches
from tallyhouse.warehouse.table import ParquetTable

_BYTES_PER_TASK = 32 << 20
_MAX_TASKS = 1_000_000

# Concurrent writers let a task stream rows to one file per folder instead of buffering all decoded rows to sort
# by folder. Each writer also has a buffer, so a task that reaches this limit sorts its remaining rows.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def archive_snapshots(
    raw_tables: Mapping[str, DataFrame], folders: DataFrame, location: str
) -> DataFrame:
    """Archive the given folders of each table, including invalid rows, and return counts read from the archive.

    Each table is archived at ``<location>/<table>``, partitioned by folder; archiving a folder again
    overwrites its partition. On success, every folder in the result has been verified and is safe to purge.
    """

    def archive_table(name: str) -> DataFrame:
        table_location = storage.join(location, name)
        df = _align_to_archive_schema(
            filter_by_values(raw_tables[name], folders, "folder_name"), table_location
        )
        table = ParquetTable(df.sparkSession, table_location, df.schema, "folder_name")
        # Coalesce to compact small files without a shuffle.
        coalesced_df = df.coalesce(
            min(1 + estimate_size_bytes(df) // _BYTES_PER_TASK, _MAX_TASKS)
        )
        written_folders = table.write_folders(coalesced_df, rebalance=False)
        verify_copy(df, table.read_folders(written_folders))
        table.replace_partitions(written_folders)
        return filter_by_values(table.read(), folders, "folder_name").select(
            "folder_name", "id", "file_name"
        )

    with default_settings(folders.sparkSession, _WRITE_SETTINGS):
        archived_tables = dict(
            zip(
                raw_tables,
                run_concurrently(folders.sparkSession, archive_table, raw_tables),
            )
        )
    counts = (
        union_with_table_name(archived_tables)
        .groupBy("folder_name", "table_name")
        .agg(
            count("*").alias("archived_rows"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct("file_name").alias("source_files"),
        )
    )
    return (
        get_expected_batches(folders, raw_tables)
        .join(counts, ["folder_name", "table_name"], "left")
        .fillna(0)
    )


def _align_to_archive_schema(df: DataFrame, location: str) -> DataFrame:
    """Add missing archive columns as nulls and reject type changes, so older partitions stay readable.

    New columns are allowed.
    """
    try:
        archive_schema = ParquetTable.open(df.sparkSession, location).schema
    except FileNotFoundError:
        return df
    dtypes = dict(df.dtypes)
    for field in archive_schema:
        if field.name not in dtypes:
            df = df.withColumn(field.name, lit(None).cast(field.dataType))
        elif dtypes[field.name] != field.dataType.simpleString():
            raise ArchiveMismatch(
                f"{field.name} is now {dtypes[field.name]}, unlike in {location}"
            )
    return df


def verify_copy(source: DataFrame, copy: DataFrame) -> None:
    """Raise ``ArchiveMismatch`` unless each folder has the same row count and checksum on both sides.

    The checksum is an order-independent sum of row hashes, so neither side's rows need to be shuffled.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(
        *source.columns, *(col(name).isNull() for name in source.columns)
    )

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        checksum = row_hash.cast("decimal(28,0)") * sign
        return df.select(
            "folder_name", lit(sign).alias("rows"), checksum.alias("checksum")
        )

    matches = (F.sum("rows") == 0) & (F.sum("checksum") == 0)
    checks = (
        to_deltas(source, 1)
        .unionByName(to_deltas(copy, -1))
        .groupBy("folder_name")
        .agg(matches.alias("balanced"))
    )
    mismatch = checks.where("NOT balanced").first()
    if mismatch:
        raise ArchiveMismatch(
            f"the copy of {mismatch.folder_name} differs from its source"
        )
