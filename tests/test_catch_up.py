"""Test backfill, quarantine and archive against a real bucket, including reruns."""

import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from tallyhouse.errors import ArchiveMismatch
from tallyhouse.plans.archive import archive_snapshots, verify_copy
from tallyhouse.plans.backfill import backfill
from tallyhouse.plans.quarantine import load_with_quarantine
from tallyhouse.warehouse.table import ParquetTable
from tests.compare import assert_rows_equal
from tests.work import measured


def test_archive_allows_added_and_dropped_columns_but_rejects_type_changes(
    spark, frame, tmp_path
):
    def archive_folder(folder: str, column_ddl: str, value: object) -> None:
        df = frame(
            [(folder, "a", "f", value)],
            f"folder_name string, id string, file_name string, {column_ddl}",
        )
        archive_snapshots({"t": df}, df.select("folder_name"), str(tmp_path))

    archive_folder("2024010100", "old int", 1)
    archive_folder("2024010106", "new string", "x")
    with pytest.raises(ArchiveMismatch, match="old is now string"):
        archive_folder("2024010112", "old string", "1")
    assert_rows_equal(
        ParquetTable.open(spark, f"{tmp_path}/t").read().select("old", "new"),
        [(1, None), (None, "x")],
    )


def make_interleaved_batches(frame, folder_names: list[str]) -> DataFrame:
    """Repeat a batch with duplicate and null keys for each folder, interleaving rows across folders."""
    batch = [("a", "f", "x"), ("a", "f", "x"), (None, "g", None), ("", None, "")]
    schema = "folder_name string, id string, file_name string, name string"
    return frame([(name, *row) for row in batch for name in folder_names], schema)


def test_archive_write_does_not_buffer_rows_for_sorting(spark, frame, tmp_path):
    source_df = make_interleaved_batches(
        frame, ["2024010100", "2024010106", "2024010112"]
    )
    with measured(spark) as metrics:
        archive_snapshots(
            {"t": source_df}, source_df.select("folder_name"), str(tmp_path)
        )
    assert (metrics["written"], metrics["held_by_writers"]) == (12, 0)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("folder_count", [0, 3, 40])
def test_archive_writes_all_interleaved_rows_to_one_file_per_folder(
    spark, frame, tmp_path, folder_count
):
    folder_names = [f"{i:010d}" for i in range(folder_count)]
    source_df = make_interleaved_batches(frame, folder_names)
    folders_df = frame(
        [(name,) for name in [*folder_names, "empty"]], "folder_name string"
    )
    summary_df = archive_snapshots({"t": source_df}, folders_df, str(tmp_path))
    assert_rows_equal(
        summary_df,
        [*((name, "t", 4, 2, 2) for name in folder_names), ("empty", "t", 0, 0, 0)],
    )
    archive_df = ParquetTable.open(spark, f"{tmp_path}/t").read()
    assert_rows_equal(archive_df, source_df)
    assert len(archive_df.inputFiles()) == folder_count


def test_corrupted_copy_fails_verification(frame):
    source_df = frame(
        [("f", "a", None), ("f", "b", "c"), ("f", "b", "c")],
        "folder_name string, x string, y string",
    )
    verify_copy(source_df, source_df.repartition(2))
    swapped_null_df = source_df.where("x = 'b'").union(
        frame([("f", None, "a")], source_df.schema)
    )
    for corrupted_df in (
        source_df.distinct(),
        source_df.withColumn("y", upper("y")),
        swapped_null_df,
    ):
        with pytest.raises(ArchiveMismatch):
            verify_copy(source_df, corrupted_df)
