"""Tests for rerunning queries that write to the same output location."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.registry import discover_queries
from tallyhouse.warehouse.table import ParquetTable

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "table", "partitioned_by"),
    [
        ("charge_product_report", "", "created_month"),
        ("line_item_change_feed", "", "folder_name"),
        ("charge_history", "", None),
        ("implied_price_amounts", "", None),
        ("customer_segments", "", None),
        ("approx_snapshot_id_counts", "", "folder_name"),
        ("load_with_quarantine", "", "folder_name"),
    ],
)
def test_rerun_overwrites_previous_output(
    spark, hostile_data, tmp_path, name, table, partitioned_by
):
    output_dfs = []
    for _ in range(2):
        QUERIES[name](spark, hostile_data, output=str(tmp_path))
        output_dfs.append(ParquetTable.open(spark, tmp_path / table).read())
    files = [set(df.inputFiles()) for df in output_dfs]
    assert (
        output_dfs[0].count() == output_dfs[1].count() > 0 and not files[0] & files[1]
    )
    assert {file.split("/")[-2].partition("=")[0] for file in files[1]} == {
        partitioned_by or "write"
    }


@pytest.mark.parametrize("name", ["charge_failure_model", "customer_delinquency_model"])
def test_refit_replaces_saved_model(spark, hostile_data, tmp_path, name):
    model_dirs = []
    for _ in range(2):
        cli.execute(
            spark, ["query", name, "--data", hostile_data, "--keep-at", str(tmp_path)]
        )
        model_dirs.append(json.loads((tmp_path / "model.json").read_text())["fitted"])
    assert model_dirs[0] != model_dirs[1] and (tmp_path / model_dirs[1]).is_dir()


def test_existing_namespace_is_not_modified(spark, empty_data):
    spark.sql("CREATE NAMESPACE taken")
    spark.sql("CREATE TABLE taken.budgets (year int, amount long) USING parquet")
    assert (
        QUERIES["create_warehouse_schema"](spark, empty_data, namespace="taken").count()
        == 120
    )
    assert [
        table.name
        for table in spark.catalog.listTables("taken")
        if not table.isTemporary
    ] == ["budgets"]
