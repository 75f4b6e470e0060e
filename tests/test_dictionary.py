"""Tests for the data dictionary CSV export, nested type parsing, and session catalog reads."""

import csv
import io
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import cli
from tallyhouse.dictionary import queries
from tallyhouse.dictionary.export import export_dictionary
from tallyhouse.functions.type_text import parse_leaf_fields
from tallyhouse.sources.catalog import read_session_catalog
from tallyhouse.sources.dataset import Dataset
from tests.compare import assert_rows_equal

HEADER = ["Table", "Column Name", "Column Type", "Comment"]


def get_catalog_columns(spark, data_dir) -> list[tuple]:
    tables = (
        Dataset(spark, data_dir)
        .catalog()
        .where("database_name = 'billing_live'")
        .collect()
    )
    return [
        (table.table_name, ordinal, *(column or [None] * 3))
        for table in sorted(tables, key=lambda table: table.table_name)
        for ordinal, column in enumerate(table.columns or [], start=1)
    ]


@pytest.mark.parametrize("data", ["small_data", "hostile_data", "empty_data"])
def test_export_matches_stdlib_csv_bytes(spark, setting, request, tmp_path, data):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = request.getfixturevalue(data)
    output = tmp_path / "dictionary.csv"
    output.write_text("an earlier export\n" * 100_000)
    export_dictionary(Dataset(spark, data_dir).catalog(), "billing_live", str(output))

    expected = io.StringIO(newline="")
    csv.writer(expected).writerows(
        [
            HEADER,
            *(
                (table, *rest)
                for table, _, *rest in get_catalog_columns(spark, data_dir)
            ),
        ]
    )
    assert output.read_bytes() == expected.getvalue().encode()
    assert list(tmp_path.iterdir()) == [output]


def test_cli_exports_metastore_database(spark, tmp_path):
    database = f"d{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(
        f"CREATE TABLE {database}.fees (id string COMMENT 'the key', net decimal(10,2), day date) "
        "USING parquet PARTITIONED BY (day)"
    )
    spark.range(1).createOrReplaceTempView("passing_view")
    cli.execute(
        spark, ["dictionary", "--database", database, "--output", f"{tmp_path}/out.csv"]
    )
    with open(tmp_path / "out.csv", newline="") as file:
        rows = list(csv.reader(file))
    assert rows == [
        HEADER,
        ["fees", "id", "string", "the key"],
        ["fees", "net", "decimal(10,2)", ""],
    ]


def test_unknown_database_preserves_existing_export(spark, small_data, tmp_path):
    output = tmp_path / "out.csv"
    catalog_path = f"{small_data}/catalog_tables.parquet"
    output.write_text("an earlier export")
    report = cli.execute(
        spark,
        [
            "dictionary",
            "--database",
            "biling",
            "--catalog",
            catalog_path,
            "--output",
            str(output),
        ],
    )
    assert (report.exit_code, output.read_text()) == (1, "an earlier export")


@pytest.mark.parametrize(
    "type_name",
    [
        "",
        "decimal(10,2)",
        "ARRAY<int>",
        " array<int>",
        "array<>",
        "array<a,b>",
        "map<string>",
        "struct<a>",
        "struct<a:int,>",
        "struct<kind:string",
        "array<int>>",
        "array<int>x<y>",
        "struct<a:decimal(1,2>,b:int>",
    ],
)
def test_primitive_and_malformed_types_parse_as_leaves(type_name):
    assert parse_leaf_fields(type_name) == [("", type_name, 0)]


def test_nested_types_flatten_in_order_at_any_depth():
    assert parse_leaf_fields(
        "struct<a:b:c, d:map<decimal(1,2),array<struct<e>>>,f:>"
    ) == [
        (".a", "b:c", 1),
        (". d.key", "decimal(1,2)", 2),
        (". d.value.element", "struct<e>", 3),
        (".f", "", 1),
    ]
    assert parse_leaf_fields("array<" * 1500 + "int" + ">" * 1500) == [
        (".element" * 1500, "int", 1500)
    ]


@pytest.mark.parametrize("data", ["small_data", "hostile_data"])
def test_nested_fields_cover_all_columns_with_name_and_type(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (table, ordinal, leaf_ordinal, name + suffix, leaf_type, depth)
        for table, ordinal, name, type_name, _ in get_catalog_columns(spark, data_dir)
        if name is not None and type_name is not None
        for leaf_ordinal, (suffix, leaf_type, depth) in enumerate(
            parse_leaf_fields(type_name), start=1
        )
    ]
    assert len(Counter(depth for *_, depth in expected)) > 3
    assert_rows_equal(queries.dictionary_nested_fields(spark, data_dir), expected)


def test_single_file_export_is_read_back_in_multiple_partitions(
    spark, setting, small_data, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    exported_df = queries.export_dictionary_csv(spark, small_data, output=str(tmp_path))
    (file,) = tmp_path.iterdir()
    assert exported_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        exported_df,
        [*csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))][1:],
    )


def test_metastore_read_is_paginated(spark):
    spark.sql("CREATE NAMESPACE paged")
    for i in range(5):
        spark.sql(f"CREATE TABLE paged.t{i} (c{i} int) USING parquet")
    catalog_df = read_session_catalog(spark, "paged", page_size=2)
    assert len(catalog_df.inputFiles()) == 3
    assert_rows_equal(
        catalog_df.selectExpr("table_name", "columns[0].name"),
        [(f"t{n}", f"c{n}") for n in range(5)],
    )
