"""Flatten catalog table metadata into one row per column or nested leaf field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    struct,
    transform,
)

from tallyhouse.functions.text import ascii_lower
from tallyhouse.functions.type_text import leaf_fields


def summarize_tables(tables: DataFrame) -> DataFrame:
    """Return one row per table, with its columns and partition keys formatted as ``name type, name type``."""

    def format_column_list(array_column: str) -> Column:
        column_definitions = transform(
            array_column, lambda column: concat_ws(" ", column["name"], column["type"])
        )
        return concat_ws(", ", column_definitions)

    return tables.select(
        "table_name",
        coalesce(array_size("columns"), lit(0)).alias("column_count"),
        format_column_list("columns").alias("column_list"),
        format_column_list("partition_keys").alias("partition_key_list"),
    )


def explode_columns(tables: DataFrame) -> DataFrame:
    """Return one row per catalog column, with a 1-based ``ordinal``. Partition keys are excluded."""
    return tables.select("table_name", posexplode("columns")).select(
        "table_name",
        (col("pos") + 1).alias("ordinal"),
        col("col.name").alias("column_name"),
        col("col.type").alias("column_type"),
        col("col.comment").alias("comment"),
    )


def flatten_columns(tables: DataFrame) -> DataFrame:
    """Return one data dictionary row per column, replacing nulls with empty strings."""
    return explode_columns(tables).fillna("")


def get_named_columns(tables: DataFrame, *, ignore_case: bool) -> DataFrame:
    """Return columns with a non-null name, lowercasing names and types if ``ignore_case`` is set."""
    columns = explode_columns(tables).where(col("column_name").isNotNull())
    if not ignore_case:
        return columns
    return columns.withColumns(
        {name: ascii_lower(name) for name in ("column_name", "column_type")}
    )


def deduplicate_columns(columns: DataFrame) -> DataFrame:
    """Deduplicate each table's columns by name, keeping the first occurrence as query engines do."""
    first_occurrence = F.min(struct("ordinal", "column_type", "comment")).alias("first")
    return (
        columns.groupBy("table_name", "column_name")
        .agg(first_occurrence)
        .select("table_name", "column_name", "first.*")
    )


def flatten_nested_fields(tables: DataFrame) -> DataFrame:
    """Return one row per leaf field at any nesting depth. A primitive or malformed type is a single leaf."""
    columns = explode_columns(tables).dropna(subset=["column_name", "column_type"])
    leaves = columns.select("*", posexplode(leaf_fields(col("column_type"))))
    return leaves.select(
        "table_name",
        "ordinal",
        (col("pos") + 1).alias("leaf_no"),
        concat("column_name", "col.suffix").alias("field_path"),
        "col.leaf_type",
        "col.depth",
    )
