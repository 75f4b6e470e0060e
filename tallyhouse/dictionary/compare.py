"""Compare a catalog database with the declared schemas or with another database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, struct, when
from pyspark.sql.types import StructField

from tallyhouse.dictionary.columns import deduplicate_columns, get_named_columns
from tallyhouse.operators.frames import local_frame
from tallyhouse.schemas import ENTITY_TABLES, TIMESTAMP_NTZ, TableSpec

_COLUMN_JOIN_KEYS = ["table_name", "column_name"]


def detect_schema_drift(
    tables: DataFrame, specs: Sequence[TableSpec] = ENTITY_TABLES
) -> DataFrame:
    """Find missing, extra and type-mismatched columns against the declared entity schemas, ignoring case."""
    declared_columns = local_frame(
        tables.sparkSession,
        [
            (spec.name, field.name, _to_catalog_type(field))
            for spec in specs
            for field in spec.schema
        ],
        "entity string, column_name string, declared_type string",
    )
    entity = _match_entity(col("table_name"), specs).alias("entity")
    tables = tables.where(entity.isNotNull())
    expected_columns = (
        tables.select("table_name", entity)
        .join(broadcast(declared_columns), "entity")
        .drop("entity")
    )
    actual_columns = deduplicate_columns(get_named_columns(tables, ignore_case=True))

    declared_type = col("declared_type")
    catalog_type = col("column_type")
    drift_type = (
        when(col("ordinal").isNull(), "missing")
        .when(declared_type.isNull(), "extra")
        .when(~declared_type.eqNullSafe(catalog_type), "retyped")
    )
    return (
        expected_columns.join(actual_columns, _COLUMN_JOIN_KEYS, "full")
        .select(
            *_COLUMN_JOIN_KEYS,
            entity,
            drift_type.alias("finding"),
            declared_type,
            catalog_type.alias("catalog_type"),
        )
        .where(col("finding").isNotNull())
    )


def diff_databases(old_tables: DataFrame, new_tables: DataFrame) -> DataFrame:
    """Return a column-level diff of two databases. Names are case-sensitive and column order is ignored."""

    def get_column_metadata(tables: DataFrame, side: str) -> DataFrame:
        metadata = struct("column_type", coalesce("comment", lit("")).alias("comment"))
        return deduplicate_columns(get_named_columns(tables, ignore_case=False)).select(
            *_COLUMN_JOIN_KEYS, metadata.alias(side)
        )

    old, new = col("old"), col("new")
    diff_df = get_column_metadata(old_tables, "old").join(
        get_column_metadata(new_tables, "new"), _COLUMN_JOIN_KEYS, "full"
    )
    diff_df = diff_df.where(~old.eqNullSafe(new))
    common_tables = old_tables.join(new_tables, "table_name", "left_semi").select(
        "table_name", lit(1).alias("shared")
    )
    is_unmatched_table = col("shared").isNull()
    change_type = (
        when(
            old.isNull(),
            when(is_unmatched_table, "table_added").otherwise("column_added"),
        )
        .when(
            new.isNull(),
            when(is_unmatched_table, "table_dropped").otherwise("column_dropped"),
        )
        .when(~old.column_type.eqNullSafe(new.column_type), "type_changed")
        .otherwise("comment_changed")
    )
    return diff_df.join(common_tables, "table_name", "left").select(
        *_COLUMN_JOIN_KEYS,
        change_type.alias("change_type"),
        old.column_type.alias("old_type"),
        new.column_type.alias("new_type"),
    )


def _match_entity(table_name: Column, specs: Sequence[TableSpec]) -> Column:
    """A table is named for its entity, with or without an account in front."""
    prefixed_name = concat(lit("_"), table_name)
    return coalesce(
        *(when(prefixed_name.endswith(f"_{spec.name}"), spec.name) for spec in specs)
    )


def _to_catalog_type(field: StructField) -> str:
    """Return the field's catalog type. Hive-style catalogs have a single timestamp type, with no time zone."""
    return (
        "timestamp"
        if field.dataType == TIMESTAMP_NTZ
        else field.dataType.simpleString()
    )
