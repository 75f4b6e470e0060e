"""Table metadata as a DataFrame: one row per table, with its ordered columns and partition keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import storage
from tallyhouse.operators.frames import local_frame
from tallyhouse.schemas import CATALOG_SCHEMA
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.session import run_concurrently


def quote_identifier(*parts: str) -> str:
    """Build a multipart Spark identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def read_session_catalog(
    spark: SparkSession,
    database: str,
    tables: Sequence[str] | None = None,
    page_size: int = 500,
) -> DataFrame:
    """Read metastore metadata for all or selected tables in a database, excluding temporary views.

    Only the driver can query the metastore. It holds one page of tables at a time and writes each to scratch storage.
    """

    def describe_table(table: str) -> tuple:
        all_columns = spark.catalog.listColumns(quote_identifier(database, table))
        columns = [
            (c.name, c.dataType, c.description)
            for c in all_columns
            if not c.isPartition
        ]
        partition_keys = [
            (c.name, c.dataType, c.description) for c in all_columns if c.isPartition
        ]
        return table, database, columns, partition_keys

    names_df = (
        spark.sql(f"SHOW TABLES IN {quote_identifier(database)}")
        .where("NOT isTemporary")
        .select("tableName")
    )
    names_df = (
        names_df if tables is None else names_df.where(col("tableName").isin(*tables))
    )
    scratch_dir = storage.make_folder(create_scratch_folder(spark, "catalog"))
    for page in batched(
        (row.tableName for row in names_df.toLocalIterator()), page_size
    ):
        metadata_df = local_frame(
            spark, run_concurrently(spark, describe_table, page), CATALOG_SCHEMA
        )
        metadata_df.coalesce(1).write.parquet(scratch_dir, mode="append")
    return spark.read.schema(CATALOG_SCHEMA).parquet(
        storage.literal_pattern(scratch_dir)
    )


def filter_by_database(catalog_df: DataFrame, database: str) -> DataFrame:
    """Return the tables whose database name matches exactly."""
    return catalog_df.where(col("database_name") == database).drop("database_name")
