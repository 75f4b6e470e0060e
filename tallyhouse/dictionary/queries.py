"""Named queries over the catalog in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage
from tallyhouse.dictionary import columns, compare, export, glossary
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.catalog import filter_by_database
from tallyhouse.sources.dataset import Dataset

LIVE_DATABASE = "billing_live"
TEST_DATABASE = "billing_test"


def scan_catalog(
    spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE
) -> DataFrame:
    """List every table in a database, with its columns and partition keys in catalog order."""
    return columns.summarize_tables(_load_catalog_tables(spark, data_dir, database))


def flatten_catalog(
    spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE
) -> DataFrame:
    """Return one row per column for every table in a database."""
    return columns.flatten_columns(_load_catalog_tables(spark, data_dir, database))


def export_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    database: str = LIVE_DATABASE,
    output: str | None = None,
) -> DataFrame:
    """Export a database's data dictionary as CSV to the ``output`` folder and return the exported rows."""
    return export.export_dictionary(
        Dataset(spark, data_dir).catalog(), database, _get_csv_path(spark, output)
    )


def export_dictionary_csv(
    spark: SparkSession,
    data_dir: str,
    database: str = LIVE_DATABASE,
    output: str | None = None,
) -> DataFrame:
    """Export a database's data dictionary as CSV and read it back, treating the header as a data row."""
    parts = export.write_csv(
        flatten_catalog(spark, data_dir, database), _get_csv_path(spark, output)
    )
    return export.read_csv(spark, parts, header=False)


def catalog_schema_drift(
    spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE
) -> DataFrame:
    """Report schema drift between the catalog's entity tables and their declared schemas."""
    return compare.detect_schema_drift(_load_catalog_tables(spark, data_dir, database))


def catalog_database_diff(
    spark: SparkSession,
    data_dir: str,
    old: str = LIVE_DATABASE,
    new: str = TEST_DATABASE,
) -> DataFrame:
    """Return the columns that differ between two databases."""
    return compare.diff_databases(
        _load_catalog_tables(spark, data_dir, old),
        _load_catalog_tables(spark, data_dir, new),
    )


def catalog_column_glossary(
    spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE
) -> DataFrame:
    """Summarize the usage, data types and documentation of each column name."""
    return glossary.build_column_glossary(
        _load_catalog_tables(spark, data_dir, database)
    )


def dictionary_nested_fields(
    spark: SparkSession, data_dir: str, database: str = LIVE_DATABASE
) -> DataFrame:
    """Return the data dictionary with nested types flattened to one row per leaf field."""
    return columns.flatten_nested_fields(
        _load_catalog_tables(spark, data_dir, database)
    )


def _load_catalog_tables(
    spark: SparkSession, data_dir: str, database: str
) -> DataFrame:
    return filter_by_database(Dataset(spark, data_dir).catalog(), database)


def _get_csv_path(spark: SparkSession, output: str | None) -> str:
    return storage.join(
        resolve_output_folder(spark, output, "export"), "dictionary.csv"
    )
