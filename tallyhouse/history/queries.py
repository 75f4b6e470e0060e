"""Named change history queries over the complete snapshots in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.history.change_feed import change_feed
from tallyhouse.history.late_arrivals import find_late_charges
from tallyhouse.history.versions import detect_field_changes, build_row_history
from tallyhouse.schemas import CHARGES, CUSTOMERS, LINE_ITEMS
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.dataset import Dataset
from tallyhouse.warehouse.table import overwrite_table


def line_item_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return line item inserts, updates and deletes between snapshots, partitioned by folder."""
    feed = change_feed(Dataset(spark, data_dir).complete_rows(LINE_ITEMS), LINE_ITEMS)
    return overwrite_table(
        feed,
        resolve_output_folder(spark, output, "change-feed"),
        partition_by="folder_name",
    )


def charge_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of charges, with snapshot folders as validity bounds."""
    history = build_row_history(
        Dataset(spark, data_dir).complete_rows(CHARGES), CHARGES
    )
    return overwrite_table(
        history, resolve_output_folder(spark, output, "charge-history")
    )


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of customer field changes, ignoring the export timestamp, which always changes."""
    customers = Dataset(spark, data_dir).complete_rows(CUSTOMERS)
    return detect_field_changes(customers, CUSTOMERS, ignore={"batch_timestamp"})


def late_arriving_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving charges, which reopen past reporting periods."""
    return find_late_charges(Dataset(spark, data_dir).complete_rows(CHARGES))
