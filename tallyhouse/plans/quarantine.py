"""Load each batch's valid rows and quarantine the invalid ones, instead of skipping the whole table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.json_text import LOSSLESS_JSON
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_with_table_name, union_all
from tallyhouse.operators.keys import (
    deduplicate_with_counts,
    find_invalid_key_candidates,
)
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.plans.backfill import upsert_latest
from tallyhouse.schemas import STRING, TableSpec, build_schema
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import (
    SnapshotSource,
    get_expected_batches,
    get_pending_snapshots,
)
from tallyhouse.warehouse.base import Warehouse
from tallyhouse.warehouse.table import ParquetTable

QUARANTINE_SCHEMA = build_schema(
    table_name=STRING,
    folder_name=STRING,
    file_name=STRING,
    reason=STRING,
    id=STRING,
    row_json=STRING,
)
_BATCH_COLUMNS = ["table_name", "folder_name"]
_COUNT_COLUMNS = (
    "rows_read",
    "repeats_dropped",
    "null_id_rows",
    "conflict_rows",
    "new_ids",
)


def load_with_quarantine(
    source: SnapshotSource,
    warehouse: Warehouse,
    quarantine_location: str,
    run_time: datetime,
) -> DataFrame:
    """Load and record all pending snapshots, and return a row count reconciliation for each batch.

    Rows with a null key, and all rows of a key with conflicting values within a batch, go to the quarantine
    table. It is partitioned by snapshot and each snapshot's partition is overwritten, so reruns are idempotent.
    """
    spark = warehouse.spark
    warehouse.create()
    pending = get_pending_snapshots(source.complete_snapshots(), warehouse.ledger())
    classifier = _QuarantineClassifier(source, pending, warehouse)
    # Materialize the summary before the load modifies the tables it depends on.
    summary = materialize(
        _summarize_batches(classifier.account_entries()), "quarantine-account"
    )
    if pending.isEmpty():
        return summary

    last_folders = dict(
        summary.where("rows_loaded > 0")
        .groupBy("table_name")
        .agg(F.max("folder_name"))
        .collect()
    )

    def load_table(spec: TableSpec) -> None:
        rows, spans = (
            df.where(col("table_name") == spec.name)
            for df in (classifier.good_rows(), classifier.spans)
        )
        upsert_latest(warehouse, spec, rows, last_folders.get(spec.name), spans)

    quarantine = ParquetTable(
        spark, quarantine_location, QUARANTINE_SCHEMA, partition_by="folder_name"
    )
    quarantine.replace_partitions(
        quarantine.write_folders(classifier.bad_rows()),
        quarantine.partitions_among(pending),
    )
    run_concurrently(spark, load_table, warehouse.tables)
    warehouse.record(pending, run_time)
    return summary


def _summarize_batches(metrics: DataFrame) -> DataFrame:
    """Return each batch's row counts by outcome, and its table's row count after the batch is applied."""
    counts = metrics.groupBy(*_BATCH_COLUMNS).agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS)
    )
    excluded_count = col("repeats_dropped") + col("null_id_rows") + col("conflict_rows")
    cumulative_window = Window.partitionBy("table_name").orderBy("folder_name")
    return counts.select(
        "folder_name",
        "table_name",
        "rows_read",
        (col("rows_read") - excluded_count).alias("rows_loaded"),
        "repeats_dropped",
        "null_id_rows",
        "conflict_rows",
        F.sum("new_ids").over(cumulative_window).alias("rows_after"),
    ).where(col("folder_name").isNotNull())


class _QuarantineClassifier:
    """Classify snapshot rows as valid or invalid by checking the few keys that may be null or duplicated.

    All tables are unioned and validated together, so each step runs as one job rather than one per table.
    """

    def __init__(
        self, source: SnapshotSource, folders: DataFrame, warehouse: Warehouse
    ) -> None:
        self.tables = {spec.name: spec.as_delivered() for spec in warehouse.tables}
        self.batches = get_expected_batches(folders, self.tables)
        self.rows = union_with_table_name(
            {
                name: source.snapshot_rows(spec, folders)
                for name, spec in self.tables.items()
            }
        )
        self.stacked = TableSpec(
            "batches", self.rows.drop(*_BATCH_COLUMNS, "mode_name", "file_name").schema
        )
        self.has_key = col("id").isNotNull()
        self.batch_keys = HotKeys(self.rows, "id", *_BATCH_COLUMNS)
        candidates = find_invalid_key_candidates(self.rows, "id", _BATCH_COLUMNS)
        self.verdicts = materialize(
            deduplicate_with_counts(candidates, self.stacked, _BATCH_COLUMNS),
            "key-verdicts",
        )
        self.spans = materialize(self._key_spans(warehouse.all_rows()), "key-spans")

    def good_rows(self) -> DataFrame:
        """Return one row per batch and key, excluding null keys and keys with conflicting values."""
        unique_df = self._rows_against(self.verdicts, "left_anti")
        deduplicated_df = self.verdicts.where(self.has_key & col("agreed"))
        return union_all(
            df.select(*_BATCH_COLUMNS, *self.stacked.columns)
            for df in (unique_df, deduplicated_df)
        )

    def bad_rows(self) -> DataFrame:
        null_key_df = self.rows.where(~self.has_key)
        conflict_df = self._rows_against(self.verdicts.where("NOT agreed"), "left_semi")
        json_exprs = (
            when(
                col("table_name") == name, to_json(struct(*spec.columns), LOSSLESS_JSON)
            )
            for name, spec in self.tables.items()
        )
        reason = when(self.has_key, "conflict").otherwise("null_id")
        return null_key_df.unionByName(conflict_df).withColumns(
            {"reason": reason, "row_json": coalesce(*json_exprs)}
        )

    def account_entries(self) -> DataFrame:
        """Return the metric rows to sum per batch. Existing keys count as new in a batch with a null folder."""
        occurrences = col("occurrences")
        is_consistent = col("agreed")
        first_folder_no = col("first_folder_no")
        first_folder = when(
            first_folder_no >= 0, format_string("%010d", first_folder_no)
        ).alias("folder_name")
        metrics = [
            self.batches,
            self.rows.select(*_BATCH_COLUMNS, lit(1).alias("rows_read")),
            self.spans.select("table_name", first_folder, lit(1).alias("new_ids")),
            self.verdicts.select(
                *_BATCH_COLUMNS,
                when(self.has_key & is_consistent, occurrences - 1).alias(
                    "repeats_dropped"
                ),
                when(~self.has_key, occurrences).alias("null_id_rows"),
                when(self.has_key & ~is_consistent, occurrences).alias("conflict_rows"),
            ),
        ]
        return union_all(metrics)

    def _key_spans(self, target: DataFrame) -> DataFrame:
        """Return the first and last folder that load each key. Existing keys count as first seen in folder -1."""
        loaded_keys = self.good_rows().select(
            "id", "table_name", col("folder_name").try_cast("long").alias("number")
        )
        grouped_keys = loaded_keys.union(
            target.select("id", "table_name", lit(-1))
        ).groupBy("id", "table_name")
        return grouped_keys.agg(
            F.min("number").alias("first_folder_no"), F.max("number").alias("folder_no")
        )

    def _rows_against(self, validation_results: DataFrame, how: str) -> DataFrame:
        keys = validation_results.select(*self.batch_keys.columns)
        return salted_join(self.rows.where(self.has_key), keys, self.batch_keys, how)
