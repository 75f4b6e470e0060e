"""A keyed table partitioned by month, whose upserts rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline

from tallyhouse import storage
from tallyhouse.functions.times import month_label
from tallyhouse.operators.keys import validate_unique_keys
from tallyhouse.operators.merge import get_changed_rows, upsert
from tallyhouse.schemas import STRING, TableSpec, build_schema
from tallyhouse.warehouse.table import ParquetTable

MONTH_COLUMN = "created_month"


class MonthlyTable:
    """A table partitioned by the month of ``created``, with ``unknown`` as the fallback partition.

    All affected partitions are replaced in one commit, so a row that changes month is never duplicated or missing.
    Each commit also records its change set, so derived tables can be updated incrementally.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spec = spec
        self.table = ParquetTable(
            spark,
            location,
            spec.extended(**{MONTH_COLUMN: STRING}).schema,
            partition_by=MONTH_COLUMN,
        )
        key_field = spec.schema[0]
        value_schema = spec.schema[1:]
        change_schema = build_schema(
            **{key_field.name: key_field.dataType},
            before=value_schema,
            after=value_schema,
        )
        self._changes = ParquetTable(
            spark, storage.join(self.table.location, "changes"), change_schema
        )

    def read(self) -> DataFrame:
        """Read the table, including ``created_month``. Filtering on that column prunes partitions."""
        return self.table.read()

    def fill(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.table.replace(df.withColumn(MONTH_COLUMN, month_label("created")))

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch, or raise ``BatchRejected`` and leave the table unchanged."""
        validate_unique_keys(batch_df, self.spec.key)
        self.apply(get_changed_rows(self.read(), batch_df, self.spec))

    def apply(self, changes_df: DataFrame) -> None:
        """Apply a change set from ``get_changed_rows``. An empty change set does not create a new version."""
        change_folders = self._changes.write_folders(changes_df)
        changes_df = self._changes.read_folders(change_folders)
        months = [
            row[MONTH_COLUMN]
            for row in get_affected_months(changes_df).distinct().collect()
        ]
        if not months:
            return
        updates_df = changes_df.select(self.spec.key, "after.*").withColumn(
            MONTH_COLUMN, month_label("created")
        )
        merged_df = upsert(
            self.read().where(col(MONTH_COLUMN).isin(months)), updates_df, self.spec.key
        )
        self.table.replace_partitions(
            self.table.write_folders(merged_df), months, changes=change_folders
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the changes between ``version`` and the current version, or ``None`` if they are unavailable."""
        current = self.table.version()
        if current.number == version:
            return self._changes.read_folders({})
        if current.number == version + 1 and "changes" in current.note:
            return self._changes.read_folders(current.note["changes"])
        return None


def get_affected_months(changes_df: DataFrame) -> DataFrame:
    """Return the month of each changed row before and after the change, without deduplicating."""
    row_images_df = changes_df.select(inline(array_compact(array("before", "after"))))
    return row_images_df.select(month_label("created").alias(MONTH_COLUMN))
