"""A materialized daily revenue summary, refreshed incrementally from the charges table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from tallyhouse.functions.charges import is_paid
from tallyhouse.functions.times import truncate_to_day
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import STRING, LONG, build_schema
from tallyhouse.warehouse.monthly import MonthlyTable
from tallyhouse.warehouse.table import ParquetTable

DAILY_REVENUE_SCHEMA = build_schema(
    charge_date=DateType(), currency=STRING, charge_count=LONG, revenue=LONG
)
_GROUP_COLUMNS = ("charge_date", "currency")


class DailyRevenue:
    """The count and total amount of paid charges per day and currency."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = ParquetTable(spark, location, DAILY_REVENUE_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, charges: MonthlyTable) -> None:
        """Refresh the summary to the current version of the charges table.

        The summary records the last version applied, so this is idempotent and safe to retry after a failure.
        If it is one version behind, each changed charge's old values are retracted and its new values added.
        If it is further behind, the summary is fully recomputed.
        """
        applied = self.table.version().note.get("charges_version", 0)
        current = charges.table.version().number
        if applied == current:
            return
        changes = charges.changes_since(applied)
        if changes is None:
            self._store(
                [_compute_revenue_deltas(charges.read().withColumn("sign", lit(1)))],
                charges_version=current,
            )
        else:
            old = changes.selectExpr("before.*", "-1 AS sign")
            new = changes.selectExpr("after.*", "1 AS sign")
            self.adjust(old.union(new), charges_version=current)

    def adjust(self, charges: DataFrame, **note: int) -> None:
        """Add charges whose ``sign`` is 1 and retract those whose ``sign`` is -1."""
        self._store([_compute_revenue_deltas(charges), self.read()], **note)

    def _store(self, dfs: list[DataFrame], **note: int) -> None:
        sums = (total(name).alias(name) for name in ("charge_count", "revenue"))
        self.table.replace(
            union_all(dfs)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*sums)
            .where("charge_count > 0"),
            **note,
        )


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days and currencies that differ between two summary versions, treating missing rows as 0."""
    versions = [
        before.withColumnsRenamed(
            {"charge_count": "charges_before", "revenue": "revenue_before"}
        ),
        after.withColumnsRenamed(
            {"charge_count": "charges_after", "revenue": "revenue_after"}
        ),
    ]
    measures = ("charges_before", "charges_after", "revenue_before", "revenue_after")
    comparison = (
        union_all(versions)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*(total(name).alias(name) for name in measures))
    )
    return comparison.where(
        "charges_before != charges_after OR revenue_before != revenue_after"
    )


def _compute_revenue_deltas(charges: DataFrame) -> DataFrame:
    return charges.where(is_paid()).select(
        truncate_to_day("created").alias("charge_date"),
        "currency",
        col("sign").alias("charge_count"),
        (col("amount") * col("sign")).alias("revenue"),
    )
