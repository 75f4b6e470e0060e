"""Upsert into the month-partitioned charges table and report the changes to each partition."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.errors import BatchRejected
from tallyhouse.functions.times import month_label
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_all
from tallyhouse.warehouse.monthly import MONTH_COLUMN, MonthlyTable, get_affected_months

log = logging.getLogger(__name__)


def upsert_or_skip(table: MonthlyTable, batch: DataFrame) -> None:
    """Upsert a batch. If it is rejected, log a warning and leave the table unchanged."""
    try:
        table.upsert(batch)
    except BatchRejected as exc:
        log.warning("Skipped %s: %s", table.spec.name, exc)


def upsert_by_month(charges: MonthlyTable, batch: DataFrame) -> DataFrame:
    """Upsert a batch of charges. Return each month's row count before and after, and whether it was rewritten."""
    before = charges.read()
    version = charges.table.version().number
    upsert_or_skip(charges, batch)
    changes = charges.changes_since(version)

    old_month = month_label("before.created")
    new_month = month_label("after.created")
    moved_df = changes.where(col("before").isNotNull() & (old_month != new_month))
    one = lit(1)
    metrics = [
        before.select(MONTH_COLUMN, one.alias("rows_before")),
        charges.read().select(
            MONTH_COLUMN, one.alias("rows_after"), col("amount").alias("amount_after")
        ),
        moved_df.select(old_month.alias(MONTH_COLUMN), one.alias("rows_moved_out")),
        get_affected_months(changes).withColumn("touches", one),
    ]
    sums = (
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "rows_moved_out", "amount_after")
    )
    return (
        union_all(metrics)
        .groupBy(MONTH_COLUMN)
        .agg(*sums, (total("touches") > 0).alias("rewritten"))
    )
