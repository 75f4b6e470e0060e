"""Freshness and completeness metrics for snapshot loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lag, unix_date, year

from tallyhouse.functions.object_keys import snapshot_time
from tallyhouse.functions.times import truncate_to_day, seconds_between


def compute_freshness(ledger: DataFrame, export_interval_hours: int = 6) -> DataFrame:
    """Compute each ledger entry's load lag and the number of exports missed since the previous entry.

    Entries whose folder name is not a valid snapshot time are ignored. The window is partitioned by year,
    so the first entry of each year is compared with the latest entry from any earlier year.
    """
    entries = (
        ledger.withColumn("snapshot_time", snapshot_time(col("folder_name")))
        .where(col("snapshot_time").isNotNull())
        .withColumn("year", year("snapshot_time"))
        .withColumn(
            "hour",
            unix_date(truncate_to_day("snapshot_time")).cast("long") * 24
            + F.hour("snapshot_time"),
        )
    )
    year_boundaries = entries.groupBy("year").agg(
        lag(F.max("hour")).over(Window.orderBy("year")).alias("carried")
    )

    hour = col("hour")
    previous_hour = coalesce(
        lag(hour).over(Window.partitionBy("year").orderBy(hour)), "carried"
    )
    missed_exports = floor((hour - 1) / export_interval_hours) - floor(
        previous_hour / export_interval_hours
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    return entries.join(broadcast(year_boundaries), "year").select(
        "folder_name",
        "snapshot_time",
        seconds_between(col("snapshot_time"), col("loaded_at")).alias("lag_seconds"),
        (hour - previous_hour).alias("gap_hours"),
        missed_exports.alias("missed_exports"),
    )
