"""Detect late-arriving charges, which first appear after a snapshot that should have included them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, datediff, lag, size, struct

from tallyhouse.functions.object_keys import snapshot_time
from tallyhouse.functions.times import truncate_to_day
from tallyhouse.operators.frames import inline_if_small, filter_by_values


def find_late_charges(df: DataFrame) -> DataFrame:
    """Find charges missing from snapshots taken between their creation and their first appearance.

    Only non-empty folders named for a valid date and hour count as snapshots, so the collected list of
    snapshot times is bounded at one entry per hour.
    """
    snapshots = inline_if_small(
        df.select("folder_name")
        .distinct()
        .withColumn("taken", snapshot_time(col("folder_name")))
        .where(col("taken").isNotNull())
        .withColumn("taken_before", lag("taken").over(Window.orderBy("folder_name")))
    )
    created = col("created")
    first_seen = (
        filter_by_values(df, snapshots, "folder_name")
        .where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(struct("folder_name", created.isNull(), created)).alias("first"))
        .select("id", "first.folder_name", "first.created")
    )
    late_charges = first_seen.join(snapshots, "folder_name").where(
        col("taken_before") > created
    )

    missed_snapshots = F.filter(
        "all_taken", lambda time: (time > created) & (time < col("taken"))
    )
    return late_charges.withColumn(
        "all_taken", snapshots.agg(collect_list("taken")).scalar()
    ).select(
        "id",
        col("folder_name").alias("first_folder"),
        created,
        size(missed_snapshots).cast("long").alias("missed_snapshots"),
        datediff(truncate_to_day("taken"), truncate_to_day("created")).alias(
            "days_late"
        ),
    )
