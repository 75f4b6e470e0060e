"""Approximate snapshot statistics from fixed-size sketches, computed in one pass without shuffling raw rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)
from pyspark.sql.types import BinaryType

from tallyhouse.functions.totals import approx_top_items
from tallyhouse.operators.frames import union_with_table_name
from tallyhouse.schemas import STRING, LONG, build_schema
from tallyhouse.warehouse.table import ParquetTable

# HyperLogLog with 2^16 buckets takes at most 64 KiB and has a standard error of 0.4%.
_LG_CONFIG_K = 16


class IdSketchStore:
    """Stores a HyperLogLog sketch of each batch's ids, which remains available after the batch is purged."""

    SCHEMA = build_schema(
        table_name=STRING, folder_name=STRING, row_count=LONG, sketch=BinaryType()
    )

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = ParquetTable(
            spark, location, self.SCHEMA, partition_by="folder_name"
        )

    def add(self, snapshots_by_table: Mapping[str, DataFrame]) -> None:
        """Build sketches for all tables in the given snapshots, overwriting those folders' partitions."""
        ids = union_with_table_name(
            {
                name: df.select("folder_name", "id")
                for name, df in snapshots_by_table.items()
            }
        )
        # The sketch ignores empty strings, so add a prefix to count them like any other id.
        sketch = hll_sketch_agg(concat(lit("#"), "id"), _LG_CONFIG_K)
        batch_sketches = ids.groupBy("table_name", "folder_name").agg(
            count("*").alias("row_count"), sketch.alias("sketch")
        )
        self.table.replace_partitions(self.table.write_folders(batch_sketches))

    def id_counts(self) -> DataFrame:
        """Estimate each table's distinct id count, per batch and cumulatively."""
        cumulative_window = Window.partitionBy("table_name").orderBy("folder_name")
        return self.table.read().select(
            "table_name",
            "folder_name",
            "row_count",
            hll_sketch_estimate("sketch").alias("distinct_ids"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "cumulative_ids"
            ),
        )


def find_frequent_prices(line_items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find prices on at least a ``min_support`` fraction of a folder's priced line items, with estimated counts.

    The sketch never undercounts and is sized to overcount by less than ``min_support / 20``. There are
    therefore no false negatives, and any false positive is just below the threshold.
    """
    sketch = approx_top_items(
        col("price_id"),
        math.ceil(2 / min_support),
        tracked=math.ceil(100 / min_support),
    )
    return (
        line_items.where(col("price_id").isNotNull())
        .groupBy("folder_name")
        .agg(sketch.alias("commonest"), count("*").alias("folder_lines"))
        .select(
            "folder_name",
            inline("commonest").alias("price_id", "estimated_lines"),
            "folder_lines",
        )
        .where(col("estimated_lines") / col("folder_lines") >= min_support)
    )
