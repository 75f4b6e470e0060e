"""Joins and window aggregates that stay parallel under data skew.

Adaptive query execution splits a skewed join only if neither side is aggregated on the join key, and it never
splits a window partition. These operators detect hot keys first, in one pass without a shuffle, and apply skew
handling only to their rows. The detected keys affect how work is distributed, never the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.totals import approx_top_items
from tallyhouse.operators.frames import (
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)
from tallyhouse.scratch import materialize

# A key is hot if its row count exceeds both this setting and half the average rows per shuffle partition.
HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_INLINE_KEYS = 1000
_MIN_ROW_BYTES = 8


class HotKeys:
    """Key values that are too frequent in a table for a single task. Null counts as a value.

    Hot keys are detected lazily with a fixed-size frequent-items sketch. This scans the table unless it is
    too small for skew to matter, so pass a materialized table rather than the result of a join.
    """

    def __init__(self, table: DataFrame, *columns: str) -> None:
        self.table = table
        self.columns = columns

    @cached_property
    def pieces(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its number of salt buckets."""
        min_rows = int(
            self.table.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        if estimate_size_bytes(self.table) < min_rows * _MIN_ROW_BYTES:
            return {}
        top_keys = approx_top_items(
            xxhash64(*self.columns), _MAX_INLINE_KEYS, tracked=3 * _MAX_INLINE_KEYS
        )
        row_count, key_counts = self.table.agg(F.count("*"), top_keys).first()
        threshold = max(min_rows, row_count / get_shuffle_partitions(self.table) / 2)
        # Buckets hash to arbitrary partitions, so keep them small enough for several to share a partition.
        return {
            key: math.ceil(4 * count / threshold)
            for key, count in key_counts
            if count > threshold
        }

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def matches(self) -> Column:
        return xxhash64(*self.columns).isin(list(self.pieces))

    def piece_count(self) -> Column:
        bucket_counts = map_from_arrays(
            lit(list(self.pieces)), lit(list(self.pieces.values()))
        )
        return when(self.matches(), bucket_counts[xxhash64(*self.columns)]).otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_left: HotKeys,
    how: str = "inner",
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Join on the columns of ``hot_left``, salting hot keys to spread their rows over several tasks.

    A hot key's rows are assigned to salt buckets by a hash of their values and file row index, and matching rows
    on the other side are replicated to every bucket. Only inner joins can also salt the right side. If Spark
    can broadcast one side, the other is not shuffled, so salting is skipped.
    """
    if hot_right is not None and how != "inner":
        raise ValueError("only an inner join can spread its right side")
    if is_broadcastable(right) or (how == "inner" and is_broadcastable(left)):
        return left.join(right, list(hot_left.columns), how)
    salt_columns = []
    if hot_left:
        left, right = _salt_join_sides(left, right, hot_left, "_left_salt")
        salt_columns.append("_left_salt")
    if hot_right:
        right, left = _salt_join_sides(right, left, hot_right, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [*hot_left.columns, *salt_columns], how).drop(*salt_columns)


def _salt_join_sides(
    skewed: DataFrame, other: DataFrame, hot_keys: HotKeys, salt: str
) -> tuple[DataFrame, DataFrame]:
    all_salts = explode(sequence(lit(0), hot_keys.piece_count() - 1))
    return with_salt(skewed, salt, hot_keys.piece_count()), other.withColumn(
        salt, all_salts
    )


def with_salt(df: DataFrame, name: str, num_buckets: Column) -> DataFrame:
    """Add a salt column in ``[0, num_buckets)`` that is deterministic across task retries.

    Identical rows are distinguished by their file row index, as long as file metadata is still available.
    """
    hash_columns = [
        df[i]
        for i, (_, dtype) in enumerate(df.dtypes)
        if not re.search("map<|variant", dtype)
    ]
    try:
        return df.withColumn(
            name,
            pmod(
                F.hash(*hash_columns, df.metadataColumn("_metadata").row_index),
                num_buckets,
            ),
        )
    except AnalysisException:
        return df.withColumn(name, pmod(F.hash(*hash_columns), num_buckets))


def with_group_aggregates(
    df: DataFrame, hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's entire group, grouping by the columns of ``hot_keys``.

    Regular groups use a window. Hot groups use partial aggregation, and the small result is joined back.
    """
    regular_df = df.where(~hot_keys.matches()) if hot_keys else df
    window = Window.partitionBy(*hot_keys.columns)
    result = regular_df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
    if not hot_keys:
        return result
    hot_df = df.where(hot_keys.matches()).withColumn(
        "_group", struct(*hot_keys.columns)
    )
    hot_aggregates = hot_df.groupBy("_group").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    # Safe to broadcast: there is one row per hot key, and the sketch returns at most 1,000 keys.
    return result.unionByName(
        hot_df.join(broadcast(hot_aggregates), "_group").drop("_group")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> RunningAggregate:
        """Sum the preceding values, giving 0 for a group's first row."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def count(cls) -> RunningAggregate:
        """Count the preceding rows, giving a zero-based row number."""
        return cls.sum(lit(1))

    @classmethod
    def min(cls, value: Column) -> RunningAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> RunningAggregate:
        return cls(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Rows are grouped by the columns of ``hot_keys``; ties in ``order_by`` are broken arbitrarily.
    Regular groups use a window, and hot groups are range-partitioned.
    """
    regular_df = df.where(~hot_keys.matches()) if hot_keys else df
    window = _preceding_rows_window(hot_keys.columns, order_by)
    null_value = lit(None)
    result = regular_df.withColumns(
        {
            name: agg.combine(agg.aggregate(agg.value).over(window), null_value)
            for name, agg in columns.items()
        }
    )
    if not hot_keys:
        return result
    hot_df = with_running_aggregates_by_range(
        df.where(hot_keys.matches()), hot_keys.columns, order_by, **columns
    )
    return result.unionByName(hot_df)


def with_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, for a few very large groups, or the whole table if ``keys`` is empty.

    Each range partition is scanned by its own task, starting from the combined aggregates of the preceding
    ranges. The ranges are materialized first because recomputing them would sample different boundaries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges").withColumn(
        "_piece", struct(*keys, "_range")
    )

    preceding_ranges = _preceding_rows_window(
        [f"_piece.{key}" for key in keys], ["_piece._range"]
    )
    prefix_aggregates = (
        partitioned_df.groupBy("_piece")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in columns.items()))
        .withColumns(
            {
                name: agg.aggregate(col(name)).over(preceding_ranges)
                for name, agg in columns.items()
            }
        )
    )
    window = _preceding_rows_window(["_range", *keys], order_by)
    # Safe to broadcast: the row count is at most the number of ranges plus the number of groups.
    return (
        partitioned_df.repartitionById(get_shuffle_partitions(df), "_range")
        .join(broadcast(prefix_aggregates), "_piece")
        .withColumns(
            {
                name: agg.combine(agg.aggregate(agg.value).over(window), col(name))
                for name, agg in columns.items()
            }
        )
        .select(*df.columns, *columns)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
