"""Key-based DataFrame merges. Keys must be unique on each side, so these joins cannot be skewed.

No broadcast hints are used because a full snapshot is as large as its target table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.schemas import TableSpec


def anti_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``. Only the key column of ``right`` is read."""
    return left.join(right.select(key), key, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert new rows and fully replace matching ones, even with null values. Unmatched target rows are kept."""
    return anti_join_on_key(target, batch, key).unionByName(batch)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert batch rows with new keys, leaving existing rows unchanged."""
    return target.unionByName(anti_join_on_key(batch, target, key))


def deduplicate_by_precedence(
    df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the highest-ranking row per key, ordered by the ``precedence`` columns. Nulls rank lowest."""
    max_row = F.max(struct(*precedence)).alias("_greatest")
    return df.groupBy(key).agg(max_row).select(key, "_greatest.*")


def join_before_and_after(
    target: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each batch key's values ``before`` and ``after`` an upsert. ``before`` is null for new keys."""
    values = struct(*spec.value_columns)
    before = target.select(spec.key, values.alias("before"))
    return batch.select(spec.key, values.alias("after")).join(before, spec.key, "left")


def get_changed_rows(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows from :func:`join_before_and_after` that an upsert would insert or modify."""
    return join_before_and_after(target, batch, spec).where(
        ~col("before").eqNullSafe(col("after"))
    )
