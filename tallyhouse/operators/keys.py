"""Primary key validation. Parquet does not enforce keys, so every batch is validated before a merge.

Each check first counts rows per key with a partial aggregate, so even an id duplicated a billion times
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, xxhash64

from tallyhouse.errors import BatchRejected, RejectionReason
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import is_broadcastable
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import materialize


def find_invalid_key_candidates(
    df: DataFrame, key: str, batch_by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows whose key is null or duplicated within a batch. Hash collisions may add false positives.

    Only one hash per row is shuffled to find the candidates, which are then cheap to compare in full.
    """
    hashed_df, duplicate_hashes = _find_duplicate_hashes(df, key, batch_by)
    candidates = salted_join(
        hashed_df, duplicate_hashes, HotKeys(hashed_df, "_hash"), "left_semi"
    ).drop("_hash")
    return df.where(col(key).isNull()).unionByName(candidates)


def find_invalid_or_missing_keys(
    target: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Find a batch's null, duplicate and missing keys in a single shuffle.

    Target keys that are missing from the batch have 0 ``occurrences``.
    """
    all_keys = target.select(key, lit(0).alias("times")).unionByName(
        batch.select(key, lit(1).alias("times"))
    )
    counts = all_keys.groupBy(key).agg(F.sum("times").alias("occurrences"))
    return counts.where(col(key).isNull() | (col("occurrences") != 1))


def key_violation_counts(key: str) -> tuple[Column, Column]:
    """Return aggregates that count null-key rows and duplicate keys from per-key ``occurrences``."""
    has_key = col(key).isNotNull()
    return (
        total("occurrences", where=~has_key).alias("null_id_rows"),
        count_if(has_key & (col("occurrences") > 1)).alias("repeated_ids"),
    )


def summarize_key_quality(
    df: DataFrame, key: str, batch_by: Sequence[str] = ()
) -> DataFrame:
    """Return each batch's counts of rows, null keys and duplicate keys, with a ``loadable`` flag."""
    return (
        df.groupBy(*batch_by, key)
        .agg(count("*").alias("occurrences"))
        .groupBy(*batch_by)
        .agg(total("occurrences").alias("rows_seen"), *key_violation_counts(key))
        .withColumn("loadable", is_loadable())
    )


def is_loadable() -> Column:
    """Check that the :func:`summarize_key_quality` counts show a non-empty batch with no key violations."""
    return (
        (col("rows_seen") > 0) & (col("null_id_rows") == 0) & (col("repeated_ids") == 0)
    )


def validate_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise ``BatchRejected`` if the batch is empty or has a null or duplicate key."""
    raise_on_key_violations(
        key, *summarize_key_quality(batch, key).drop("loadable").first()
    )


def raise_on_key_violations(
    key: str, row_count: int, null_key_count: int, duplicate_key_count: int
) -> None:
    if row_count == 0:
        raise BatchRejected(RejectionReason.NO_ROWS, "the batch is empty")
    if null_key_count or duplicate_key_count:
        detail = f"{null_key_count} rows have no {key} and {duplicate_key_count} keys are repeated"
        raise BatchRejected(RejectionReason.BAD_KEYS, detail, key, rows_read=row_count)


def deduplicate_with_counts(
    df: DataFrame, spec: TableSpec, batch_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per batch and key, with its ``occurrences`` and whether all its rows match (``agreed``).

    The spec's value columns all come from one input row. The comparison is null-safe and ignores other columns.
    """
    values = struct(*spec.value_columns)
    # Group by the key first: this aggregate is sort-based, and a high-cardinality leading column sorts much faster.
    return (
        df.groupBy(spec.key, *batch_by)
        .agg(
            F.min(values).alias("_least"),
            F.max(values).alias("_most"),
            count("*").alias("occurrences"),
        )
        .withColumn("agreed", col("_least") == col("_most"))
        .select(*batch_by, spec.key, "_least.*", "occurrences", "agreed")
    )


def drop_duplicate_and_invalid_rows(
    df: DataFrame, spec: TableSpec, batch_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each batch, dropping null keys and keys with conflicting values.

    If the duplicate key hashes are small enough to broadcast, rows with unique keys are not shuffled.
    """
    columns = [*batch_by, *spec.columns]

    def resolve_duplicates(candidates: DataFrame) -> DataFrame:
        return (
            deduplicate_with_counts(candidates, spec, batch_by)
            .where("agreed")
            .select(columns)
        )

    hashed_df, duplicate_hashes = _find_duplicate_hashes(df, spec.key, batch_by)
    if duplicate_hashes.isEmpty():
        return hashed_df.select(columns)
    if not is_broadcastable(duplicate_hashes):
        return resolve_duplicates(hashed_df)
    unique_df = hashed_df.join(duplicate_hashes, "_hash", "left_anti").select(columns)
    return unique_df.unionByName(
        resolve_duplicates(hashed_df.join(duplicate_hashes, "_hash", "left_semi"))
    )


def _find_duplicate_hashes(
    df: DataFrame, key: str, batch_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-null-key rows with a ``_hash`` of key and batch, and a DataFrame of duplicate hashes."""
    hashed_df = df.where(col(key).isNotNull()).withColumn(
        "_hash", xxhash64(key, *batch_by)
    )
    return hashed_df, materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").drop("count"),
        "repeated-keys",
    )
