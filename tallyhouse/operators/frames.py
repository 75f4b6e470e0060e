"""DataFrame helpers for creation, unions, size estimation and size-checked broadcasting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_DF_MAX_ROWS = 10_000


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver. Using Arrow avoids the need for Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    """Union per-table DataFrames, adding ``table_name`` as the first column."""
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the underlying files, without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a partition count from the DataFrame's size, capped at ``spark.sql.shuffle.partitions``."""
    return min(
        1 + estimate_size_bytes(rows) // bytes_per_task, get_shuffle_partitions(rows)
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?[0-9]+)([kmgt]?)", threshold.lower()).groups()
    return estimate_size_bytes(rows) <= int(number) * 1024 ** [
        "",
        "k",
        "m",
        "g",
        "t",
    ].index(unit)


def inline_if_small(rows: DataFrame, max_rows: int = SMALL_DF_MAX_ROWS) -> DataFrame:
    """Inline a narrow DataFrame as a local relation if it has at most ``max_rows`` rows.

    The inlined result is broadcast in joins. A larger DataFrame is returned unchanged and shuffled as usual.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def filter_by_values(
    rows: DataFrame,
    values_df: DataFrame,
    column: str,
    max_values: int = SMALL_DF_MAX_ROWS,
) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``values_df``.

    Up to ``max_values`` values become an IN predicate, which is pushed down to skip files. More use a semi-join.
    """
    values = [row[0] for row in values_df.select(column).take(max_values + 1)]
    if len(values) <= max_values:
        return rows.where(col(column).isin(values))
    return rows.join(values_df.select(column), column, "left_semi").select(
        *rows.columns
    )
