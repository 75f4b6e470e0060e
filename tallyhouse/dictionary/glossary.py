"""Column glossary: usage, type consistency and documentation coverage for each column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from tallyhouse.dictionary.columns import get_named_columns
from tallyhouse.functions.totals import total


def build_column_glossary(tables: DataFrame) -> DataFrame:
    """Return one row per lowercased column name.

    ``usual_type`` is the most frequent type, with ties broken in ascending lexicographic order.
    """
    columns = get_named_columns(tables, ignore_case=True)
    table_counts = columns.groupBy("column_name").agg(
        count_distinct("table_name").alias("table_count")
    )

    has_type = col("column_type").isNotNull()
    use_count = col("uses")
    column_stats = (
        columns.groupBy("column_name", "column_type")
        .agg(
            count("*").alias("uses"),
            count_if(col("comment").rlike(r"[^ \t\r\n]")).alias("documented"),
        )
        .groupBy("column_name")
        .agg(
            total(use_count).alias("use_count"),
            count("column_type").alias("type_count"),
            F.min(when(has_type, struct(-use_count, "column_type")))[
                "column_type"
            ].alias("usual_type"),
            (
                total(use_count, where=has_type)
                - F.max(when(has_type, use_count).otherwise(0))
            ).alias("deviating_uses"),
            total("documented").alias("documented_uses"),
        )
    )
    return column_stats.join(table_counts, "column_name").select(
        "column_name",
        "use_count",
        "table_count",
        "type_count",
        "usual_type",
        "deviating_uses",
        "documented_uses",
    )
