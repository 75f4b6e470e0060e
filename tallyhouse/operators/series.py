"""Gap filling for sparse time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    when,
)


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    step: Literal["day", "month"] = "day",
) -> DataFrame:
    """Add a zero-filled row for each missing period between a key's first and last periods.

    The input must already be aggregated to one row per key and date, so the date range bounds each window's size.
    Each row is exploded into the periods up to the next row, which avoids joining a calendar table.
    """
    start = col(period_column)
    next_period = lead(period_column).over(
        Window.partitionBy(*keys).orderBy(period_column)
    )
    if step == "day":
        num_periods = datediff(next_period, start)
        add_periods = date_add
    else:
        num_periods = F.round(months_between(next_period, start)).cast("int")
        add_periods = add_months
    measures = [name for name in df.columns if name not in (*keys, period_column)]
    offset = col("_offset")
    return (
        df.withColumn("_length", coalesce(num_periods, lit(1)))
        .withColumn("_offset", explode(sequence(lit(0), col("_length") - 1)))
        .select(
            *keys,
            add_periods(start, offset).alias(period_column),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
