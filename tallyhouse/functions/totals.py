"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def approx_top_items(value: Column, k: int, tracked: int) -> Column:
    """Return the approximate ``k`` most frequent values as ``(item, count)``.

    Counts may be overestimated, by less than 3.5 / ``tracked`` of the row count.
    """
    return call_function("approx_top_k", value, lit(k), lit(tracked))
