"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    forall,
    lit,
    regexp_count,
    zeroifnull,
)


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def is_finite_vector(vector: Column | str) -> Column:
    """Check whether a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", dividend, lit(divisor))


def unwrap(rows: DataFrame, struct: str, added: dict[str, Column]) -> DataFrame:
    """Expand a struct into top-level columns, adding or replacing the fields in ``added``.

    Operators wrap the input row in a struct to avoid name collisions between input and internal columns.
    """
    row = col(struct)
    for name, value in added.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
