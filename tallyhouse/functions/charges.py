"""Shared predicates for successful, failed and paid charges. Statuses must match exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def succeeded() -> Column:
    return col("status") == "succeeded"


def failed() -> Column:
    return col("status") == "failed"


def is_paid() -> Column:
    """Check whether a charge counts as revenue: it succeeded and has a non-null amount and creation time."""
    return succeeded() & col("amount").isNotNull() & col("created").isNotNull()


def is_decided() -> Column:
    """Check whether a charge either succeeded or failed and has a non-null creation time."""
    return (succeeded() | failed()) & col("created").isNotNull()
