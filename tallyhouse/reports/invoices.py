"""Invoice payment status and duplicate charge detection. Charges are ordered by creation time, then ID."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from tallyhouse.functions.charges import failed, succeeded
from tallyhouse.functions.times import truncate_to_day, seconds_between
from tallyhouse.operators.skew import HotKeys, RunningAggregate, with_running_aggregates
from tallyhouse.reports.lines import count_lines_per_invoice, filter_invoiced

_ORDER_COLUMNS = ("created", "id")


def classify_payment_status(
    charges: DataFrame, lines: DataFrame, as_of_date: date
) -> DataFrame:
    """Classify each invoice as ``paid``, ``recovered`` (paid after failures), ``failing``, ``open`` or ``uncharged``."""
    attempts = filter_invoiced(charges).where(col("created").isNotNull())
    attempts = with_running_aggregates(
        attempts,
        HotKeys(attempts, "invoice_id"),
        _ORDER_COLUMNS,
        earlier_successes=RunningAggregate.sum(succeeded().cast("int")),
    )
    payment_summary = attempts.groupBy("invoice_id").agg(
        count("*").alias("attempts"),
        count_if(failed() & (col("earlier_successes") == 0)).alias("failures"),
        F.min(when(succeeded(), col("created"))).alias("paid_at"),
        F.min("created").alias("first_attempt"),
        F.max(
            struct(*_ORDER_COLUMNS, failed().alias("failed"), "amount", "currency")
        ).alias("last"),
    )
    invoices = (
        count_lines_per_invoice(lines)
        .join(payment_summary, "invoice_id", "full")
        .fillna(0)
    )

    is_paid = col("paid_at").isNotNull()
    payment_state = (
        when(is_paid, when(col("failures") == 0, "paid").otherwise("recovered"))
        .when(col("attempts") == 0, "uncharged")
        .when(col("last.failed"), "failing")
        .otherwise("open")
    )
    return invoices.select(
        "invoice_id",
        "line_count",
        "attempts",
        "failures",
        "paid_at",
        payment_state.alias("payment_state"),
        datediff(
            coalesce(truncate_to_day("paid_at"), lit(as_of_date)),
            truncate_to_day("first_attempt"),
        ).alias("days_outstanding"),
        when(~is_paid, col("last.amount")).alias("open_amount"),
        when(~is_paid, col("last.currency")).alias("open_currency"),
    )


def double_charges(charges: DataFrame) -> DataFrame:
    """Return refund candidates: successful charges that duplicate an earlier one's invoice, currency and amount."""
    payment_keys = ("invoice_id", "currency", "amount")
    paid_charges = charges.where(succeeded() & (col("amount") > 0)).dropna(
        subset=[*payment_keys, "created"]
    )
    numbered_charges = with_running_aggregates(
        paid_charges.select(*payment_keys, *_ORDER_COLUMNS),
        HotKeys(paid_charges, *payment_keys),
        _ORDER_COLUMNS,
        repeat_no=RunningAggregate.count(),
        original=RunningAggregate.min(struct(*_ORDER_COLUMNS)),
        previous_time=RunningAggregate.max(col("created")),
    )
    return numbered_charges.where("repeat_no > 0").select(
        col("id").alias("charge_id"),
        col("original.id").alias("original_charge_id"),
        *payment_keys,
        col("repeat_no").cast("int"),
        seconds_between(col("previous_time"), col("created")).alias(
            "seconds_since_previous"
        ),
    )
