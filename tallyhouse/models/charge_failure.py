"""Predict the failure probability of a payment attempt from point-in-time features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    lower,
    struct,
    trim,
    weekday,
    when,
)

from tallyhouse.functions.charges import failed, is_decided
from tallyhouse.functions.times import truncate_to_day, time_literal
from tallyhouse.models.risk import signed_log2, score_risk, train_risk_model
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import HotKeys, RunningAggregate, with_running_aggregates
from tallyhouse.reports.lines import filter_invoiced


def predict_charge_failures(
    charges: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save a model on decided charges before the cutoff, then score those at or after it."""
    features = _build_features()
    attempts = with_invoice_history(charges).withColumns(
        {"failed": failed(), **features}
    )
    before_cutoff = col("created") < time_literal(cutoff)
    train_risk_model(
        attempts.where(before_cutoff), list(features), "failed", model_path
    )
    scored_df = score_risk(
        attempts.where(~before_cutoff), model_path, "failure_probability"
    )
    return scored_df.select("id", "failed", "failure_probability")


def with_invoice_history(charges: DataFrame) -> DataFrame:
    """Return decided charges with their invoice's ``earlier_failures`` count and ``latest`` prior outcome.

    Each invoiced charge is scanned twice: as a lookup row, and as an outcome row sorted after all lookup rows
    with the same timestamp. This prevents label leakage from the charge itself or from simultaneous charges.
    """
    decided_df = charges.where(is_decided())
    invoiced_df = filter_invoiced(decided_df)
    outcomes = invoiced_df.select("invoice_id", "created", failed().alias("outcome"))
    outcome = col("outcome")
    history_df = with_running_aggregates(
        union_all([invoiced_df, outcomes]),
        HotKeys(invoiced_df, "invoice_id"),
        ["created", "outcome", "id"],
        earlier_failures=RunningAggregate.sum(outcome.cast("int")),
        latest=RunningAggregate.max(
            when(outcome.isNotNull(), struct("created", outcome.alias("failed")))
        ),
    )
    uninvoiced_df = decided_df.where(col("invoice_id").isNull())
    return union_all(
        [history_df.where(outcome.isNull()).drop("outcome"), uninvoiced_df]
    )


def _build_features() -> dict[str, Column]:
    """Build low-cardinality features so that training examples aggregate into a limited number of groups."""
    amount_bucket = floor(signed_log2("amount"))
    return {
        "in_currency": lower(trim("currency")),
        "hour": hour("created").cast("string"),
        "on_weekend": weekday(truncate_to_day("created")) >= 5,
        "amount_band": amount_bucket.cast("string"),
        "amount_size": least(greatest(amount_bucket, lit(8)), lit(20)),
        "has_invoice": col("invoice_id").isNotNull(),
        "follows_failure": col("latest.failed"),
        "failures_so_far": floor(signed_log2("earlier_failures")),
    }
