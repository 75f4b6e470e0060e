"""Predict customer delinquency risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, signum

from tallyhouse.functions.times import time_literal
from tallyhouse.models.risk import score_risk, train_risk_model

# These columns are used only as not-null indicators; their values never reach the model.
_PRESENCE_FEATURE_COLUMNS = (
    "default_source_id",
    "invoice_settings_default_payment_method_id",
    "email",
    "discount_coupon_id",
)


def predict_delinquency_risk(
    customers: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save a model on customers created before the cutoff, then score those created at or after it."""
    features = _build_features()
    features_df = customers.select(
        "id", "created", "delinquent", *(c.alias(name) for name, c in features.items())
    )
    before_cutoff = col("created") < time_literal(cutoff)
    train_df = features_df.where(before_cutoff & col("delinquent").isNotNull())
    train_risk_model(train_df, list(features), "delinquent", model_path)
    return score_risk(features_df.where(~before_cutoff), model_path, "risk").select(
        "id", "delinquent", "risk"
    )


def _build_features() -> dict[str, Column]:
    return {
        "balance_sign": signum("balance").cast("string"),
        "tax_status": col("tax_exempt"),
        **{f"has_{name}": col(name).isNotNull() for name in _PRESENCE_FEATURE_COLUMNS},
    }
