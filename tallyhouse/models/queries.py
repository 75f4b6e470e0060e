"""Named model queries over a data directory. Fitted results are saved to ``output``, replacing any previous fit."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import segments
from tallyhouse.models.charge_failure import predict_charge_failures
from tallyhouse.models.delinquency import predict_delinquency_risk
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.models.price_amounts import estimate_price_amounts
from tallyhouse.models.suspicion import compute_anomaly_scores
from tallyhouse.reports.queries import get_current_customers, get_current_payments
from tallyhouse.schemas import CHARGES, LINE_ITEMS, PRICES
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.dataset import DEFAULT_AS_OF, Dataset
from tallyhouse.warehouse.table import overwrite_table


def implied_price_amounts(
    spark: SparkSession, data_dir: str, currency: str = "usd", output: str | None = None
) -> DataFrame:
    """Estimate price amounts from invoice payments in one currency and write them to a table."""
    dataset = Dataset(spark, data_dir)
    amounts = estimate_price_amounts(
        dataset.stored(CHARGES), dataset.stored(LINE_ITEMS), currency
    )
    return overwrite_table(
        amounts, resolve_output_folder(spark, output, "price-amounts")
    )


def charge_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 11, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the failure probability of charges created at or after the cutoff, training on earlier ones."""
    charges = Dataset(spark, data_dir).stored(CHARGES)
    return predict_charge_failures(
        charges, cutoff, resolve_output_folder(spark, output, "failure-model")
    )


def customer_delinquency_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 9, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the delinquency risk of customers created at or after the cutoff, training on earlier ones."""
    customers = get_current_customers(Dataset(spark, data_dir))
    return predict_delinquency_risk(
        customers, cutoff, resolve_output_folder(spark, output, "delinquency-model")
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 1)
) -> DataFrame:
    """Return a four-week daily revenue forecast per currency, alongside actual revenue."""
    return forecast_revenue(Dataset(spark, data_dir).stored(CHARGES), start)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    currency: str = "cad",
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Cluster customers paying in one currency into five segments and write the segment centroids and sizes."""
    rfm_df = segments.payment_habits(
        get_current_payments(Dataset(spark, data_dir)), currency, as_of.date()
    )
    segmented_df = segments.segment_customers(rfm_df)
    overwrite_table(
        segments.segment_centres(segmented_df),
        resolve_output_folder(spark, output, "segment-centres"),
    )
    return segmented_df.drop("point")


def suspicious_charge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all charges by their combined amount, timing and product anomaly score."""
    return compute_anomaly_scores(
        *map(Dataset(spark, data_dir).stored, (CHARGES, LINE_ITEMS, PRICES))
    )
