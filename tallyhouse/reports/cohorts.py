"""Monthly customer revenue reports. These use exported charges because stored charges have no customer ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from tallyhouse.functions.charges import succeeded
from tallyhouse.functions.times import truncate_to_month, calendar_months_between
from tallyhouse.functions.totals import total
from tallyhouse.operators.series import fill_gaps
from tallyhouse.schemas import CHARGES, STRING

CHARGES_WITH_CUSTOMER = CHARGES.extended(customer_id=STRING)


def get_customer_payments(exported_charges: DataFrame) -> DataFrame:
    """Return deduplicated successful charges, dropping rows with a null in any required column."""
    successful_charges = exported_charges.where(succeeded())
    return (
        successful_charges.select("id", "customer_id", "created", "currency", "amount")
        .dropna()
        .distinct()
    )


def compute_cohort_value(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute paying customers and revenue by monthly sign-up cohort, currency and months since sign-up.

    ``value_per_customer`` is cumulative revenue divided by cohort size, including non-paying customers.
    """
    cohorts = (
        customers.dropna(subset=["id", "created"])
        .groupBy(col("id").alias("customer_id"))
        .agg(F.min(truncate_to_month("created")).alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    cumulative_window = Window.partitionBy("cohort_month", "currency").orderBy(
        "months_since"
    )
    return (
        _aggregate_monthly_spend(payments)
        .join(cohorts, "customer_id")
        .where("revenue_month >= cohort_month")
        .groupBy(
            "cohort_month",
            "currency",
            calendar_months_between("cohort_month", "revenue_month").alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("paying_customers"), F.sum("spend").alias("revenue"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "currency",
            "months_since",
            "cohort_size",
            "paying_customers",
            "revenue",
        )
        .withColumn(
            "value_per_customer",
            F.sum("revenue").over(cumulative_window) / col("cohort_size"),
        )
    )


def compute_revenue_movements(payments: DataFrame) -> DataFrame:
    """Compute the monthly revenue bridge from opening to closing revenue, per currency.

    closing = opening + new_revenue + returned_revenue + expansion - contraction - churned
    """
    customer_window = Window.partitionBy("customer_id", "currency").orderBy(
        "revenue_month"
    )
    lagged_spend = _aggregate_monthly_spend(payments.where("amount > 0")).withColumns(
        {
            "last_month": lag("revenue_month").over(customer_window),
            "last_spend": lag("spend").over(customer_window),
        }
    )
    month_gap = calendar_months_between("last_month", "revenue_month")
    spend_delta = col("spend") - col("last_spend")
    by_month = lagged_spend.groupBy("currency", "revenue_month").agg(
        total("spend", where=month_gap.isNull()).alias("new_revenue"),
        total("spend", where=month_gap > 1).alias("returned_revenue"),
        total(spend_delta, where=(month_gap == 1) & (spend_delta > 0)).alias(
            "expansion"
        ),
        total(-spend_delta, where=(month_gap == 1) & (spend_delta < 0)).alias(
            "contraction"
        ),
        total("last_spend", where=month_gap == 1).alias("carried_over"),
        total("spend").alias("closing"),
    )
    opening = lag("closing", default=0).over(
        Window.partitionBy("currency").orderBy("revenue_month")
    )
    return fill_gaps(by_month, ["currency"], "revenue_month", "month").select(
        "currency",
        "revenue_month",
        opening.alias("opening"),
        "new_revenue",
        "returned_revenue",
        "expansion",
        "contraction",
        (opening - col("carried_over")).alias("churned"),
        "closing",
    )


def _aggregate_monthly_spend(payments: DataFrame) -> DataFrame:
    """Sum spend by customer, currency and month, which removes skew from high-volume customers."""
    return payments.groupBy(
        "customer_id", "currency", truncate_to_month("created").alias("revenue_month")
    ).agg(F.sum("amount").alias("spend"))
