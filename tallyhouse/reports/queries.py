"""Named report queries over a data folder. Customer reports use the latest complete snapshot."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import month_label
from tallyhouse.operators.keys import drop_duplicate_and_invalid_rows
from tallyhouse.reports import (
    baskets,
    cohorts,
    controls,
    customers,
    identity,
    invoices,
    products,
    revenue,
)
from tallyhouse.schemas import (
    CHARGES,
    CUSTOMERS,
    LINE_ITEMS,
    PRICES,
    SYNCED_TABLES,
    TableSpec,
)
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.dataset import DEFAULT_AS_OF, Dataset
from tallyhouse.warehouse.table import overwrite_table


def charge_product_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalize charges with their lines, prices and products, and overwrite the output partitioned by month."""
    report = products.join_charges_to_lines(
        *_read_stored_tables(spark, data_dir, *SYNCED_TABLES)
    )
    report_with_month = report.withColumn("created_month", month_label("created"))
    return overwrite_table(
        report_with_month,
        resolve_output_folder(spark, output, "charge-report"),
        "created_month",
    ).drop("created_month")


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product and currency, allocating each charge across its invoice's lines."""
    return products.revenue_by_product(
        *_read_stored_tables(spark, data_dir, *SYNCED_TABLES)
    )


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products of each month, with their previous-month rank."""
    return products.rank_top_products(
        *_read_stored_tables(spark, data_dir, *SYNCED_TABLES)
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are frequently billed together, with their lift."""
    return baskets.product_pairs(
        *_read_stored_tables(spark, data_dir, LINE_ITEMS, PRICES)
    )


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently billed together."""
    return baskets.find_product_bundles(
        *_read_stored_tables(spark, data_dir, LINE_ITEMS, PRICES)
    )


def revenue_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period-close summary of charges per currency."""
    return revenue.compute_period_rollup(*_read_stored_tables(spark, data_dir, CHARGES))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per currency, with trailing and month-to-date totals."""
    return revenue.compute_daily_trend(*_read_stored_tables(spark, data_dir, CHARGES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of paid charge amounts per month and currency."""
    return revenue.estimate_amount_quantiles(
        *_read_stored_tables(spark, data_dir, CHARGES)
    )


def invoice_payment_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each invoice's payment status and days outstanding."""
    return invoices.classify_payment_status(
        *_read_stored_tables(spark, data_dir, CHARGES, LINE_ITEMS), as_of.date()
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate successful charges for the same invoice, currency and amount."""
    return invoices.double_charges(*_read_stored_tables(spark, data_dir, CHARGES))


def charge_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with unusually high or low charge volume for their weekday."""
    return controls.detect_volume_anomalies(
        *_read_stored_tables(spark, data_dir, CHARGES)
    )


def audit_sample_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of paid charges, stratified by month and currency."""
    return controls.draw_audit_sample(*_read_stored_tables(spark, data_dir, CHARGES))


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers' amounts owed, credit and delinquency by country and currency."""
    return customers.summarize_balances(get_current_customers(Dataset(spark, data_dir)))


def customer_credit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit balances as one typed row per customer and currency."""
    return customers.parse_credit_balances(
        get_current_customers(Dataset(spark, data_dir))
    )


def active_discounts_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily active customer counts per coupon, from the start of the previous year through ``as_of``."""
    start_date = date(as_of.year - 1, 1, 1)
    return customers.count_active_discounts(
        get_current_customers(Dataset(spark, data_dir)), start_date, as_of.date()
    )


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and cumulative revenue by monthly sign-up cohort."""
    dataset = Dataset(spark, data_dir)
    return cohorts.compute_cohort_value(
        get_current_payments(dataset), dataset.newest_batch(CUSTOMERS)
    )


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into new revenue, reactivation, expansion, contraction and churn."""
    return cohorts.compute_revenue_movements(
        get_current_payments(Dataset(spark, data_dir))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records by payer, matching transitively on shared emails and phone numbers."""
    return identity.build_identity_clusters(
        Dataset(spark, data_dir).newest_batch(CUSTOMERS)
    )


def get_current_customers(dataset: Dataset) -> DataFrame:
    """Return deduplicated customers from the latest snapshot, excluding those with conflicting records."""
    return drop_duplicate_and_invalid_rows(dataset.newest_batch(CUSTOMERS), CUSTOMERS)


def get_current_payments(dataset: Dataset) -> DataFrame:
    """Return customer payments from the latest snapshot."""
    return cohorts.get_customer_payments(
        dataset.newest_batch(cohorts.CHARGES_WITH_CUSTOMER)
    )


def _read_stored_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return list(map(Dataset(spark, data_dir).stored, specs))
