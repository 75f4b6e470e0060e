"""Revenue rollups, daily trends and charge amount quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    quarter,
    struct,
    substring_index,
    try_divide,
    when,
)

from tallyhouse.functions.charges import failed, is_paid, succeeded
from tallyhouse.functions.times import truncate_to_day, month_label, truncate_to_month
from tallyhouse.functions.totals import total
from tallyhouse.operators.series import fill_gaps

# A KLL sketch of this size has a normalized rank error of at most about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_period_rollup(charges: DataFrame) -> DataFrame:
    """Roll up attempts, outcomes, revenue and paid invoices per currency by month, quarter, year and all time.

    Distinct counts are not additive, so each invoice is counted only in its first paid month of each period.
    Every level is then a sum of monthly aggregates, which avoids duplicating the charges per rollup level.
    """
    additive_cols = ("attempts", "succeeded", "failed", "revenue")
    by_invoice = (
        charges.where(col("created").isNotNull())
        .groupBy(
            "currency",
            truncate_to_month("created").alias("month"),
            when(succeeded(), col("invoice_id")).alias("paid"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(succeeded()).alias("succeeded"),
            count_if(failed()).alias("failed"),
            total("amount", where=succeeded()).alias("revenue"),
        )
        .withColumn(
            "paid_before",
            lag("month").over(Window.partitionBy("currency", "paid").orderBy("month")),
        )
    )
    labels = _period_labels("month")
    previous_labels = _period_labels("paid_before")
    first_payment_counts = (
        count_if(
            col("paid").isNotNull() & ~label.eqNullSafe(previous_labels[level])
        ).alias(f"new_in_{level}")
        for level, label in labels.items()
    )
    by_month = by_invoice.groupBy("currency", "month").agg(
        *(total(name).alias(name) for name in additive_cols), *first_payment_counts
    )

    periods = (
        struct(
            lit(level).alias("period_level"),
            label.alias("period_label"),
            col(f"new_in_{level}").alias("new"),
        )
        for level, label in labels.items()
    )
    return (
        by_month.select("currency", *additive_cols, inline(array(*periods)))
        .groupBy("currency", "period_level", "period_label")
        .agg(
            *(total(name).alias(name) for name in additive_cols),
            total("new").alias("paid_invoices"),
        )
        .withColumn(
            "success_rate", try_divide("succeeded", col("succeeded") + col("failed"))
        )
    )


def _period_labels(month_col: str) -> dict[str, Column]:
    year = substring_index(col(month_col).cast("string"), "-", 1)
    return {
        "month": month_label(month_col),
        "quarter": concat(year, lit("-Q"), quarter(month_col).cast("string")),
        "year": year,
        "all": when(col(month_col).isNotNull(), "all"),
    }


def compute_daily_trend(charges: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue and running totals from each currency's first paid charge to its last."""
    daily_revenue = (
        charges.where(is_paid())
        .groupBy("currency", truncate_to_day("created").alias("charge_date"))
        .agg(F.sum("amount").alias("revenue"))
    )
    currency_window = Window.partitionBy("currency").orderBy("charge_date")
    month_window = Window.partitionBy(
        "currency", truncate_to_month("charge_date")
    ).orderBy("charge_date")
    return fill_gaps(daily_revenue, ["currency"], "charge_date").withColumns(
        {
            "revenue_7d": F.sum("revenue").over(currency_window.rowsBetween(-6, 0)),
            "month_to_date": F.sum("revenue").over(month_window),
            "week_change": col("revenue") - lag("revenue", 7).over(currency_window),
        }
    )


def estimate_amount_quantiles(charges: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of paid amounts per month and currency in a single pass.

    ``percentile_approx`` uses floating point and would lose precision on large amounts; the KLL sketch uses integers.
    """
    return (
        charges.where(is_paid())
        .groupBy(truncate_to_month("created").alias("charge_month"), "currency")
        .agg(
            count("*").alias("charge_count"),
            F.min("amount").alias("min_amount"),
            *(
                _approx_quantile("amount", probability).alias(name)
                for name, probability in _QUANTILES.items()
            ),
            F.max("amount").alias("max_amount"),
        )
    )


def _approx_quantile(column: str, probability: float) -> Column:
    return kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE), lit(probability)
    )
