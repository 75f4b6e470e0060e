"""Short-term daily revenue forecasting.

Low-volume currencies have too few charges to estimate their own trend or weekly seasonality. Both are
therefore fitted on paid charge counts pooled across currencies, then scaled by each currency's revenue
per pooled charge. The full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    sequence,
    try_divide,
)

from tallyhouse.functions.charges import is_paid
from tallyhouse.functions.times import truncate_to_day
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import inline_if_small
from tallyhouse.operators.series import fill_gaps

_BASELINE_DAYS = 28


def forecast_revenue(
    charges: DataFrame,
    start: date,
    horizon_days: int = 28,
    *,
    trend_half_life: float = 180,
    revenue_half_life: float = 90,
    slope_shrinkage_days: float = 28,
) -> DataFrame:
    """Return the forecast, a flat baseline and the ``actual`` revenue per currency and day from ``start``.

    The forecast and baseline use only charges before ``start``. The baseline is the daily mean of the preceding
    four weeks. Half-lives are in days. Shorter histories shrink the trend slope further towards 0; it is halved
    for a history of ``slope_shrinkage_days``.
    """
    daily_df = inline_if_small(
        charges.where(is_paid() & col("currency").isNotNull())
        .groupBy("currency", truncate_to_day("created").alias("date"))
        .agg(count("*").alias("charges"), F.sum("amount").alias("revenue"))
    )
    day_offset = datediff("date", lit(start))
    history_df = daily_df.where(day_offset < 0)
    expected_charges = _forecast_charge_count(
        history_df, day_offset, trend_half_life, slope_shrinkage_days
    )
    forecast_date = date_add(lit(start), col("ahead")).alias("date")
    return (
        _estimate_currency_levels(history_df, day_offset, revenue_half_life)
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select("*", forecast_date)
        .join(daily_df, ["currency", "date"], "left")
        .select(
            "currency",
            col("date").alias("forecast_date"),
            coalesce("revenue", lit(0)).alias("actual"),
            "baseline",
            (expected_charges * col("revenue_per_charge")).alias("forecast"),
        )
    )


def _forecast_charge_count(
    history_df: DataFrame, day: Column, half_life: float, slope_shrinkage_days: float
) -> Column:
    """Forecast daily charge counts as a linear trend times each weekday's median actual-to-trend ratio."""
    counts_df = fill_gaps(
        history_df.groupBy("date").agg(F.sum("charges").alias("charges")), [], "date"
    )
    counts_df = inline_if_small(counts_df)
    weight = _recency_weight(day, half_life)
    charge_count = col("charges")
    terms = (
        weight,
        weight * day,
        weight * charge_count,
        weight * day * day,
        weight * day * charge_count,
    )
    total_weight, *weighted_sums = counts_df.agg(*map(total, terms)).first()
    mean_x, mean_y, mean_xx, mean_xy = (
        value / (total_weight or 1) for value in weighted_sums
    )
    # The sum of squared deviations from the mean for n consecutive days is approximately n^3 / 12.
    denominator = total_weight * (mean_xx - mean_x**2) + slope_shrinkage_days**3 / 12
    slope = total_weight * (mean_xy - mean_x * mean_y) / denominator
    trend = greatest(mean_y + slope * (day - mean_x), lit(0.0))

    ratios = dict(
        counts_df.groupBy(F.weekday("date"))
        .agg(median(try_divide("charges", trend)))
        .collect()
    )
    seasonal_factors = [
        1.0 if ratios.get(weekday) is None else ratios[weekday] for weekday in range(7)
    ]
    return trend * lit(seasonal_factors)[F.weekday("date")]


def _estimate_currency_levels(
    history_df: DataFrame, day: Column, half_life: float
) -> DataFrame:
    """Compute each currency's baseline and its recency-weighted revenue per paid charge in any currency.

    Daily revenue is clipped so that a single outlier cannot dominate the forecast.
    """
    revenue = col("revenue")
    weight = _recency_weight(day, half_life)
    clip_limit = 3 * percentile(F.abs(revenue), 0.75).over(
        Window.partitionBy("currency")
    )
    weighted_charge_count = history_df.agg(total(weight * col("charges"))).first()[0]
    weighted_revenue = greatest(total(weight * col("clipped")), lit(0))
    return (
        history_df.withColumn(
            "clipped", greatest(least(revenue, clip_limit), -clip_limit)
        )
        .groupBy("currency")
        .agg(
            (total(revenue, where=day >= -_BASELINE_DAYS) / _BASELINE_DAYS).alias(
                "baseline"
            ),
            (weighted_revenue / (weighted_charge_count or 1)).alias(
                "revenue_per_charge"
            ),
        )
    )


def _recency_weight(day: Column, half_life: float) -> Column:
    return F.pow(2.0, day / half_life)
