"""Financial controls for charges: volume anomaly detection and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    sha2,
    sort_array,
    transform,
    weekday,
    when,
)

from tallyhouse.functions.charges import is_paid
from tallyhouse.functions.times import truncate_to_day, truncate_to_month
from tallyhouse.operators.series import fill_gaps


def detect_volume_anomalies(
    charges: DataFrame, lookback_weeks: int = 8, mad_threshold: float = 5
) -> DataFrame:
    """Return days whose charge count is an outlier against the trailing median for the same weekday.

    Distance is measured in median absolute deviations (MAD), so earlier outliers do not mask an anomaly.
    The MAD has a lower bound of 1.
    """
    daily_counts = (
        charges.dropna(subset=["created", "currency"])
        .groupBy("currency", truncate_to_day("created").alias("charge_date"))
        .agg(F.count("*").alias("charge_count"))
    )
    weekday_window = Window.partitionBy("currency", weekday("charge_date")).orderBy(
        "charge_date"
    )
    count = col("charge_count")
    median_count = col("usual_count")
    prior_counts = col("earlier")
    return (
        fill_gaps(daily_counts, ["currency"], "charge_date")
        .withColumn(
            "earlier",
            collect_list(count).over(weekday_window.rowsBetween(-lookback_weeks, -1)),
        )
        .where(F.size(prior_counts) == lookback_weeks)
        .withColumn("usual_count", _median(prior_counts, lookback_weeks))
        .withColumn(
            "spread",
            _median(
                transform(prior_counts, lambda x: F.abs(x - median_count)),
                lookback_weeks,
            ),
        )
        .where(F.abs(count - median_count) > mad_threshold * greatest("spread", lit(1)))
        .withColumn("direction", when(count > median_count, "spike").otherwise("drop"))
        .drop("earlier")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2


def draw_audit_sample(
    charges: DataFrame, per_stratum: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Sample paid charges, stratified by month and currency, taking the lowest SHA-256 hashes of the salted ID.

    The sample is reproducible with any tool, and each stratum's weights sum to its size. Filtering on the row
    number lets Spark keep only the top rows per task, so a large stratum is never fully shuffled to one partition.
    """
    paid_charges = charges.where(is_paid()).select(
        "id", "amount", truncate_to_month("created").alias("charge_month"), "currency"
    )
    stratum_window = Window.partitionBy("charge_month", "currency").orderBy(
        sha2(concat(lit(salt), "id"), 256)
    )
    sample = paid_charges.withColumn(
        "draw_no", row_number().over(stratum_window)
    ).where(col("draw_no") <= per_stratum)
    stratum_sizes = (
        paid_charges.groupBy("charge_month", "currency")
        .count()
        .toDF("of_month", "of_currency", "stratum_rows")
    )

    join_condition = expr("charge_month = of_month AND currency <=> of_currency")
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return sample.join(stratum_sizes, join_condition).select(
        "id",
        "charge_month",
        "currency",
        "amount",
        "draw_no",
        "stratum_rows",
        weight.alias("weight"),
    )
