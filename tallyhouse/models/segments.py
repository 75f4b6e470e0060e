"""Segment paying customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently

RFM_COLUMNS = ("recency_days", "payments", "spend")


def payment_habits(payments: DataFrame, currency: str, as_of: date) -> DataFrame:
    """Compute RFM metrics per customer from payments in the currency made on or before ``as_of``."""
    return (
        payments.where(
            (col("currency") == currency)
            & (col("amount") > 0)
            & (truncate_to_day("created") <= as_of)
        )
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(truncate_to_day("created"))).alias(
                "recency_days"
            ),
            count("*").alias("payments"),
            F.sum("amount").alias("spend"),
        )
    )


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add each customer's ``point`` (log-transformed, standardised RFM metrics) and ``segment``.

    Segments come from the lowest-cost of ``num_runs`` k-means runs and are numbered by ascending spend.
    """
    rfm_df = materialize(rfm_df, "payment-habits")
    log_metrics = [log1p(name) for name in RFM_COLUMNS]
    num_customers, means, stddevs = rfm_df.agg(
        count("*"), array(*map(avg, log_metrics)), array(*map(stddev_pop, log_metrics))
    ).first()
    z_scores = (
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(log_metrics, means, stddevs)
    )
    features_df = rfm_df.withColumn("point", array(*z_scores))
    if num_customers == 0:
        return features_df.withColumn("segment", lit(0))

    train_df = features_df.select(array_to_vector("point").alias("features"))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        rfm_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (c.tolist() for c in best_model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
    return features_df.withColumn("segment", _nearest_centroid(col("point"), centroids))


def segment_centres(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, standardised centroid and mean RFM metrics in their original units."""
    centroid = array(*(avg(col("point")[axis]) for axis in range(len(RFM_COLUMNS))))
    return segmented_df.groupBy("segment").agg(
        count("*").alias("customers"),
        centroid.alias("centre"),
        *(avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS),
    )


def _nearest_centroid(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    distances = (
        sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in centroids
    )
    candidates = (
        struct(d.alias("distance"), lit(index).alias("number"))
        for index, d in enumerate(distances)
    )
    return array_min(array(*candidates)).number
