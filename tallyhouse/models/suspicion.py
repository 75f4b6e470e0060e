"""Rank charges by anomaly score so that the finance team can prioritise its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    lit,
    log,
    lower,
    median,
    percentile,
    pmod,
    sqrt,
    stddev_pop,
    struct,
    trim,
    unix_date,
    when,
)

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.models.risk import signed_log2
from tallyhouse.operators.skew import (
    HotKeys,
    RunningAggregate,
    salted_join,
    with_running_aggregates_by_range,
)
from tallyhouse.reports.lines import join_line_prices
from tallyhouse.scratch import materialize

SCORE_COMPONENTS = ("amount", "timing", "product")


def compute_anomaly_scores(
    charges: DataFrame, lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add per-component anomaly scores, a combined ``score`` and a 1-based ``review_rank`` to each charge.

    amount
        Distance from the currency's median on a logarithmic scale, in interquartile ranges.
    timing
        How low the typical charge volume is for that hour of the week, plus any volume spike in this hour.
    product
        How rarely the products on the invoice are billed.

    Each component score is a z-score over all charges, set to 0 if negative or null.
    The combined score is the Euclidean (L2) norm of the three components.
    """
    keyed_df = charges.withColumns(
        {
            "market": coalesce(lower(trim("currency")), lit("")),
            "hour": unix_date(truncate_to_day("created")).cast("long") * 24
            + hour("created"),
        }
    )
    stats_by_join_key = {
        "market": _compute_amount_stats(keyed_df),
        "hour": _score_timing_anomalies(keyed_df),
        "invoice_id": _score_product_anomalies(lines, prices),
    }
    metrics_df = keyed_df
    for join_key, stats_df in stats_by_join_key.items():
        metrics_df = salted_join(
            metrics_df,
            materialize(stats_df, "norms"),
            HotKeys(keyed_df, join_key),
            "left",
        )
    amount_deviation = F.abs(signed_log2("amount") - col("median")) / col("spread")
    metrics_df = metrics_df.withColumn("amount_oddness", amount_deviation)
    metrics_df = materialize(
        metrics_df.select(
            *charges.columns, *(f"{c}_oddness" for c in SCORE_COMPONENTS)
        ),
        "oddness",
    )

    scored_df = _standardise_scores(metrics_df).withColumn("place", -col("score"))
    ranked_df = with_running_aggregates_by_range(
        scored_df, [], ["place", "id"], odder=RunningAggregate.count()
    )
    return ranked_df.withColumn("review_rank", col("odder") + 1).drop("place", "odder")


def _compute_amount_stats(charges: DataFrame) -> DataFrame:
    quartiles = percentile(F.round(signed_log2("amount"), 2), [0.25, 0.5, 0.75])
    iqr = greatest(quartiles[2] - quartiles[0], lit(0.5))
    return charges.groupBy("market").agg(
        quartiles[1].alias("median"), iqr.alias("spread")
    )


def _score_timing_anomalies(charges: DataFrame) -> DataFrame:
    hourly_counts = (
        charges.where(col("hour").isNotNull())
        .groupBy("hour")
        .agg(count("*").alias("charges"))
    )
    hour_of_week_window = Window.partitionBy(pmod("hour", lit(7 * 24)))
    median_count = median("charges").over(hour_of_week_window)
    off_peak_score = -log(median_count * count("*").over(hour_of_week_window))
    spike_score = log(greatest(col("charges") / median_count, lit(1)))
    return hourly_counts.select(
        "hour", (off_peak_score + spike_score).alias("timing_oddness")
    )


def _score_product_anomalies(lines: DataFrame, prices: DataFrame) -> DataFrame:
    billed_products = (
        join_line_prices(lines, prices)
        .select("line_id", "invoice_id", "product_id")
        .dropna()
    )
    billed_products = materialize(billed_products, "billed-products")
    rarity_df = billed_products.groupBy("product_id").agg(
        (-log(count("*"))).alias("rarity")
    )
    scored_df = salted_join(
        billed_products, rarity_df, HotKeys(billed_products, "product_id")
    )
    return scored_df.groupBy("invoice_id").agg(avg("rarity").alias("product_oddness"))


def _standardise_scores(df: DataFrame) -> DataFrame:
    """Standardise and combine the raw scores, rounding to six decimals so summation order cannot affect ranks."""
    raw_scores = [col(f"{component}_oddness") for component in SCORE_COMPONENTS]
    means, stddevs = df.agg(
        array(*map(avg, raw_scores)), array(*map(stddev_pop, raw_scores))
    ).first()
    scores = {
        component: (
            F.round(greatest((value - mean) / stddev, lit(0.0)), 6)
            if stddev
            else lit(0.0)
        )
        for component, value, mean, stddev in zip(
            SCORE_COMPONENTS, raw_scores, means, stddevs
        )
    }
    top_component = greatest(
        *(struct(s.alias("score"), lit(c).alias("aspect")) for c, s in scores.items())
    )
    return df.withColumns(
        {
            **{f"{component}_score": score for component, score in scores.items()},
            "score": F.round(sqrt(sum(score * score for score in scores.values())), 6),
            "main_reason": when(top_component.score > 0, top_component.aspect),
        }
    ).drop(*raw_scores)
