"""Estimate price amounts from payments, since neither line items nor prices have an amount column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyhouse.functions.charges import succeeded
from tallyhouse.operators.ridge import fit_ridge
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.reports.lines import filter_invoiced
from tallyhouse.scratch import materialize


def estimate_price_amounts(
    charges: DataFrame, lines: DataFrame, currency: str, reg_param: float = 0.1
) -> DataFrame:
    """Estimate each price's amount by ridge regression of invoice payments on line item counts.

    Charges for the same invoice share its line items, so they form one example: their mean amount, weighted by
    their count. This gives the same fit and avoids a many-to-many join between charges and line items.
    """
    invoice_payments = (
        filter_invoiced(charges)
        .where(succeeded() & (col("currency") == currency) & (col("amount") > 0))
        .groupBy("invoice_id")
        .agg(count("*").alias("weight"), avg("amount").alias("target"))
    )
    priced_lines = filter_invoiced(lines).where(col("price_id").isNotNull())
    quantities = priced_lines.groupBy("invoice_id", "price_id").agg(
        count("*").cast("double").alias("value")
    )
    design_df = salted_join(
        quantities, invoice_payments, HotKeys(priced_lines, "invoice_id")
    )
    design_df = materialize(
        design_df.withColumnsRenamed({"invoice_id": "example", "price_id": "feature"}),
        "design",
    )

    counts_df = design_df.groupBy("feature").agg(F.sum("weight"))
    return counts_df.join(fit_ridge(design_df, reg_param), "feature").toDF(
        "price_id", "observations", "implied_amount"
    )
