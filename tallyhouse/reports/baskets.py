"""Market basket analysis. A basket is the set of products on an invoice, whether paid or unpaid."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tallyhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.reports.lines import get_invoice_products
from tallyhouse.scratch import materialize


def product_pairs(
    lines: DataFrame, prices: DataFrame, min_invoices: int = 3
) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_invoices`` invoices, with their lift."""
    basket_items, basket_count = _build_baskets(lines, prices)
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_invoices).toDF(
        "product_a", "product_b", "invoices_both"
    )
    for product_col, count_col in (
        ("product_a", "invoices_a"),
        ("product_b", "invoices_b"),
    ):
        pairs = salted_join(
            pairs,
            item_counts.toDF(product_col, count_col),
            HotKeys(basket_items.toDF("basket", product_col), product_col),
        )
    lift = (
        col("invoices_both")
        * float(basket_count)
        / (col("invoices_a").cast("double") * col("invoices_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "invoices_both",
        "invoices_a",
        "invoices_b",
        lift.alias("lift"),
    )


def find_product_bundles(
    lines: DataFrame,
    prices: DataFrame,
    min_invoices: int = 10,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Return frequent product itemsets of any size that meet both ``min_invoices`` and ``min_support``."""
    basket_items, basket_count = _build_baskets(lines, prices)
    return find_frequent_itemsets(
        basket_items, max(min_invoices, math.ceil(min_support * basket_count))
    ).select(
        array_join("items", ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("together").alias("invoice_count"),
        (col("together") / basket_count).alias("support"),
    )


def _build_baskets(lines: DataFrame, prices: DataFrame) -> tuple[DataFrame, int]:
    basket_items = materialize(
        get_invoice_products(lines, prices).toDF("basket", "item"), "baskets"
    )
    return basket_items, basket_items.select("basket").distinct().count()
