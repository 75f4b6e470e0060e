"""Shared report helpers for joining invoice lines to prices and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.operators.skew import HotKeys, salted_join


def filter_invoiced(df: DataFrame) -> DataFrame:
    """Return the lines or charges with a non-null ``invoice_id``."""
    return df.where(col("invoice_id").isNotNull())


def count_lines_per_invoice(lines: DataFrame) -> DataFrame:
    return (
        filter_invoiced(lines).groupBy("invoice_id").agg(count("*").alias("line_count"))
    )


def select_product_names(products: DataFrame) -> DataFrame:
    return products.select(
        col("id").alias("product_id"), col("name").alias("product_name")
    )


def join_product_names(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Left join ``product_name`` onto prices. It is null when no product matches."""
    return salted_join(
        prices, select_product_names(products), HotKeys(prices, "product_id"), "left"
    )


def join_line_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join invoice lines, identified by ``line_id``, to prices. Price columns are null when no price matches."""
    lines = filter_invoiced(lines).select(
        col("id").alias("line_id"), "invoice_id", "price_id"
    )
    return salted_join(
        lines,
        prices.withColumnRenamed("id", "price_id"),
        HotKeys(lines, "price_id"),
        "left",
    )


def get_invoice_products(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the distinct, non-null product IDs for each invoice."""
    return (
        join_line_prices(lines, prices)
        .select("invoice_id", "product_id")
        .dropna()
        .distinct()
    )
