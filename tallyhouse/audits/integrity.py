"""Referential integrity checks from charges to products. Skipped tables and mixed snapshots can leave orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import anti_join_on_key


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key missing from the parent, with its row count and smallest child id.

    Both sides are deduplicated on the join key first, so frequent keys cannot skew the join.
    """
    referenced_keys = (
        child_df.where(col(foreign_key).isNotNull())
        .groupBy(col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("orphan_rows"), F.min("id").alias("first_orphan_id"))
    )
    return anti_join_on_key(
        referenced_keys,
        parent_df.select(col(parent_key).alias("missing_id")).distinct(),
        "missing_id",
    )


def check_referential_integrity(
    charges: DataFrame, line_items: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the orphan keys in the charge-to-invoice, line-to-price and price-to-product relationships."""
    orphans_by_relationship = {
        "charge_invoice": find_orphan_keys(
            charges, "invoice_id", line_items, "invoice_id"
        ),
        "line_price": find_orphan_keys(line_items, "price_id", prices, "id"),
        "price_product": find_orphan_keys(prices, "product_id", products, "id"),
    }
    return union_all(
        orphans.select(lit(name).alias("link"), "*")
        for name, orphans in orphans_by_relationship.items()
    )
