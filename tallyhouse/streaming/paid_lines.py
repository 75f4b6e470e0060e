"""Join a stream of charges to a stream of line items to identify which products have been paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from tallyhouse.functions.charges import succeeded
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.reports.lines import join_product_names, filter_invoiced
from tallyhouse.schemas import STRING, TIMESTAMP_NTZ, build_schema
from tallyhouse.scratch import materialize
from tallyhouse.streaming.job import StreamJob, skip_if_applied
from tallyhouse.warehouse.table import ParquetTable

_OUTPUT_FIELDS = dict(
    charge_id=STRING,
    line_id=STRING,
    invoice_id=STRING,
    paid_at=TIMESTAMP_NTZ,
    product_id=STRING,
    product_name=STRING,
)


class PaidLines(StreamJob):
    """Joins successful charges to their invoice's line items, appending each match once regardless of arrival order.

    This is a stream-stream join with no watermark, because either side may be arbitrarily late. A micro-batch
    looks up only its own invoices in the state store. To reduce skew from very large invoices, the join key is
    salted: line items are distributed over ``num_salts`` values and charges are replicated to each. The salt
    count must not change for a given location. Each charge and line item must arrive only once, as in a keyed
    table; raw snapshots repeat rows and are not valid input.
    """

    def __init__(
        self, prices: DataFrame, products: DataFrame, location: str, num_salts: int = 4
    ) -> None:
        super().__init__(prices.sparkSession, location)
        self.prices = join_product_names(prices, products).withColumnRenamed(
            "id", "price_id"
        )
        self.salts = num_salts
        self.matches = ParquetTable(
            self.spark, self.path("paid_lines"), build_schema(**_OUTPUT_FIELDS)
        )

    def prepare(self, charges_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        exploded_salt = explode(lit([*range(self.salts)])).alias("salt")
        line_salt = pmod(F.hash("id"), lit(self.salts)).alias("salt")
        paid_df = filter_invoiced(charges_df.where(succeeded())).withColumnsRenamed(
            {"id": "charge_id", "created": "paid_at"}
        )
        salted_lines_df = filter_invoiced(lines_df).select(
            "invoice_id", line_salt, col("id").alias("line_id"), "price_id"
        )
        return paid_df.select("invoice_id", exploded_salt, "charge_id", "paid_at").join(
            salted_lines_df, ["invoice_id", "salt"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not skip_if_applied(self.matches, batch_df, batch_id):
            matched_df = materialize(batch_df, "pairs")
            enriched_df = salted_join(
                matched_df, self.prices, HotKeys(matched_df, "price_id"), "left"
            )
            self.matches.append(
                self.matches.write_folders(enriched_df), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.matches.read()

    def compact(self) -> None:
        """Compact the small files written by micro-batches. Call only while the job is stopped."""
        self.matches.compact()
