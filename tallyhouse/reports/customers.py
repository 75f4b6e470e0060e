"""Reports on the customers table: balances, credit and discounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    forall,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.functions.json_text import (
    nullify_nested_json,
    parse_integer_entries,
    keep_last_per_key,
)
from tallyhouse.functions.times import truncate_to_day
from tallyhouse.functions.totals import total
from tallyhouse.operators.series import fill_gaps


def summarize_balances(customers: DataFrame) -> DataFrame:
    """Summarize amounts owed, credit and delinquency by country and currency, excluding deleted customers."""
    balance = col("balance")
    delinquent = col("delinquent")
    return (
        customers.where(~col("deleted").eqNullSafe(True))
        .groupBy(
            coalesce("address_country", "shipping_address_country").alias("country"),
            "currency",
        )
        .agg(
            count("*").alias("customers"),
            count_if(delinquent).alias("delinquent_customers"),
            total(balance, where=balance > 0).alias("owed"),
            total(-balance, where=balance < 0).alias("credit"),
            total(balance, where=delinquent & (balance > 0)).alias("delinquent_owed"),
        )
    )


def parse_credit_balances(customers: DataFrame) -> DataFrame:
    """Parse JSON credit balances (currency to amount) into one typed row per customer and currency.

    A malformed value produces a single row flagged as invalid rather than a partial balance.
    """
    balance_json = col("invoice_credit_balance")
    entries = col("entries")
    is_valid = entries.isNotNull() & forall(
        entries, lambda entry: entry.value.isNotNull()
    )
    return (
        customers.where(balance_json.isNotNull())
        .withColumn("invoice_credit_balance", nullify_nested_json(balance_json))
        .select(
            col("id").alias("customer_id"),
            parse_integer_entries(balance_json).alias("entries"),
        )
        .withColumn("entries", keep_last_per_key(entries))
        .withColumn(
            "entry", explode(when(is_valid, entries).otherwise(array(lit(None))))
        )
        .select(
            "customer_id",
            col("entry.key").alias("currency"),
            col("entry.value").alias("amount"),
            col("entry").isNotNull().alias("is_valid"),
        )
    )


def count_active_discounts(
    customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers with an active discount per coupon at the start of each day, and how many are open-ended.

    Each discount emits a delta of +1 on its first day and -1 the day after its last. Deltas are aggregated
    per coupon before gap filling and the cumulative sum, which avoids a row per customer and day.
    """
    exclusive_end = lit(end_date + timedelta(days=1))
    intervals = (
        customers.dropna(subset=["discount_coupon_id", "discount_start"])
        .select(
            col("discount_coupon_id").alias("coupon_id"),
            greatest(_ceil_to_day("discount_start"), lit(start_date)).alias("opens"),
            least(_ceil_to_day("discount_end"), exclusive_end).alias("closes"),
            col("discount_end").isNull().alias("endless"),
        )
        .where("opens < closes")
    )
    daily_deltas = (
        intervals.selectExpr(
            "coupon_id",
            "endless",
            "stack(2, opens, 1, closes, -1) AS (active_date, step)",
        )
        .groupBy("coupon_id", "active_date")
        .agg(
            total("step").alias("active_customers"),
            total("step", where=col("endless")).alias("open_ended"),
        )
    )
    cumulative_window = Window.partitionBy("coupon_id").orderBy("active_date")
    return (
        fill_gaps(daily_deltas, ["coupon_id"], "active_date")
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("active_customers", "open_ended")
            }
        )
        .where("active_customers > 0")
    )


def _ceil_to_day(timestamp_col: str) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    day = truncate_to_day(timestamp_col)
    return when(
        day.cast("timestamp_ntz") < col(timestamp_col), date_add(day, 1)
    ).otherwise(day)
