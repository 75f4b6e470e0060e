"""Product sales reports that join or allocate charges to the products on their invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    struct,
)

from tallyhouse.functions.charges import is_paid, succeeded
from tallyhouse.functions.times import truncate_to_month
from tallyhouse.operators.frames import inline_if_small, union_all
from tallyhouse.operators.skew import (
    HotKeys,
    RunningAggregate,
    salted_join,
    with_running_aggregates,
)
from tallyhouse.reports.lines import (
    get_invoice_products,
    count_lines_per_invoice,
    join_product_names,
    filter_invoiced,
    join_line_prices,
    select_product_names,
)
from tallyhouse.schemas import CHARGES
from tallyhouse.scratch import materialize

# An invoice's charges are allocated as one group per revenue month and currency.
_ALLOCATION_KEYS = ("invoice_id", "revenue_month", "currency")


def join_charges_to_lines(
    charges: DataFrame, lines: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per charge and invoice line, or a single row for a charge with no lines.

    The amount is repeated on each of a charge's rows, so it must not be summed; see :func:`revenue_by_product`.
    """
    charge_hot_keys = HotKeys(charges, "invoice_id")
    line_hot_keys = HotKeys(filter_invoiced(lines), "invoice_id")
    charges_with_line_count = salted_join(
        charges, count_lines_per_invoice(lines), charge_hot_keys, "left"
    )
    enriched_lines = join_line_prices(lines, join_product_names(prices, products))
    with_lines = salted_join(
        charges_with_line_count,
        enriched_lines,
        charge_hot_keys,
        hot_right=line_hot_keys,
    )
    without_lines = charges_with_line_count.where(col("line_count").isNull()).fillna(
        {"line_count": 0}
    )
    return union_all([with_lines, without_lines]).select(
        col("id").alias("charge_id"),
        "line_id",
        *CHARGES.value_columns,
        "line_count",
        "price_id",
        "product_id",
        "product_name",
    )


def revenue_by_product(
    charges: DataFrame, lines: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly revenue per currency and product, reconciling exactly with the paid amounts.

    Lines have no amount, so each charge is split evenly across its invoice's lines and the remainder is
    allocated one unit per line in ID order. Revenue with no matching product is reported under a null product.
    """
    paid_charges = charges.where(is_paid()).withColumn(
        "revenue_month", truncate_to_month("created")
    )
    charges_with_line_count = salted_join(
        paid_charges,
        count_lines_per_invoice(lines),
        HotKeys(paid_charges, "invoice_id"),
        "left",
    )
    amount = col("amount")
    divisor = coalesce("line_count", lit(1))
    floored_share = call_function("div", amount, divisor) - (amount % divisor < 0).cast(
        "long"
    )
    splits = charges_with_line_count.groupBy(
        *_ALLOCATION_KEYS, "line_count", pmod(amount, divisor).alias("left_over")
    ).agg(count("*").alias("charges"), F.sum(floored_share).alias("share"))
    splits = materialize(splits, "charge-splits")

    has_lines = col("line_count").isNotNull()
    line_hot_keys = HotKeys(filter_invoiced(lines), "invoice_id")
    allocations = _allocate_revenue_to_products(
        splits.where(has_lines), join_line_prices(lines, prices), line_hot_keys
    )
    return (
        union_all([allocations, splits.where(~has_lines)])
        .groupBy("revenue_month", "currency", "product_id")
        .agg(F.sum("share").alias("revenue"), F.sum("charges").alias("charge_count"))
        .join(select_product_names(products), "product_id", "left")
        .select(
            "revenue_month",
            "currency",
            "product_id",
            "product_name",
            "revenue",
            "charge_count",
        )
    )


def _allocate_revenue_to_products(
    splits: DataFrame, lines: DataFrame, line_hot_keys: HotKeys
) -> DataFrame:
    """Compute each allocation group's ``share`` per product, avoiding a many-to-many join of charges and lines.

    A charge with remainder k emits a delta of +1 at line 0 and -1 at line k. With the deltas interleaved
    among the lines, their running sum gives the remainder units allocated to each line.
    """
    numbered_lines = with_running_aggregates(
        lines, line_hot_keys, ["line_id"], position=RunningAggregate.count()
    )
    numbered_lines = numbered_lines.select(
        "invoice_id", "product_id", "position", lit(True).alias("is_line")
    )
    group_totals = splits.groupBy(*_ALLOCATION_KEYS).agg(
        F.sum("charges").alias("charges"), F.sum("share").alias("share")
    )

    start_delta = struct(lit(0).alias("position"), col("charges").alias("step"))
    end_delta = struct(
        col("left_over").alias("position"), (-col("charges")).alias("step")
    )
    deltas = splits.where("left_over > 0").select(
        *_ALLOCATION_KEYS,
        inline(array(start_delta, end_delta)),
        lit(False).alias("is_line"),
    )

    lines_and_deltas = union_all(
        [salted_join(numbered_lines, group_totals, line_hot_keys), deltas]
    )
    order_cols = ["revenue_month", "currency", "position", "is_line"]
    return (
        with_running_aggregates(
            lines_and_deltas,
            line_hot_keys,
            order_cols,
            extra=RunningAggregate.sum(col("step")),
        )
        .where("is_line")
        .groupBy(*_ALLOCATION_KEYS, "product_id")
        .agg(
            F.sum(col("share") + col("extra")).alias("share"),
            F.max("charges").alias("charges"),
        )
    )


def rank_top_products(
    charges: DataFrame,
    lines: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each month's top products by paid invoice count, with their overall rank in the previous month.

    An invoice counts in the month of its first successful charge. Ties are broken by ascending product ID.
    """
    paid_invoices = (
        filter_invoiced(charges)
        .where(succeeded() & col("created").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min(truncate_to_month("created")).alias("sales_month"))
    )
    sold_products = salted_join(
        get_invoice_products(lines, prices),
        paid_invoices,
        HotKeys(filter_invoiced(lines), "invoice_id"),
    )
    monthly_sales = materialize(
        sold_products.groupBy("sales_month", "product_id").agg(
            count("*").alias("paid_invoices")
        ),
        "sales",
    )

    # Filtering on the row number lets Spark keep only the top rows per task, avoiding a full sort of each month.
    rank_window = Window.partitionBy("sales_month").orderBy(
        desc("paid_invoices"), "product_id"
    )
    ranked = monthly_sales.withColumn("sales_rank", row_number().over(rank_window))
    top_products = inline_if_small(ranked.where(col("sales_rank") <= top_n))
    product_names = select_product_names(products).join(
        top_products, "product_id", "left_semi"
    )
    return (
        top_products.join(
            _compute_previous_month_ranks(top_products, monthly_sales),
            ["sales_month", "product_id"],
            "left",
        )
        .join(product_names, "product_id", "left")
        .select(
            "sales_month",
            "sales_rank",
            "product_id",
            "product_name",
            "paid_invoices",
            "previous_rank",
        )
    )


def _compute_previous_month_ranks(
    top_products: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Compute each top product's previous-month rank by counting the products that ranked at or above it."""
    sort_key = struct((-col("paid_invoices")).alias("lag"), "product_id")
    previous_sales = monthly_sales.select(
        add_months("sales_month", 1).alias("sales_month"),
        "product_id",
        sort_key.alias("own"),
    )
    top_sort_keys = previous_sales.join(
        top_products, ["sales_month", "product_id"], "left_semi"
    )
    all_sort_keys = previous_sales.select("sales_month", col("own").alias("rival"))
    return (
        all_sort_keys.join(inline_if_small(top_sort_keys), "sales_month")
        .groupBy("sales_month", "product_id")
        .agg(count_if(col("rival") <= col("own")).cast("int").alias("previous_rank"))
    )
