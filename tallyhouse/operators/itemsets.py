"""Frequent itemset mining. Both operators expect a materialized table of distinct ``(basket, item)`` rows."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import inline_if_small
from tallyhouse.operators.skew import HotKeys, salted_join, with_group_aggregates
from tallyhouse.scratch import materialize

# A basket's self-join is salted into buckets of about this many items, so each can run in a separate task.
_STRIP_ITEMS = 1000


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` sharing at least ``min_baskets`` baskets, with exact counts in ``together``.

    Enumerating all pairs would be quadratic in the largest basket's size. Prefix filtering (Chaudhuri, Ganti
    and Kaushik, 2006) avoids this: each item's ``min_baskets - 1`` largest baskets form its suffix and the rest
    its prefix, and a frequent pair must share a basket in both prefixes. Candidates are generated from prefixes
    only; suffixes are probed to complete the counts. An oversized basket therefore generates no candidates.
    """
    if min_baskets < 2:
        raise ValueError("a pair must be asked to share at least two baskets")
    sized_df = with_group_aggregates(
        basket_items, HotKeys(basket_items, "basket"), size=count("*")
    )
    size_desc_window = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    suffixes = materialize(
        sized_df.withColumn("place", row_number().over(size_desc_window))
        .where(col("place") <= min_baskets)
        .withColumn(
            "aside", when(col("place") < min_baskets, struct("size", "basket", "item"))
        )
        .groupBy("item")
        .agg(
            collect_list("aside.basket").alias("aside"),
            F.min("aside").alias("cutoff"),
            count("*").alias("held"),
        )
        .where(col("held") == min_baskets)
        .select("item", "aside", "cutoff"),
        "largest-baskets",
    )
    prefixes = salted_join(sized_df, suffixes, HotKeys(basket_items, "item"))
    prefixes = prefixes.where(~array_contains("aside", col("basket"))).drop("aside")
    candidates = _count_cooccurrences(materialize(prefixes, "basket-prefixes"))

    # Any shared basket in the suffix of ``high`` is also above the cutoff of ``low``, so one suffix is enough to probe.
    probes = candidates.join(suffixes.select(col("item").alias("low"), "aside"), "low")
    probes = probes.select("low", "high", "met", explode("aside").alias("basket"))
    lookup_df = basket_items.select(
        "basket", col("item").alias("high"), lit(True).alias("found")
    )
    return (
        probes.join(lookup_df, ["basket", "high"], "left")
        .where(col("found") | (col("met") >= min_baskets))
        .groupBy(
            least("low", "high").alias("item_a"),
            greatest("low", "high").alias("item_b"),
        )
        .agg((F.max("met") + count("found")).alias("together"))
        .where(col("together") >= min_baskets)
    )


def _count_cooccurrences(prefixes: DataFrame) -> DataFrame:
    """Count each item pair's co-occurrences as ``met``, where ``low`` is the item with the lower cutoff."""
    num_buckets = ceil(col("size") / _STRIP_ITEMS)
    low_df = prefixes.withColumn("strip", pmod(xxhash64("item"), num_buckets)).alias(
        "low"
    )
    high_df = prefixes.withColumn(
        "strip", explode(sequence(lit(0), num_buckets - 1))
    ).alias("high")
    return (
        low_df.join(high_df, ["basket", "strip"])
        .where(col("low.cutoff") < col("high.cutoff"))
        .groupBy(col("low.item").alias("low"), col("high.item").alias("high"))
        .agg(count("*").alias("met"))
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted sets of two or more ``items`` that occur ``together`` in at least ``min_baskets`` baskets.

    Infrequent items are dropped before aggregating baskets, which bounds basket size by the number of frequent
    items, at most (rows / ``min_baskets``). Parallel FP-growth then mines them without candidate generation.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(col("count") >= min_baskets)
        .select("item")
    )
    baskets = materialize(
        basket_items.join(inline_if_small(frequent_items), "item")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .where(size("items") > 1)
        .select("items"),
        "frequent-baskets",
    )
    basket_count = baskets.count()
    if basket_count < min_baskets:
        return baskets.where(lit(False)).withColumn("together", lit(None).cast("long"))
    # FPGrowth uses ceil(minSupport * count); subtracting 0.5 keeps the threshold exact despite rounding error.
    itemsets = (
        FPGrowth(minSupport=(min_baskets - 0.5) / basket_count)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(size("items") > 1).select(
        sort_array("items").alias("items"), col("freq").alias("together")
    )
