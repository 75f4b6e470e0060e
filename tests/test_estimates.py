"""Tests for queries without reference SQL: sketches vs. exact results, and JSON parsing vs. Python's json module."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.audits import queries as audits
from tallyhouse.audits.sketches import IdSketchStore, find_frequent_prices
from tallyhouse.reports import queries as reports
from tallyhouse.reports.customers import parse_credit_balances
from tallyhouse.reports.revenue import estimate_amount_quantiles
from tallyhouse.schemas import CHARGES, ENTITY_TABLES, LINE_ITEMS
from tallyhouse.sources.dataset import Dataset
from tests.compare import assert_rows_equal
from tests.made_up import CREDIT_JSON_SAMPLES

parametrize_datasets = pytest.mark.parametrize("data", ["large_data", "hostile_data"])


@parametrize_datasets
def test_approx_id_counts_are_within_three_percent(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    estimates = {
        row[:2]: row[2:]
        for row in audits.approx_snapshot_id_counts(spark, dataset.folder).collect()
    }
    for spec in ENTITY_TABLES:
        seen_ids = set()
        for folder, batch in (
            dataset.complete_rows(spec)
            .select("folder_name", "id")
            .toPandas()
            .groupby("folder_name")
        ):
            ids = set(batch["id"].dropna())
            seen_ids |= ids
            row_count, distinct_count, cumulative_count = estimates.pop(
                (spec.name, folder)
            )
            assert row_count == len(batch)
            assert (distinct_count, cumulative_count) == pytest.approx(
                (len(ids), len(seen_ids)), rel=0.03, abs=2
            )
    assert not estimates


def test_id_sketches_persist_across_snapshots(spark, frame, tmp_path):
    for folder, ids in (
        ("2024010100", [None]),
        ("2024010106", ["", "a", "a"]),
        ("2024010112", ["a", "A"]),
    ):
        snapshot_df = frame(
            [(folder, key) for key in ids], "folder_name string, id string"
        )
        IdSketchStore(spark, str(tmp_path)).add({"t": snapshot_df})
    assert_rows_equal(
        IdSketchStore(spark, str(tmp_path)).id_counts().drop("table_name"),
        [("2024010100", 1, 0, 0), ("2024010106", 3, 2, 2), ("2024010112", 2, 2, 3)],
    )


def assert_dominant_prices(actual_df, line_items_df) -> None:
    exact = (
        line_items_df.where("price_id IS NOT NULL")
        .groupBy("folder_name", "price_id")
        .count()
        .toPandas()
    )
    exact["size"] = exact.groupby("folder_name")["count"].transform("sum")
    estimates = {row[:2]: row[2:] for row in actual_df.collect()}
    assert estimates
    for folder, price, count, size in exact[
        exact["count"] >= 0.008 * exact["size"]
    ].itertuples(index=False):
        if count * 100 >= size or (folder, price) in estimates:
            assert estimates.pop((folder, price)) == (
                pytest.approx(count, abs=0.002 * size),
                size,
            )
    assert not estimates


@parametrize_datasets
def test_heavy_hitter_prices_per_snapshot(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    assert_dominant_prices(
        audits.heavy_hitter_prices(spark, dataset.folder),
        dataset.complete_rows(LINE_ITEMS),
    )


def test_heavy_hitter_prices_when_cardinality_exceeds_sketch_capacity(spark):
    price_expr = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 130 = 1 THEN 'too few' ELSE string(id) END"
    line_items_df = spark.range(300_000).selectExpr(
        "'f' AS folder_name", f"{price_expr} AS price_id"
    )
    assert_dominant_prices(find_frequent_prices(line_items_df), line_items_df)


def assert_quantiles(actual_df, charges_df) -> None:
    amounts_by_group = defaultdict(list)
    succeeded_df = charges_df.where("status = 'succeeded'").select(
        "created", "currency", "amount"
    )
    for row in succeeded_df.dropna(subset=["created", "amount"]).toArrow().to_pylist():
        amounts_by_group[row["created"].date().replace(day=1), row["currency"]].append(
            row["amount"]
        )
    for (
        month,
        currency,
        count,
        min_amount,
        *quantiles,
        max_amount,
    ) in actual_df.collect():
        amounts = sorted(amounts_by_group.pop((month, currency)))
        assert (count, min_amount, max_amount, quantiles) == (
            len(amounts),
            amounts[0],
            amounts[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in amounts[max(min_rank - 1, 0) : max_rank]
    assert not amounts_by_group


@parametrize_datasets
def test_approx_quantiles_of_stored_charges(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    assert_quantiles(
        reports.approx_amount_quantiles(spark, dataset.folder), dataset.stored(CHARGES)
    )


def test_approx_quantiles_of_large_group_with_amounts_exceeding_double_precision(spark):
    charges_df = spark.range(200_000).select(
        lit("succeeded").alias("status"),
        lit("2023-05-05").cast("timestamp_ntz").alias("created"),
        lit("usd").alias("currency"),
        (F.hash("id").cast("long") * 2 + 2**60 + 1).alias("amount"),
    )
    assert_quantiles(estimate_amount_quantiles(charges_df), charges_df)


def parse_expected_credits(customer_id: str, raw_json: str | None) -> list[tuple]:
    if raw_json is None:
        return []
    try:
        parsed = json.loads(raw_json, parse_constant=int)
    except ValueError:
        parsed = None
    if isinstance(parsed, dict) and all(
        type(v) is int and -(2**63) <= v < 2**63 for v in parsed.values()
    ):
        return [
            (customer_id, currency, amount, True) for currency, amount in parsed.items()
        ]
    return [(customer_id, None, None, False)]


def test_credit_balance_parsing_matches_python_json_strictness(frame):
    large_json = json.dumps(
        {f"c{i}": i for i in range(3000)} | {"k" * 100_000 + "\n" * 5000: 1}
    )
    customers = [
        (str(i), raw_json)
        for i, raw_json in enumerate([*CREDIT_JSON_SAMPLES, large_json])
    ]
    actual_df = parse_credit_balances(
        frame(customers, "id string, invoice_credit_balance string")
    )
    assert_rows_equal(
        actual_df,
        [
            entry
            for customer in customers
            for entry in parse_expected_credits(*customer)
        ],
    )


def test_credit_entries_match_latest_snapshot(spark, small_data):
    customers_df = reports.get_current_customers(Dataset(spark, small_data)).select(
        "id", "invoice_credit_balance"
    )
    expected = [
        entry
        for customer in customers_df.collect()
        for entry in parse_expected_credits(*customer)
    ]
    assert_rows_equal(reports.customer_credit_entries(spark, small_data), expected)
