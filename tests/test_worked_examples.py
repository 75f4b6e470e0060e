"""Test registered queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from tallyhouse.registry import discover_queries
from tests.compare import assert_rows_equal
from tests.made_up import write_data_folder

FIRST, SECOND, THIRD, FOURTH = COMPLETE = (
    "2024012600",
    "2024012700",
    "2024012800",
    "2024012900",
)
INCOMPLETE_SNAPSHOT = "2024013000"


def january_timestamp(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


def make_export_row(folder: str, key: str | None, **column_values) -> dict:
    return {
        "folder_name": folder,
        "mode_name": "livemode",
        "file_name": "a.parquet",
        "id": key,
        **column_values,
    }


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name: str, **tables):
        success_markers = [
            (f"{folder}/livemode/coreapi_SUCCESS", 0, january_timestamp(29))
            for folder in COMPLETE
        ]
        return discover_queries()[query_name](
            spark, write_data_folder(tmp_path, bucket_objects=success_markers, **tables)
        )

    return run_query


def test_key_violations(result):
    products = [
        make_export_row(FIRST, "copied", name="x"),
        make_export_row(FIRST, "copied", name="x", file_name="again.parquet"),
        *(
            make_export_row(INCOMPLETE_SNAPSHOT, "", name=name)
            for name in ("x", None, None)
        ),
        make_export_row(FIRST, None),
        *(
            make_export_row(folder, key)
            for folder, key in ((FIRST, "b"), (FIRST, "B"), (SECOND, "b"))
        ),
        make_export_row(FIRST, "b", mode_name="testmode"),
    ]
    expected = [
        (FIRST, "copied", 2, 2, 1),
        (INCOMPLETE_SNAPSHOT, "", 3, 1, 2),
        (FIRST, None, 1, 1, 1),
    ]
    assert_rows_equal(
        result("key_violations", export_products=products),
        [("products", *row) for row in expected],
    )


def test_revenue_by_product(result):
    revenue_df = result(
        "revenue_by_product",
        charges=[
            ("splits 34, 33, 33", "succeeded", "i", january_timestamp(1), "usd", 100),
            ("splits -1, -1, -2", "succeeded", "i", january_timestamp(2), "usd", -4),
            ("has no lines", "succeeded", None, january_timestamp(3), "usd", 7),
            ("splits 1, 0, 0", "succeeded", "i", january_timestamp(4), "eur", 1),
            ("unpaid", "failed", "i", january_timestamp(5), "usd", 1000),
        ],
        invoice_line_items=[("b", "i", "unknown"), ("a", "i", "p"), ("B", "i", "p")],
        prices=[("p", "tea")],
        products=[("tea", "Tea")],
    )
    expected = [("usd", "tea", "Tea", 65, 2), ("usd", None, None, 38, 3)]
    expected += [("eur", "tea", "Tea", 1, 1), ("eur", None, None, 0, 1)]
    assert_rows_equal(revenue_df, [(date(2024, 1, 1), *row) for row in expected])


def test_invoice_payment_status(result):
    attempts_by_invoice = {
        "paid": ["succeeded", "failed"],
        "recovered": ["failed", "failed", "succeeded"],
        "failing": ["pending", "failed"],
        "open": ["failed", "pending"],
    }
    charges = [
        (f"{invoice_id}{day}", status, invoice_id, january_timestamp(day), "usd", day)
        for invoice_id, statuses in attempts_by_invoice.items()
        for day, status in enumerate(statuses, start=10)
    ]
    charges.append(("timeless", "succeeded", "uncharged", None, "usd", 1))
    assert_rows_equal(
        result(
            "invoice_payment_status",
            charges=charges,
            invoice_line_items=[("1", "uncharged"), ("2", "paid")],
        ),
        [
            ("paid", 1, 2, 0, january_timestamp(10), "paid", 0, None, None),
            ("recovered", 0, 3, 2, january_timestamp(12), "recovered", 2, None, None),
            ("failing", 0, 2, 1, None, "failing", 20, 11, "usd"),
            ("open", 0, 2, 1, None, "open", 20, 11, "usd"),
            ("uncharged", 1, 0, 0, None, "uncharged", None, None, None),
        ],
    )


def test_line_item_change_feed(result):
    snapshots = {
        FIRST: [("same", "i"), ("changed", "i"), ("gone", "i")],
        SECOND: [("twice", "i"), ("twice", "i")],
        THIRD: [("same", "i"), ("changed", None), ("new", "j")],
        INCOMPLETE_SNAPSHOT: [("early", "i")],
    }
    line_items = [
        make_export_row(folder, key, invoice_id=invoice_id)
        for folder, rows in snapshots.items()
        for key, invoice_id in rows
    ]
    assert_rows_equal(
        result("line_item_change_feed", export_invoice_line_items=line_items),
        [
            (THIRD, "changed", FIRST, "update", "i", None, None, None),
            (THIRD, "gone", FIRST, "delete", "i", None, None, None),
            (THIRD, "new", FIRST, "insert", None, "j", None, None),
        ],
    )


def test_charge_history(result):
    charges = [
        make_export_row(folder, "returns", amount=amount)
        for folder, amount in zip(COMPLETE, (1, 1, None, 1))
    ]
    conflicting_amounts = [(FIRST, 5), (SECOND, 6), (SECOND, 7), (FOURTH, 5)]
    charges += [
        make_export_row(folder, "doubtful", amount=amount)
        for folder, amount in conflicting_amounts
    ]
    assert_rows_equal(
        result("charge_history", export_charges=charges).select(
            "id", "version_no", "amount", "valid_from", "valid_to"
        ),
        [
            ("returns", 1, 1, FIRST, THIRD),
            ("returns", 2, None, THIRD, FOURTH),
            ("returns", 3, 1, FOURTH, None),
            ("doubtful", 1, 5, FIRST, None),
        ],
    )


def test_customer_field_changes(result):
    customers = [
        make_export_row(
            FIRST,
            "c",
            balance=-5,
            delinquent=False,
            name="same",
            batch_timestamp=january_timestamp(26),
        ),
        make_export_row(
            THIRD,
            "c",
            delinquent=True,
            name="same",
            email="",
            created=january_timestamp(2),
            batch_timestamp=january_timestamp(28),
        ),
        make_export_row(THIRD, "first seen", balance=1),
    ]
    assert_rows_equal(
        result("customer_field_changes", export_customers=customers),
        [
            ("c", THIRD, "balance", "-5", None),
            ("c", THIRD, "delinquent", "false", "true"),
            ("c", THIRD, "email", None, ""),
            ("c", THIRD, "created", None, "2024-01-02 12:00:00.000000"),
        ],
    )


def test_late_arriving_charges(result):
    arrivals = [
        (FIRST, "old", 1),
        (SECOND, "prompt", 26),
        (FOURTH, "late", 26),
        (FOURTH, "very late", 3),
    ]
    charges = [
        make_export_row(folder, key, created=january_timestamp(day))
        for folder, key, day in arrivals
    ]
    assert_rows_equal(
        result(
            "late_arriving_charges",
            export_charges=[*charges, make_export_row(FOURTH, "timeless")],
        ),
        [
            ("late", FOURTH, january_timestamp(26), 1, 3),
            ("very late", FOURTH, january_timestamp(3), 2, 26),
        ],
    )
