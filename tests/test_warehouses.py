"""Contract tests for the three warehouse backends, plus tests for the Parquet backend's underlying tables."""

import shutil
import uuid
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, raise_error
from tallyhouse.errors import BatchRejected
from tallyhouse.operators.merge import insert_if_absent, upsert
from tallyhouse.plans.daily_revenue import DailyRevenue
from tallyhouse.schemas import CHARGES, CUSTOMERS, PRODUCTS
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.warehouse.base import MergeStats
from tallyhouse.warehouse.monthly import MonthlyTable
from tallyhouse.warehouse.parquet import ParquetWarehouse
from tallyhouse.warehouse.table import ParquetTable, overwrite_table
from tests.compare import assert_rows_equal, connect_duckdb
from tests.made_up import EDGE_CASE_IDS
from tests.work import measured

TABLES = (PRODUCTS, CHARGES, CUSTOMERS)
KEYED_ROWS_STRATEGY = st.dictionaries(
    st.sampled_from(EDGE_CASE_IDS), st.sampled_from([None, "", "x"]), min_size=1
)


def test_promote_recomputes_merge_if_table_changed_after_staging(
    spark, frame, tmp_path
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    warehouse.stage(PRODUCTS, frame([("a", "new")], PRODUCTS.schema))
    warehouse.table(PRODUCTS).replace(
        frame([("a", "old"), ("b", "old")], PRODUCTS.schema)
    )
    assert warehouse.promote(PRODUCTS) == MergeStats(1, 2, 2)
    assert_rows_equal(warehouse.read(PRODUCTS), [("a", "new"), ("b", "old")])


@pytest.mark.parametrize(
    ("adopted", "first", "second"),
    [
        ([], MergeStats(1, 0, 1), MergeStats(1, 1, 1)),
        (["a", "a"], MergeStats(1, 2, 1), MergeStats(1, 1, 1)),
        (["b", "b"], MergeStats(1, 2, 2), MergeStats(1, 3, 2)),
        ([None], MergeStats(1, 1, 2), MergeStats(1, 1, 1)),
        ([None, None, "b", "b"], MergeStats(1, 4, 3), MergeStats(1, 5, 3)),
    ],
)
def test_merge_stats_use_actual_row_count_with_null_or_duplicate_keys(
    spark, frame, tmp_path, adopted, first, second
):
    frame([(key, "old") for key in adopted], PRODUCTS.schema).write.parquet(
        f"{tmp_path}/adopted"
    )
    warehouse = ParquetWarehouse(spark, f"{tmp_path}/warehouse")
    warehouse.adopt(PRODUCTS, f"{tmp_path}/adopted")
    batch_df = frame([("a", None)], PRODUCTS.schema)
    assert [warehouse.load(PRODUCTS, batch_df), warehouse.load(PRODUCTS, batch_df)] == [
        first,
        second,
    ]


@pytest.mark.parametrize(
    ("keys", "reason"),
    [
        ([], "the batch is empty"),
        ([None, None, "a", "a", "a", ""], "2 rows have no id and 1 keys are repeated"),
    ],
)
def test_rejected_initial_batch_reports_reason_and_counts(
    spark, frame, tmp_path, keys, reason
):
    with pytest.raises(BatchRejected, match=reason) as exc_info:
        ParquetWarehouse(spark, str(tmp_path)).load(
            PRODUCTS, frame([(key, None) for key in keys], PRODUCTS.schema)
        )
    assert exc_info.value.rows_read == len(keys)


def test_row_count_is_cached_until_table_changes(spark, frame, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    for keys in ("a", "abc"):
        warehouse.table(PRODUCTS).replace(
            frame([(key, None) for key in keys], PRODUCTS.schema)
        )
        with measured(spark) as metrics:
            assert (
                warehouse.row_count(PRODUCTS)
                == warehouse.row_count(PRODUCTS)
                == len(keys)
            )
        assert metrics["read"] == len(keys)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(batches=st.lists(KEYED_ROWS_STRATEGY, min_size=2, max_size=3))
def test_load_upserts_batches_by_key(spark, frame, batches):
    warehouse = ParquetWarehouse(spark, create_scratch_folder(spark, "test"))
    expected = {}
    for batch in batches:
        count_before = len(expected)
        expected = expected | batch
        merge_stats = warehouse.load(PRODUCTS, frame(batch.items(), PRODUCTS.schema))
        assert merge_stats == MergeStats(len(batch), count_before, len(expected))
    assert_rows_equal(warehouse.read(PRODUCTS), expected.items())


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(stored=KEYED_ROWS_STRATEGY, batch=KEYED_ROWS_STRATEGY)
def test_upsert_and_insert_if_absent_are_idempotent(frame, stored, batch):
    target_df = frame(stored.items(), PRODUCTS.schema)
    source_df = frame(batch.items(), PRODUCTS.schema).repartition(3)
    assert_rows_equal(
        upsert(upsert(target_df, source_df, "id"), source_df, "id"),
        (stored | batch).items(),
    )
    assert_rows_equal(
        insert_if_absent(insert_if_absent(target_df, source_df, "id"), source_df, "id"),
        (batch | stored).items(),
    )


def test_failed_write_leaves_table_and_existing_readers_intact(spark, frame, tmp_path):
    original_df = overwrite_table(frame([("a", "1")], PRODUCTS.schema), str(tmp_path))
    table = ParquetTable.open(spark, str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn(
                "name", raise_error(lit("made-up failure")).cast("string")
            )
        )
    table.replace(table.read().withColumn("name", concat("name", lit("2"))))
    assert_rows_equal(table.read(), [("a", "12")])
    assert_rows_equal(original_df, [("a", "1")])


def test_compaction_preserves_rows_and_version_metadata(spark, frame, tmp_path):
    table = ParquetTable(spark, str(tmp_path), PRODUCTS.schema, partition_by="name")
    for batch_id in range(3):
        table.append(
            table.write_folders(frame([(str(batch_id), "a/b")], PRODUCTS.schema)),
            batch_id=batch_id,
        )
        table.compact(max_folders=2)
    assert (list(table.version().folders), table.version().note) == (
        ["a/b"],
        {"batch_id": 2},
    )
    assert_rows_equal(table.read(), [(key, "a/b") for key in "012"])


def make_charge(
    charge_id: str, month: int | None, amount: int = 10, status: str = "succeeded"
) -> tuple:
    return charge_id, status, None, month and datetime(2023, month, 1), "usd", amount


def test_upsert_rewrites_only_changed_month_partitions(spark, frame, tmp_path):
    charges = MonthlyTable(spark, str(tmp_path), CHARGES)
    charges.fill(
        frame(
            [
                make_charge("same", 1),
                make_charge("moves", 2),
                make_charge("undated", None),
            ],
            CHARGES.schema,
        )
    )
    before = charges.table.version()
    batch_df = frame([make_charge("same", 1), make_charge("moves", 3)], CHARGES.schema)
    charges.upsert(batch_df)
    charges.upsert(batch_df)
    after = charges.table.version()
    assert after.number == before.number + 1
    assert set(after.folders) == {"2023-01", "2023-03", "unknown"}
    assert all(
        after.folders[month] == before.folders[month]
        for month in ("2023-01", "unknown")
    )
    assert_rows_equal(
        charges.read().select("id", "created_month"),
        zip(["same", "moves", "undated"], sorted(after.folders)),
    )


def test_daily_revenue_applies_single_and_multiple_upserts_exactly_once(
    spark, frame, tmp_path
):
    charges = MonthlyTable(spark, str(tmp_path / "charges"), CHARGES)
    summary = DailyRevenue(spark, str(tmp_path / "summary"))
    charges.fill(frame([make_charge("a", 1), make_charge("b", 2)], CHARGES.schema))
    summary.follow(charges)
    charges.upsert(frame([make_charge("a", 2, amount=-10)], CHARGES.schema))
    summary.follow(charges)
    summary.follow(charges)
    assert_rows_equal(summary.read(), [(datetime(2023, 2, 1).date(), "usd", 2, 0)])
    charges.upsert(frame([make_charge("a", 2, status="failed")], CHARGES.schema))
    charges.upsert(frame([make_charge("b", 3, amount=7)], CHARGES.schema))
    summary.follow(charges)
    assert_rows_equal(summary.read(), [(datetime(2023, 3, 1).date(), "usd", 1, 7)])


def test_rejected_batch_leaves_table_unchanged_and_warehouse_copy_is_self_contained(
    spark, frame, tmp_path
):
    warehouse = ParquetWarehouse(spark, tmp_path / "original")
    for key in "ab":
        warehouse.load(PRODUCTS, frame([(key, "good")], PRODUCTS.schema))
    files_before = set((tmp_path / "original" / "products").rglob("*"))
    with pytest.raises(BatchRejected):
        warehouse.load(PRODUCTS, frame([("twice", "bad")] * 2, PRODUCTS.schema))
    assert set((tmp_path / "original" / "products").rglob("*")) == files_before

    backup_df = ParquetWarehouse(
        spark, shutil.copytree(tmp_path / "original", tmp_path / "backup")
    ).read(PRODUCTS)
    assert_rows_equal(backup_df, [("a", "good"), ("b", "good")])
    assert all("/backup/" in file for file in backup_df.inputFiles())
