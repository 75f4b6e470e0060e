"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest

from tallyhouse.registry import discover_queries
from tallyhouse.scratch import CHECKPOINT_SETTING, materialize, create_scratch_folder

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query) -> str:
        (
            QUERIES[query](spark, small_data) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def test_batch_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("project_charges")
    assert (
        "EqualTo(folder_name,2024013012)" in plan
        and "EqualTo(mode_name,livemode)" in plan
    )
    assert "description" not in plan and count_shuffles(plan) == 0


def test_complete_snapshot_filter_is_pushed_down_without_join(plan_of):
    plan = plan_of("heavy_hitter_prices")
    assert "In(folder_name" in plan and "Join" not in plan and count_shuffles(plan) == 1


def test_sampling_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 25, Partial", plan_of("audit_sample_charges"))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("double_charges", 1),
        ("approx_amount_quantiles", 1),
        ("invoice_payment_status", 2),
        ("customer_column_profile", 2),
    ],
)
def test_shuffle_count_is_within_limit(plan_of, name, most):
    assert 0 < count_shuffles(plan_of(name)) <= most


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_product",
        "product_pairs",
        "orphan_references",
        "upsert_dry_run",
        "customer_cohort_value",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    plan_of, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search("Broadcast|Cartesian|EvalPython", plan_of(name))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "test")
