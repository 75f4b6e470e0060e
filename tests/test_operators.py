"""Tests that compare distributed operators with brute-force results on small random inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyhouse.operators import itemsets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import inline_if_small, filter_by_values
from tallyhouse.operators.ridge import fit_ridge
from tallyhouse.operators.skew import (
    HOT_KEY_SETTING,
    HotKeys,
    RunningAggregate,
    salted_join,
    with_group_aggregates,
    with_running_aggregates,
    with_running_aggregates_by_range,
    with_salt,
)
from tallyhouse.scratch import materialize
from tests.compare import assert_rows_equal
from tests.work import measured


@pytest.fixture
def many_partitions(setting):
    """Disable partition coalescing and auto-broadcast joins so small inputs shuffle like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def generate_skewed_rows(seed: int, hot_key: str, num_rows: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice([hot_key, None, f"k{rng.randrange(30)}"]), i)
        for i in range(num_rows)
    ]


def test_hot_keys_are_detected_only_above_threshold(frame, setting):
    df = frame(generate_skewed_rows(1, "k0"), "key string, n int")
    assert not HotKeys(df, "key")
    setting(HOT_KEY_SETTING, 50)
    assert_rows_equal(
        df.where(HotKeys(df, "key").matches()).select("key").distinct(),
        [("k0",), (None,)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, hot_keys, many_partitions, how):
    left = frame(
        generate_skewed_rows(1, "k0") + generate_skewed_rows(2, "unmatched"),
        "key string, l int",
    )
    right = frame(
        generate_skewed_rows(3, "k1", 90) + generate_skewed_rows(4, "k0", 90),
        "key string, r int",
    )
    right_hot_keys = HotKeys(right, "key") if how == "inner" else None
    assert_rows_equal(
        salted_join(left, right, HotKeys(left, "key"), how, right_hot_keys),
        left.join(right, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    frame, hot_keys, many_partitions
):
    left = frame([("hot", n) for n in range(800)], "key string, n int")
    joined_df = salted_join(left, frame([("hot",)], "key string"), HotKeys(left, "key"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )


def test_running_aggregates_on_hot_keys_match_brute_force(
    frame, hot_keys, many_partitions
):
    rng = random.Random(5)
    rows = [
        (key, n, rng.choice([None, *range(-5, 9)]))
        for key, n in generate_skewed_rows(5, "k0")
    ]
    expected = []
    prior_values = defaultdict(list)
    group_sizes = Counter(key for key, _, _ in rows)
    for key, n, value in rows:
        non_null = [v for v in prior_values[key] if v is not None]
        aggregates = (
            len(prior_values[key]),
            sum(non_null),
            min(non_null, default=None),
            max(non_null, default=None),
        )
        expected.append((key, n, value, group_sizes[key], *aggregates))
        prior_values[key].append(value)

    df = frame(rng.sample(rows, len(rows)), "key string, n int, value int")
    value = col("value")
    skewed_keys = HotKeys(df, "key")
    actual_df = with_running_aggregates(
        with_group_aggregates(df, skewed_keys, size=F.count("*")),
        skewed_keys,
        ["n"],
        position=RunningAggregate.count(),
        running=RunningAggregate.sum(value),
        low=RunningAggregate.min(value),
        high=RunningAggregate.max(value),
    )
    assert skewed_keys
    assert_rows_equal(actual_df, expected)


def test_range_partitioned_running_count_assigns_global_row_numbers(
    spark, many_partitions
):
    actual_df = with_running_aggregates_by_range(
        spark.range(500).repartition(5), [], ["id"], position=RunningAggregate.count()
    )
    assert_rows_equal(actual_df, [(n, n) for n in range(500)])


@pytest.mark.parametrize("bound", [1, 100])
def test_size_threshold_changes_plan_but_not_result(spark, bound):
    lookup_df = spark.range(0, 9, 3)
    assert_rows_equal(
        filter_by_values(spark.range(5), lookup_df, "id", bound), [(0,), (3,)]
    )
    assert_rows_equal(inline_if_small(lookup_df, bound), [(0,), (3,), (6,)])
    assert (inline_if_small(lookup_df, bound) is lookup_df) == (bound == 1)


@pytest.mark.parametrize("chunk_edges", [7, 1000])
def test_connected_components_of_path_star_and_random_graphs(
    frame, hot_keys, chunk_edges
):
    rng = random.Random(2)
    edges = (
        list(pairwise(range(150)))
        + [(200, leaf) for leaf in range(201, 320)]
        + [(900, 900), (1, 0)]
    )
    edges += [(rng.randrange(400, 520), rng.randrange(400, 520)) for _ in range(80)]
    rng.shuffle(edges)
    expected_components = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected_components[src] | expected_components[dst]
        expected_components |= dict.fromkeys(merged, merged)

    actual_rows = connected_components(
        frame(edges, "a int, b int"), chunk_edges
    ).collect()
    actual_components = defaultdict(set)
    for node, component in actual_rows:
        actual_components[component].add(node)
    assert len(actual_rows) == len(expected_components)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_components.values()
    )


def generate_baskets(seed: int, giants: int) -> dict[str, set[str]]:
    rng = random.Random(seed)
    items = [f"i{n}" for n in range(40)]
    sizes = [38] * giants + [rng.randrange(1, 7) for _ in range(90)]
    return {
        f"b{n}": set(rng.sample(items if size > 3 else items[:8], size))
        for n, size in enumerate(sizes)
    }


@pytest.mark.parametrize(("giants", "min_baskets"), [(0, 2), (1, 3), (4, 3), (2, 5)])
def test_frequent_pairs_match_brute_force(
    frame, hot_keys, monkeypatch, giants, min_baskets
):
    monkeypatch.setattr(itemsets, "_STRIP_ITEMS", 5)
    baskets = generate_baskets(giants, giants)
    df = frame(
        [(b, item) for b, items in baskets.items() for item in items],
        "basket string, item string",
    )
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert expected
    assert_rows_equal(itemsets.find_frequent_pairs(df, min_baskets), expected)


def test_frequent_itemsets_match_levelwise_search(frame):
    baskets = generate_baskets(7, giants=1)
    items = sorted(set().union(*baskets.values()))
    expected, level = [], [(item,) for item in items]
    while level:
        candidates = [
            (*prefix, item) for prefix in level for item in items if item > prefix[-1]
        ]
        support_counts = [
            (s, sum(basket.issuperset(s) for basket in baskets.values()))
            for s in candidates
        ]
        expected += [(s, count) for s, count in support_counts if count >= 3]
        level = [s for s, count in support_counts if count >= 3]
    df = frame(
        [(b, item) for b, basket in baskets.items() for item in basket],
        "basket string, item string",
    )
    assert max(len(s) for s, _ in expected) > 2
    assert_rows_equal(
        [
            (tuple(s), count)
            for s, count in itemsets.find_frequent_itemsets(df, 3).collect()
        ],
        expected,
    )


@pytest.mark.parametrize(("examples", "features"), [(1, 1), (80, 30)])
def test_ridge_loss_is_within_tolerance_of_exact_solution(
    frame, hot_keys, examples, features
):
    rng = np.random.default_rng(3)
    design = rng.integers(1, 3, (examples, features)) * (
        rng.random((examples, features)) < 0.1
    )
    design[0, :], design[:, 0] = 1, 2
    weights = rng.integers(1, 4, examples)
    targets = rng.integers(1, 9000, examples)
    rows = [
        (int(e), int(f), float(design[e, f]), int(weights[e]), float(targets[e]))
        for e, f in zip(*design.nonzero())
    ]
    design_df = frame(
        rows, "example int, feature int, value double, weight long, target double"
    )
    fitted = np.array(
        [
            coefficient
            for _, coefficient in sorted(fit_ridge(design_df, penalty=0.1).collect())
        ]
    )

    def loss(coefficients: np.ndarray) -> float:
        return (
            weights @ (design @ coefficients - targets) ** 2
            + 0.1 * coefficients @ coefficients
        )

    exact = np.linalg.solve(
        design.T * weights @ design + 0.1 * np.eye(features),
        design.T * weights @ targets,
    )
    assert loss(fitted) <= 1.04 * loss(exact)


def test_ridge_terminates_when_progress_stalls(frame):
    design_df = frame(
        [(1, 1, 1.0, 1.0, 10.0)],
        "example long, feature long, value double, weight double, target double",
    )
    assert fit_ridge(
        design_df, penalty=2.0, tolerance=-1
    ).first().coefficient == pytest.approx(10 / 3)


def test_ridge_does_not_collect_vectors_to_driver(spark):
    def measure_result_bytes(num_features: int) -> int:
        columns = (
            "id AS example",
            "md5(STRING(id)) AS feature",
            "1D AS value",
            "1L AS weight",
            "id + 1D AS target",
        )
        design_df = materialize(
            spark.range(num_features).selectExpr(*columns), "design"
        )
        with measured(spark) as metrics:
            fit_ridge(design_df, penalty=0.1)
        return metrics["result_bytes"]

    assert measure_result_bytes(20_000) < 2 * measure_result_bytes(20)


def test_duplicate_rows_in_one_file_get_different_salts(frame):
    duplicates_df = materialize(
        frame([("same",)] * 400, "id string").coalesce(1), "copies"
    ).select("id")
    salt_counts = Counter(
        row.salt for row in with_salt(duplicates_df, "salt", lit(4)).collect()
    )
    assert len(salt_counts) == 4 and max(salt_counts.values()) < 150
    assert with_salt(duplicates_df.union(duplicates_df), "salt", lit(4)).count() == 800
