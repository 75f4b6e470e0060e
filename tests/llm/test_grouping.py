from __future__ import annotations

import pytest

from tallyhouse.llm.grouping import bounded_sample, compute_components


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_components_are_labeled_by_min_node_regardless_of_task_count(
    frame, links_per_task
):
    edges_df = frame(
        [(node + 3, node) for node in range(-10, 30)], "one long, other long"
    )
    assert dict(compute_components(edges_df, links_per_task).collect()) == {
        n: (n + 10) % 3 - 10 for n in range(-10, 33)
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(5000, numPartitions=num_partitions), 100).collect()
        for num_partitions in (1, 3)
    )
    assert first == second and len(first) == 100
