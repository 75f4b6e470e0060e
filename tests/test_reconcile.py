"""Tests for reconciling target table states against a source batch."""

import pytest

from tallyhouse.audits.reconcile import compute_load_progress
from tallyhouse.schemas import PRODUCTS
from tallyhouse.scratch import materialize
from tests.work import measured

INVALID_BATCH = [
    ("a", "new"),
    ("a", "new"),
    ("a", "other"),
    ("b", None),
    (None, "x"),
    (None, None),
    ("", ""),
]
TABLE_STATES = [
    [],
    [("a", "old"), ("b", ""), ("c", "kept")],
    [("a", "new"), ("b", None), ("b", None), (None, None)],
]


@pytest.mark.parametrize("batch", [INVALID_BATCH, []])
def test_load_progress_is_computed_independently_per_state(frame, batch):
    source_df = frame(batch, PRODUCTS.schema)
    state_dfs = [frame(rows, PRODUCTS.schema) for rows in TABLE_STATES]
    expected = [
        (len(rows), sum(row not in rows for row in batch)) for rows in TABLE_STATES
    ]
    assert [
        compute_load_progress(source_df, state_df, PRODUCTS).first()
        for state_df in state_dfs
    ] == expected
    assert (
        compute_load_progress(
            source_df, state_dfs[0], PRODUCTS, later=state_dfs[1:]
        ).collect()
        == expected
    )


def test_batch_is_read_once_for_all_states(frame):
    source_df = materialize(frame(INVALID_BATCH, PRODUCTS.schema), "batch")
    initial_df, *later_dfs = (frame(rows, PRODUCTS.schema) for rows in TABLE_STATES)
    with measured(source_df.sparkSession) as metrics:
        compute_load_progress(source_df, initial_df, PRODUCTS, later_dfs).collect()
    assert metrics["read"] == len(INVALID_BATCH)
