from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tallyhouse.llm.packing_plan import best_fit_decreasing, plan_patterns
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents

COUNTS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 12))


def count_planned_chunks(plan: Counter) -> Counter:
    length_counts = Counter()
    for pattern, sequence_count in plan.items():
        for length in pattern:
            length_counts[length] += sequence_count
    return length_counts


@settings(deadline=None)
@given(COUNTS_STRATEGY)
def test_plan_uses_each_piece_once_within_capacity(counts):
    plan = plan_patterns(counts, 30)
    assert count_planned_chunks(plan) == counts
    assert all(sum(pattern) <= 30 for pattern in plan)


@settings(deadline=None)
@given(COUNTS_STRATEGY)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    free_space = [30] * sum(counts.values())
    for length in sorted(Counter(counts).elements(), reverse=True):
        free_space[
            free_space.index(min(free for free in free_space if free >= length))
        ] -= length
    assert sorted(
        30 - sum(pattern) for pattern in best_fit_decreasing(counts, 30).elements()
    ) == sorted(free for free in free_space if free < 30)


def test_exact_complement_packing_outperforms_best_fit():
    counts = {5: 1, 4: 1, 3: 3, 2: 1}
    assert plan_patterns(counts, 10) == {(5, 3, 2): 1, (4, 3, 3): 1}
    assert best_fit_decreasing(counts, 10).total() == 3
    assert plan_patterns({11: 2, 3: 6}, 20) == {(11, 3, 3, 3): 2}


@pytest.mark.parametrize("copies", [1, 10**8])
def test_plan_is_near_optimal_and_compact_at_any_scale(copies):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 20_000).astype(int) % 2048 + 1
    plan = plan_patterns(
        {length: count * copies for length, count in Counter(lengths.tolist()).items()},
        2048,
    )
    assert plan.total() <= 1.001 * math.ceil(int(lengths.sum()) * copies / 2048)
    assert len(plan) < 2 * 2048


def test_edge_case_documents_round_trip_through_packing(frame, byte_vocabulary):
    rows = make_edge_case_documents()
    tokenizer = byte_vocabulary.tokenizer()
    capacity = 128
    pieces_df = tokenize_into_pieces(
        frame(rows, DOCUMENT_SCHEMA).withColumn("piece", lit("x")),
        byte_vocabulary,
        0,
        capacity,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({name: lit("x") for name in ("rank", "lane", "offset")}),
        capacity,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        bounds = [0, *reversed(range(len(ids), 0, -capacity))]
        expected.update(
            (doc_id, n, bounds[n], tuple(ids[bounds[n] : bounds[n + 1]]))
            for n in range(len(bounds) - 1)
        )

    def get_token_ids(row):
        return tuple(
            np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
                : row.length
            ]
        )

    assert (
        Counter(
            (row.doc_id, row.piece, row.start, get_token_ids(row))
            for row in packed_rows
        )
        == expected
    )
    assert {(row.rank, row.lane) for row in packed_rows} == {("x", "x")}
    for sequence_id, sequence_rows in groupby(packed_rows, lambda row: row.sequence_id):
        *offsets, end = accumulate(sequences[sequence_id].lengths, initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= capacity
    assert sorted(sequences) == [*range(len(sequences))]
    assert (
        len(sequences)
        <= math.ceil(sum(row.length for row in packed_rows) / capacity) + 2
    )


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(
    frame, byte_vocabulary
):
    assert (
        pack_pieces(
            tokenize_into_pieces(frame([], DOCUMENT_SCHEMA), byte_vocabulary, 0, 16), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame([(17,), (0,), (None,), (4,)], "length long"), 16)
