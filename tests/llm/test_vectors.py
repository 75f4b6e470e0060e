"""Test embedding deduplication and top-k search against brute-force results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import annuli
from tallyhouse.llm.pivot_index import PivotIndex, quantize
from tallyhouse.llm.subspace_grid import Subspaces, squared_norms
from tallyhouse.llm.subspace_join import find_duplicate_embeddings
from tests.compare import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


@pytest.mark.parametrize("halvings", [0, 3, 9])
def test_nearby_codes_share_exactly_one_home_cell_per_block(halvings):
    subspaces = Subspaces(width=10, min_cosine=0.8, block_width=4, seed=0)
    codes = subspaces.encode(np.random.default_rng(0).standard_normal((300, 10)))
    for block, max_squared_distance in enumerate(subspaces.budgets):
        rows, cells, is_home = subspaces.cells(codes, block, halvings)
        home_cells, assignments = dict(
            zip(rows[is_home], cells[is_home], strict=True)
        ), set(zip(rows, cells, strict=True))
        points = codes[:, subspaces.blocks[block]].astype(int)
        assert len(assignments) == len(rows)
        for i, point in enumerate(points):
            for j in np.flatnonzero(
                squared_norms(points - point) <= max_squared_distance
            ):
                assert (
                    sum(
                        {(i, cell), (j, cell)} <= assignments
                        for cell in {home_cells[i], home_cells[j]}
                    )
                    == 1
                )


def test_neighbor_counts_and_connected_components_match_brute_force(frame, hot_keys):
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((30, 20))
    near_threshold = centers[rng.integers(0, 30, 400)] + 0.3 * rng.standard_normal(
        (400, 20)
    )
    dense_cluster = centers[0] + 0.05 * rng.standard_normal((300, 20))
    vectors = np.vstack(
        [
            near_threshold * rng.uniform(0.1, 9, (400, 1)),
            dense_cluster,
            np.repeat(centers[:2], 40, axis=0),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    while (
        next_components := np.where(adjacency, components, len(components)).min(axis=1)
    ).sum() < components.sum():
        components = next_components
    expected = [
        (key, degree - 1, components[key], components[key] == key)
        for key, degree in enumerate(adjacency.sum(axis=1))
    ]

    embeddings = frame(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        VECTOR_SCHEMA,
    )
    assert_rows_equal(
        find_duplicate_embeddings(embeddings, 0.93, within="label", cell_rows=25),
        expected,
    )


def test_deduplication_handles_edge_case_embeddings(frame):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1.0, -0.0], 0),
        (None, [1e300, 1e299], 0),
        (3, [1e-300, 0], 0),
    ]
    singletons = [
        *((vector, 0) for vector in 2 * [*INVALID_EMBEDDINGS, [], [0.0, 0.0]]),
        *[([1.0, 0.0], None)] * 2,
        ([1.0, 0, 0], 0),
    ]
    rows += [(key, *singleton) for key, singleton in enumerate(singletons, start=10)]
    embeddings = frame(rows, VECTOR_SCHEMA).withColumns(
        {name: lit("x") for name in ("id", "vector", "kept")}
    )
    expected = [
        (1, 4, 1, True),
        (1, 4, 1, True),
        (2, 4, 1, False),
        (None, 4, 1, False),
        (3, 4, 1, False),
    ]
    expected += [(key, 0, key, True) for key, _, _ in rows[5:]]
    assert_rows_equal(
        find_duplicate_embeddings(embeddings, 0.93, within="label"), expected
    )
    assert find_duplicate_embeddings(frame([], VECTOR_SCHEMA), 0.93).collect() == []


def brute_force_top_k(rows, is_query, k) -> Counter:
    valid_rows = [
        (key, [min(math.floor(256 * x), 2**63 - 1) for x in vector])
        for key, vector, _ in rows
        if key is not None
        and not any(vector is invalid for invalid in INVALID_EMBEDDINGS)
    ]
    results = Counter()
    for query_id, query in (row for row in valid_rows if is_query(row[0])):
        scores = [
            (-min(math.sumprod(query[: len(v)], v[: len(query)]), 2**63 - 1), key)
            for key, v in valid_rows
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results.update(
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(top_k, start=1)
        )
    return results


def search(frame, rows, is_query, k, **index_options) -> Counter:
    vectors = frame(rows, VECTOR_SCHEMA).withColumns(
        {"embedding": quantize("embedding", 256), "pivot": lit("x")}
    )
    index = PivotIndex.build(vectors, **index_options)
    return Counter(
        map(
            tuple,
            index.search(
                vectors.where(is_query(col("vec_id"))), k, queries_per_call=40
            ).collect(),
        )
    )


def test_top_k_matches_brute_force(frame, hot_keys):
    rng = np.random.default_rng(2)
    clustered = rng.standard_normal((8, 6))[
        rng.integers(0, 8, 900)
    ] + 0.2 * rng.standard_normal((900, 6))
    ties = np.tile(3 * clustered[0], (450, 1))
    vectors = rng.permutation(
        np.vstack([clustered * rng.uniform(0.2, 2, (900, 1)), ties])
    )
    rows = [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]

    def is_query(key):
        return key % 10 == 0

    assert search(
        frame, rows, is_query, 5, segment_rows=300, sample_rows=200
    ) == brute_force_top_k(rows, is_query, 5)


@pytest.mark.parametrize("count", [0, 1, 99])
def test_top_k_handles_edge_case_rows(frame, count):
    vectors = [
        [1.0, 2.0],
        [-1.0, -0.001],
        [],
        [0.0, 0.0],
        [3.0],
        [1.0, 2.0, 5.0],
        *INVALID_EMBEDDINGS,
    ]
    vectors += [[1e12, 0.004], [2e12, 1.0], [0.0, 0.0, 1e38]]
    rows = [
        *((key, vector, None) for key, vector in enumerate(vectors)),
        (0, [1.0, 2.0], 1),
        (None, [9.0], 1),
    ][:count]
    assert search(frame, rows, lambda key: key >= 0, 20) == brute_force_top_k(
        rows, lambda key: key >= 0, 20
    )


def test_triangle_inequality_prunes_distant_annuli(monkeypatch):
    angles = np.linspace(0, np.pi, 20 * 256)
    vectors = np.rint(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(int)
    columns = {
        "id": np.arange(len(vectors)),
        "vector": vectors.tolist(),
        "pivot": [0] * len(vectors),
    }
    radii = np.linalg.norm(vectors - vectors[0], axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    entries = pa.table({**columns, "radius": radii, "norm": norms})
    query = pa.table(
        {
            "query": [0],
            "id": [2000],
            "vector": [vectors[2000]],
            "floor": [annuli.LOWEST_SCORE],
        }
    )

    scoring_calls = []
    inner_products = annuli._inner_products
    monkeypatch.setattr(
        annuli,
        "_inner_products",
        lambda *args: scoring_calls.append(1) or inner_products(*args),
    )
    results = annuli.search_segment(vectors[:1].astype(float), 2, entries, query)
    assert (
        results["score"].to_pylist()
        == sorted(np.delete(vectors @ vectors[2000], 2000), reverse=True)[:2]
    )
    assert len(scoring_calls) <= 2
