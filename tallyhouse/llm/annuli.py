"""Top-k search over one segment of a pivot-distance index, which sorts vectors by distance from a shared pivot.

By the triangle inequality, the distance between a query and a vector is at least the gap between their pivot
distances. Since ``dot(q, x) = (|q|^2 + |x|^2 - |q - x|^2) / 2``, that gap upper-bounds every score in an annulus.
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import RaggedArray, ranges, run_offsets

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
RESULT_COLUMNS = ["query", "id", "neighbor", "score"]

_ANNULUS_ROWS = 256
_MAX_EXACT_DOUBLE = 2.0**52
# Bounds are computed in double precision and padded by a margin well above their rounding error.
_BOUND_TOLERANCE = 1e-9

Numbers = TypeVar("Numbers")


def score_upper_bound(
    query_norm: Numbers, max_norm: Numbers, gap: Numbers, outer_radius: Numbers
) -> Numbers:
    """Upper-bound the scores in an annulus at distance ``gap`` from the query. Accepts arrays or Spark columns."""
    squared_norm_sum = query_norm**2 + max_norm**2
    return (squared_norm_sum - gap**2) / 2 + _BOUND_TOLERANCE * (
        squared_norm_sum + (gap + outer_radius) ** 2
    )


def padded(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix, zero-padded or truncated to ``width`` columns.

    Truncated components would only ever be multiplied by zeros.
    """
    rows = RaggedArray.from_lists(vectors)
    matrix = np.zeros((len(rows), max(width, rows.lengths.max(initial=0))), np.int64)
    matrix[rows.owners(), ranges(0, rows.lengths)] = rows.values
    return matrix[:, :width]


def search_segment(
    pivots: np.ndarray, k: int, entries: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` entries scoring at least its ``floor``, excluding entries with the same id.

    Each query starts at the annulus matching its pivot distance and scans outward, then inward. An annulus
    is pruned if its upper bound is below the query's current k-th best score.
    """
    entries = entries.sort_by("radius")
    pivot = pivots[entries["pivot"][0].as_py()]
    vectors = padded(entries["vector"], len(pivot))
    query_vectors = padded(queries["vector"], len(pivot))
    ids, radii, norms = (entries[name].to_numpy() for name in ("id", "radius", "norm"))
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    query_radii = np.linalg.norm(query_vectors - pivot, axis=1)
    query_norms = np.linalg.norm(query_vectors, axis=1)

    annuli = [
        slice(start, start + _ANNULUS_ROWS)
        for start in range(0, len(entries), _ANNULUS_ROWS)
    ]
    start_annulus = np.searchsorted(radii[_ANNULUS_ROWS::_ANNULUS_ROWS], query_radii)
    outward = [
        (annulus, start_annulus <= index) for index, annulus in enumerate(annuli)
    ]
    inward = [(annulus, ~outward_mask) for annulus, outward_mask in reversed(outward)]

    top_k = np.empty((3, 0), np.int64)
    for annulus, query_mask in outward + inward:
        inner_radius = radii[annulus][0]
        outer_radius = radii[annulus][-1]
        max_norm = norms[annulus].max()
        gaps = np.abs(query_radii - np.clip(query_radii, inner_radius, outer_radius))
        bounds = np.maximum(
            score_upper_bound(query_norms, max_norm, gaps, outer_radius), LOWEST_SCORE
        )
        active = np.flatnonzero(query_mask & (bounds >= thresholds))
        if len(active):
            scores = _inner_products(
                query_vectors[active],
                vectors[annulus],
                query_norms[active].max() * max_norm,
            )
            rows, columns = _select_candidates(
                scores, query_ids[active, None] != ids[annulus], thresholds[active], k
            )
            candidates = [active[rows], ids[annulus][columns], scores[rows, columns]]
            top_k = _update_top_k(np.hstack([top_k, candidates]), thresholds, k)
    query_indices, neighbors, scores = top_k
    return pa.table(
        [*queries.select(["query", "id"]).take(query_indices), neighbors, scores],
        RESULT_COLUMNS,
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, largest: float
) -> np.ndarray:
    if largest < _MAX_EXACT_DOUBLE:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, LOWEST_SCORE, HIGHEST_SCORE
    ).astype(np.int64)


def _select_candidates(
    scores: np.ndarray, mask: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return indices of scores selected by ``mask`` that are at least their row's threshold and k-th best score."""
    if scores.shape[1] > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(mask, scores, LOWEST_SCORE), -k, axis=1)[:, -k],
        )
    return np.nonzero(mask & (scores >= thresholds[:, None]))


def _update_top_k(candidates: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top k ``(query, id, score)`` columns and raise its threshold, in place, to the k-th score."""
    candidates = candidates[
        :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
    ]
    ranks = ranges(0, np.diff(run_offsets(candidates[0])))
    thresholds[candidates[0, ranks == k - 1]] = candidates[2, ranks == k - 1]
    return candidates[:, ranks < k]
