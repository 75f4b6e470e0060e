"""Geometry for the subspace pigeonhole join: vector quantization, coordinate blocks and per-block range joins.

Vectors are rotated and quantized to small integer codes, so every task computes identical distances with no
rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from tallyhouse.llm.arrays import ranges

# L2 norm of a code. Keeps squared distances below 2^24, the limit for exact integers in float32.
_SCALE = 1024
_LEAF_ROWS = 128


class Subspaces:
    """Coordinate blocks for a given vector width, each with its share of the squared-distance budget."""

    def __init__(
        self, width: int, min_cosine: float, block_width: int, seed: int
    ) -> None:
        self._width = width
        self._seed = seed
        self.blocks = [
            slice(start, min(start + block_width, width))
            for start in range(0, width, block_width)
        ]
        # Allow for quantization error, which is at most 1 per coordinate of a difference vector.
        radius = _SCALE * math.sqrt(2 - 2 * min_cosine) + math.sqrt(width)
        self.budgets = [
            math.ceil(radius**2 * (block.stop - block.start) / width)
            for block in self.blocks
        ]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors. The seeded random rotation spreads differences evenly over blocks."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self._seed).standard_normal(
                (self._width, self._width)
            )
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(_SCALE * unit_vectors @ rotation).astype(np.int16)

    def cells(
        self, codes: np.ndarray, block: int, grid_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign codes to a block's grid of ``2^grid_depth`` equiprobable cells.

        Returns row indices, cell ids and flags marking each code's home cell, the one that contains it. A code is
        also replicated to every higher-numbered cell within its distance budget, so two codes that are close in
        this block share exactly one cell that is the home cell of at least one of them.
        """
        points = codes[:, self.blocks[block]].astype(np.int64)
        budget = self.budgets[block]
        rows = np.arange(len(points))
        home_cells, cells, sq_distances = (
            np.zeros(len(points), np.int64) for _ in range(3)
        )
        for axis, values in enumerate(points.T):
            n_bins = 2 ** len(range(axis, grid_depth, points.shape[1]))
            quantile = NormalDist(0, _SCALE / math.sqrt(self._width)).inv_cdf
            splits = np.array(
                [round(quantile(i / n_bins)) for i in range(1, n_bins)], np.int64
            )
            lower = np.append(-2 * _SCALE, splits)
            upper = np.append(splits, 2 * _SCALE)
            home_cells = home_cells * n_bins + np.searchsorted(splits, values, "right")

            slack = np.sqrt(budget - sq_distances)
            min_bin, max_bin = (
                np.searchsorted(splits, values[rows] + sign * slack, "right")
                for sign in (-1, 1)
            )
            bins = ranges(min_bin, max_bin - min_bin + 1)
            rows, cells, sq_distances = (
                np.repeat(col, max_bin - min_bin + 1)
                for col in (rows, cells, sq_distances)
            )
            gaps = values[rows] - np.clip(values[rows], lower[bins], upper[bins])
            cells, sq_distances = cells * n_bins + bins, np.minimum(
                sq_distances + gaps**2, budget
            )
        mask = cells >= home_cells[rows]
        return rows[mask], cells[mask], (cells == home_cells[rows])[mask]


def range_join(
    points: np.ndarray, build_rows: np.ndarray, probe_rows: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (build, probe) row indices into ``points`` whose squared distance is at most ``budget``.

    The build side is split in half recursively along its widest axis. At each step, probe rows that are too far
    from its bounding box are pruned.
    """
    if not len(build_rows):
        return
    low = points[build_rows].min(axis=0)
    high = points[build_rows].max(axis=0)
    probe_rows = probe_rows[
        squared_norms(points[probe_rows] - np.clip(points[probe_rows], low, high))
        <= budget
    ]
    if len(probe_rows) and len(build_rows) > _LEAF_ROWS:
        for half in np.array_split(
            build_rows[np.argsort(points[build_rows, np.argmax(high - low)])], 2
        ):
            yield from range_join(points, half, probe_rows, budget)
    elif len(probe_rows):
        scores = points[build_rows] @ points[probe_rows].T
        scores -= squared_norms(points[probe_rows]) / 2
        matches = np.flatnonzero(
            scores >= (squared_norms(points[build_rows])[:, None] - budget) / 2
        )
        yield build_rows[matches // len(probe_rows)], probe_rows[
            matches % len(probe_rows)
        ]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
