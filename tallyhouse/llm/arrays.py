"""NumPy utilities for code that runs inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View a binary column as rows of ``dtype`` values. The column must not contain nulls."""
        column = _combine_chunks(column.cast(pa.large_binary()))
        if not len(column):
            return cls.of_lengths(np.empty(0, dtype), [])
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """View a column of numeric lists as a ragged array. The column must not contain nulls."""
        column = _combine_chunks(column)
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @classmethod
    def concatenate(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which holds one integer per value."""
        return np.diff(prefix_sums(weights)[self.offsets])

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], prefix_sums(mask)[self.offsets])

    def slices(self, max_values: int) -> Iterator[RaggedArray]:
        """Yield chunks of whole rows with at most ``max_values`` values. An oversized row gets its own chunk."""
        start_row = 0
        while start_row < len(self):
            base = self.offsets[start_row]
            end_row = max(
                start_row + 1,
                np.searchsorted(self.offsets, base + max_values, "right") - 1,
            )
            yield RaggedArray(
                self.values[base : self.offsets[end_row]],
                self.offsets[start_row : end_row + 1] - base,
            )
            start_row = end_row

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20
) -> Iterator[RaggedArray]:
    """Yield a text column's bytes in chunks, to limit memory use regardless of Spark's batch size."""
    return RaggedArray.from_binary(column).slices(max_bytes)


def prefix_sums(values: ArrayLike) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading 0."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=totals[1:])
    return totals


def ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. The hash is collision-free for a given seed."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def release_free_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers, and the Arrow and libc allocators would otherwise each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
