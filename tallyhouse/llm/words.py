"""Vectorised hashing of words and word shingles for batches of texts.

Texts are tokenised on ASCII whitespace, and only A-Z is lowercased. Hashes are 64-bit, so the probability of
a shingle collision between two 1,000-word texts is about 1 in 10^13.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import (
    RaggedArray,
    ranges,
    run_starts,
    prefix_sums,
    splitmix64,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_LANE_BYTES + 1)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the word start offsets in the flat byte buffer, grouped by text, and the length of each word."""
    in_word = ~is_ascii_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), lengths


def word_hashes(
    texts: RaggedArray, spans: tuple[RaggedArray, np.ndarray] | None = None
) -> RaggedArray:
    """Return each text's word hashes in order. Words are processed in 8-byte lanes."""
    starts, lengths = spans or word_spans(texts)
    lowercased = texts.values.tobytes().lower() + bytes(_LANE_BYTES)
    lane_view = np.ndarray(len(texts.values), "<u8", lowercased, strides=(1,))

    lanes_per_word = -(-lengths // _LANE_BYTES)
    lane_offsets = ranges(0, lanes_per_word) * _LANE_BYTES
    remaining_bytes = np.repeat(lengths, lanes_per_word) - lane_offsets
    lanes = lane_view[np.repeat(starts.values, lanes_per_word) + lane_offsets]
    lanes &= _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
    lane_hashes = splitmix64(
        lanes + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    return RaggedArray(
        np.add.reduceat(lane_hashes, prefix_sums(lanes_per_word)[:-1]), starts.offsets
    )


def shingle_sets(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words. A text with no words produces no shingles.
    """
    lengths = words.lengths
    padded_starts = prefix_sums(lengths + shingle_size - 1)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[ranges(padded_starts[:-1], lengths)] = words.values

    shingle_counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingle_starts = ranges(padded_starts[:-1], shingle_counts)
    hashes = padded[shingle_starts]
    for offset in range(1, shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset:][shingle_starts]
    shingles = RaggedArray.of_lengths(splitmix64(hashes).view(np.int64), shingle_counts)
    for row in shingles:
        row.sort()
    return shingles.where(run_starts(shingles.values, shingles.owners()))
