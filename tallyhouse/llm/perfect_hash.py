"""Minimal perfect hashing for 64-bit keys, using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and colliding keys
are rehashed into a smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it
(Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, prefix_sums, splitmix64

_WORD_BITS = 64
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps each of the n keys it was built from to a unique slot in ``[0, n)``, in 1.6 probes on average."""

    def __init__(self, levels: RaggedArray) -> None:
        self.levels = levels
        self._bits_before = prefix_sums(np.bitwise_count(levels.values))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, keys = [], np.unique(keys)
        while len(keys):
            n_words = -(-_BITS_PER_KEY * len(keys) // _WORD_BITS)
            positions = _hash_to_bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=n_words * _WORD_BITS) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            RaggedArray.of_lengths(
                np.concatenate([np.empty(0, "<u8"), *levels]), [*map(len, levels)]
            )
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so verify with a fingerprint."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            word, bit = np.divmod(
                _hash_to_bit_positions(keys[unresolved], level, len(words)), _WORD_BITS
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = words[word] & mask != 0
            ranks = self._bits_before[
                self.levels.offsets[level] + word
            ] + np.bitwise_count(words[word] & (mask - 1))
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            if not len(unresolved):
                break
        return slots


def _hash_to_bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(n_words * _WORD_BITS)).astype(np.int64)
