"""Plan sequence packing from a histogram of piece lengths, using exact-complement hashing.

Sums of one, two and three available lengths are stored in tables indexed by sum, so a single lookup shows whether
a gap can be filled exactly. Each combination that fills a sequence is repeated as often as the counts allow.
The remaining pieces are packed with best-fit decreasing. The running time depends only on the capacity, not
on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences for each pattern of lengths, using every piece exactly once."""
    inventory = _PieceInventory(counts, capacity)
    plan = Counter()
    residuals = {}
    lengths_desc = sorted(counts, reverse=True)

    # Pairing two pieces that exactly fill a sequence is always optimal, so allocate those pairs first.
    for length in lengths_desc:
        pair = (length, capacity - length)
        if repeats := inventory.take_all(pair):
            plan[pair] = repeats
    for length in lengths_desc:
        while inventory.counts[length]:
            if pattern := inventory.exact_pattern(length):
                plan[pattern] += inventory.take_all(pattern)
            else:
                residuals[length] = inventory.take_all((length,))
    return plan + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Assign each piece, longest first, to the tightest-fitting sequence. Identical sequences are updated in bulk."""
    by_gap: dict[int, Counter[Pattern]] = {
        capacity: Counter({(): sum(counts.values())})
    }
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            gap = min(gap for gap in by_gap if gap >= length)
            pattern, n_sequences = by_gap[gap].popitem()
            per_sequence = min(gap // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            n_remaining -= n_filled * per_sequence
            by_gap.setdefault(gap - per_sequence * length, Counter())[
                pattern + (length,) * per_sequence
            ] += n_filled
            if n_filled < n_sequences:
                by_gap[gap][pattern] = n_sequences - n_filled
            if not by_gap[gap]:
                del by_gap[gap]
    return Counter(
        {
            pattern: count
            for patterns in by_gap.values()
            for pattern, count in patterns.items()
            if pattern
        }
    )


class _PieceInventory:
    """Counts of unassigned pieces by length, with lookup tables of the sums that those lengths can form."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        # _ways[k, s] is the number of combinations of k available lengths, with repetition, that sum to s.
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for n_pieces in (1, 2, 3):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]

    def take_all(self, pattern: Pattern) -> int:
        """Consume as many repeats of a pattern as the counts allow, and return the number of repeats."""
        required = Counter(pattern)
        repeats = int(
            min(self.counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.counts[length] -= repeats * count
            if repeats and not self.counts[length]:
                for n_pieces in (3, 2, 1):
                    self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]
        return repeats

    def exact_pattern(self, first_length: int) -> Pattern | None:
        """Return a pattern that starts with ``first_length`` and exactly fills a sequence, or None if none is found.

        Greedily add the longest piece that fits until at most three pieces can fill the remaining gap.
        """
        available = self.counts.copy()
        pattern = []
        gap = self.capacity
        length = first_length
        while True:
            pattern.append(length)
            available[length] -= 1
            gap -= length
            for n_pieces in range(4):
                if (
                    complement := self._complement(gap, n_pieces, available)
                ) is not None:
                    return (*pattern, *complement)
            candidates = np.flatnonzero(available[:gap])
            candidates = candidates[candidates <= gap - candidates[:1]]
            if not len(candidates):
                return None
            length = int(candidates[-1])

    def _complement(
        self, gap: int, n_pieces: int, available: np.ndarray
    ) -> Pattern | None:
        """Return the lengths of ``n_pieces`` available pieces that sum to ``gap``, or None if there are none.

        Maximize the shortest length, to save short pieces for later gaps.
        """
        if not self._ways[n_pieces, gap]:
            return None
        if not n_pieces:
            return ()
        shortest = np.arange(gap // n_pieces, 0, -1)
        for length in shortest[
            (available[shortest] > 0) & (self._ways[n_pieces - 1, gap - shortest] > 0)
        ].tolist():
            available[length] -= 1
            rest = self._complement(gap - length, n_pieces - 1, available)
            available[length] += 1
            if rest is not None:
                return (*rest, length)
        return None
