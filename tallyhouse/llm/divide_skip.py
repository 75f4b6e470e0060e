"""T-occurrence search over a single shard's inverted index, using DivideSkip.

A query's posting lists are split into long and short lists. The short lists are merged with a heap, skipping
documents that cannot meet the occurrence threshold. Each remaining candidate is looked up in the long lists by
binary search (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
2008). This implementation is weighted: a list with weight w counts as w occurrences.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from tallyhouse.llm.arrays import RaggedArray

# The paper's coefficient for the cost of probing a posting list relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Sorted posting lists of zero-based document ids, built from each document's terms."""

    def __init__(self, documents: RaggedArray) -> None:
        self._size = len(documents)
        self._names, term_ids, lengths = np.unique(
            documents.values, return_inverse=True, return_counts=True
        )
        # Store all posting lists in one sorted array so binary searches can be vectorized across lists.
        self._postings = np.sort(term_ids * self._size + documents.owners())
        self._lists = RaggedArray.of_lengths(self._postings % self._size, lengths)
        self._lengths = lengths
        self._members = self._lists.values.tolist()

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        next_eligible: Callable[[int], int | None],
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(doc_id, weight)`` in id order for eligible documents whose matched weight meets ``threshold``.

        ``next_eligible`` returns the first eligible document id at or after the given id, or None.
        The eligible set may shrink as results are yielded.
        """
        term_ids = np.minimum(np.searchsorted(self._names, terms), len(self._names) - 1)
        matched = np.flatnonzero(self._names[term_ids] == terms)
        if weights[matched].sum() < threshold:
            return
        matched = matched[np.argsort(-self._lengths[term_ids[matched]], kind="stable")]
        term_ids = term_ids[matched]
        weights = weights[matched]

        max_long_weight = min(
            threshold / (_PROBE_COST * math.log2(self._lengths[term_ids[0]]) + 1),
            threshold - 1,
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        long_keys = term_ids[:n_long] * self._size
        long_weights = weights[:n_long]
        short_threshold = threshold - int(long_weights.sum())
        for doc_id, weight in self._merge_skip(
            term_ids[n_long:], weights[n_long:], short_threshold, next_eligible
        ):
            keys = long_keys + doc_id
            found = (
                self._postings.take(np.searchsorted(self._postings, keys), mode="clip")
                == keys
            )
            weight += int(long_weights @ found)
            if weight >= threshold:
                yield doc_id, weight

    def _merge_skip(
        self,
        term_ids: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        next_eligible: Callable[[int], int | None],
    ) -> Iterator[tuple[int, int]]:
        doc_ids = self._members
        offsets = self._lists.offsets
        cursors = zip(
            offsets[term_ids].tolist(),
            offsets[term_ids + 1].tolist(),
            weights.tolist(),
            strict=True,
        )
        heap = [(doc_ids[pos], pos, end, weight) for pos, end, weight in cursors]
        heapify(heap)
        candidate = next_eligible(0)
        while candidate is not None:
            # The pivot is the document where the popped weight reaches the threshold. No earlier one can match.
            popped, total_weight, pivot = [], 0, None
            while heap and (total_weight < threshold or heap[0][0] == pivot):
                popped.append(heappop(heap))
                pivot = popped[-1][0]
                total_weight = total_weight + popped[-1][3]
            if total_weight < threshold:
                return
            candidate = next_eligible(max(pivot, candidate))
            if popped[0][0] == candidate:
                yield candidate, total_weight
                candidate = next_eligible(candidate + 1)
            if candidate is not None:
                for _, pos, end, weight in popped:
                    if (pos := bisect_left(doc_ids, candidate, pos, end)) < end:
                        heappush(heap, (doc_ids[pos], pos, end, weight))
