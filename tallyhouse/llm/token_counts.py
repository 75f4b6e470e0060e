"""Token counts under a byte-level BPE vocabulary, by rank-synchronous array merging.

The pre-tokens of a batch lie end to end in one array of symbols. In each step every pre-token merges all
occurrences of its own lowest-ranked pair, so one set of array operations advances thousands of them.
Pre-tokens with nothing left to merge leave the array, and the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from tallyhouse.llm.arrays import (
    RaggedArray,
    ranges,
    run_offsets,
    run_starts,
    prefix_sums,
    iter_text_slices,
)
from tallyhouse.llm.columns import utf8_bytes
from tallyhouse.llm.tokenization import (
    TOKEN_ID_DTYPE,
    TOKENIZER_SLICE_BYTES,
    ChunkCache,
    Vocabulary,
    estimate_tokenizer_tasks,
)


def with_token_counts(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``n_tokens`` columns for each full text, without a shuffle.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token inside a text
    counts as one token. Null and empty texts count as 0, and duplicate rows are each counted.
    """
    merger = BpeMerger(vocabulary)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(merger.tokenize)
        for batch in batches:
            for texts in iter_text_slices(batch, TOKENIZER_SLICE_BYTES):
                yield pa.array(cache.counts(texts))

    text = utf8_bytes(text_column)
    counts = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": count_tokens(text),
    }
    return documents.coalesce(estimate_tokenizer_tasks(documents)).withColumns(counts)


class BpeMerger:
    """The merge rules of a byte-level BPE vocabulary, as arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        definition = json.loads(vocabulary.definition)
        if not (vocabulary.is_wordwise and _is_plain_byte_bpe(definition)):
            raise ValueError(
                "array merging needs a byte-level BPE vocabulary without a normalizer or affixes"
            )
        ids = definition["model"]["vocab"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in definition["model"]["merges"]
        ]
        left, right, self._merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in rules], np.int64
        ).T
        self._pairs, self._pair_ranks = np.unique(left << 32 | right, return_index=True)
        self._no_rank = len(rules)

        char_ids = {
            ord(token): token_id for token, token_id in ids.items() if len(token) == 1
        }
        self._letter_ids = np.zeros(max(char_ids) + 1, np.int64)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        self._joinable = np.zeros((len(self._letter_ids),) * 2, bool)
        for left_token, right_token in rules:
            self._joinable[ord(left_token[-1]), ord(right_token[0])] = True
        self._splitter = vocabulary.tokenizer().pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def tokenize(self, texts: list[str]) -> RaggedArray:
        """Return the token ids of each text after applying all merges."""
        pretokens = []
        specials_by_index = {}
        offsets = [0]
        for text in texts:
            for part in self._specials.split(text):
                if part in self._special_ids:
                    specials_by_index[len(pretokens)] = self._special_ids[part]
                    pretokens.append("\0")
                else:
                    pretokens.extend(
                        pretoken
                        for pretoken, _ in self._splitter.pre_tokenize_str(part)
                    )
            offsets.append(len(pretokens))
        code_points = np.frombuffer("".join(pretokens).encode("utf-32-le"), "<u4")
        symbols = RaggedArray.of_lengths(
            self._letter_ids[code_points], [*map(len, pretokens)]
        )
        symbols.values[symbols.offsets[list(specials_by_index)]] = list(
            specials_by_index.values()
        )

        # Split pre-tokens between characters that no rule can merge, so very long ones need few iterations.
        starts = run_starts(symbols.owners())
        starts[1:] |= ~self._joinable[code_points[:-1], code_points[1:]]
        tokens = symbols.where(self._merge(symbols.values, np.cumsum(starts)))
        return RaggedArray(
            tokens.values.astype(TOKEN_ID_DTYPE), tokens.offsets[offsets]
        )

    def _merge(self, symbols: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Merge the symbols within each group in place and return a mask of the symbols to keep.

        ``ranks`` holds the rank of the pair starting at each active symbol.
        """
        keep_mask = np.ones(len(symbols), bool)
        active = np.arange(len(symbols))
        ranks = self._ranks(symbols, group_ids, active, active)
        while len(active):
            group_offsets = run_offsets(group_ids[active])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, group_offsets[:-1]), np.diff(group_offsets)
            )
            still_active = min_ranks != self._no_rank
            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(still_active & (ranks == min_ranks))
            )

            symbols[active[to_merge]] = self._merged[ranks[to_merge]]
            keep_mask[active[to_merge + 1]] = still_active[to_merge + 1] = False
            merged = prefix_sums(still_active)[to_merge]
            active = active[still_active]
            ranks = ranks[still_active]
            changed = np.concatenate([merged[merged > 0] - 1, merged])
            ranks[changed] = self._ranks(symbols, group_ids, active, changed)
        return keep_mask

    def _ranks(
        self,
        symbols: np.ndarray,
        group_ids: np.ndarray,
        active: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs starting at the given indices into ``active``."""
        left = active[indices]
        right = active.take(indices + 1, mode="clip")
        pairs = symbols[left] << 32 | symbols[right]
        pair_indices = np.minimum(
            np.searchsorted(self._pairs, pairs), len(self._pairs) - 1
        )
        has_rule = (
            (self._pairs[pair_indices] == pairs)
            & (left != right)
            & (group_ids[left] == group_ids[right])
        )
        return np.where(has_rule, self._pair_ranks[pair_indices], self._no_rank)


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
    runs = run_offsets(indices - np.arange(len(indices)))
    return indices[ranges(0, np.diff(runs)) % 2 == 0]


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    return (
        model["type"] == "BPE"
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
        and not definition["normalizer"]
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
            )
        )
    )
