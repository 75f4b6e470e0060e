"""Build the posting list memberships of each document, using two shuffles of packed integers.

A shingle's posting list (inverted list) holds the documents that contain it. A single-document list cannot
contribute to an overlap, so it only counts toward that document's size. Shingles with identical lists, such as
those of a shared passage, are merged into one list whose *weight* is the number of shingles. This losslessly
reduces each document to a few lists.

Very common shingles, identified up front by sampling, are never grouped by shingle: they are partitioned by
document, each as a separate list. The sample therefore affects where work is done, but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tallyhouse.llm.arrays import (
    RaggedArray,
    release_free_memory,
    run_offsets,
    run_starts,
    prefix_sums,
    splitmix64,
    iter_text_slices,
)
from tallyhouse.llm.words import shingle_sets, word_hashes
from tallyhouse.operators.frames import get_shuffle_partitions

_PROFILE_FIELDS = "document long, size long, anchors array<long>, lists array<long>, weights array<long>, reaches array<long>"
_NUM_ANCHORS = 2

_POSTINGS, _COMMON_POSTINGS, _SIZES = range(3)
_TEXT_BYTES_PER_BUCKET = 12 << 20
_TEXT_BYTES_PER_BLOCK = 4 << 20

_SAMPLING_MODULUS = 64
_COMMON_SHINGLE_MIN_COUNT = 8
_MAX_COMMON_SHINGLES = 1 << 20
# The minimum count for a common shingle grows by one per this many bytes of text, which bounds how many qualify.
_TEXT_BYTES_PER_OCCURRENCE = 16 << 30


def build_document_profiles(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one profile per distinct ``document`` in ``texts``, whose ``text`` column totals ``text_bytes``.

    ``size`` is the document's shingle count. If it shares enough shingles to possibly meet the threshold,
    ``lists`` and ``weights`` hold the ids and weights of its posting lists, shortest first in a globally
    consistent order. The first list that two similar documents share is always in their prefixes (prefix
    filtering). For each prefix list, ``reaches`` holds the largest document size that the remaining weight
    could still match. ``anchors`` are MinHashes of the lists.
    """
    num_partitions = get_shuffle_partitions(texts)
    buckets = num_partitions * (
        1 + text_bytes // (_TEXT_BYTES_PER_BUCKET * num_partitions)
    )
    common = texts.sparkSession.sparkContext.broadcast(
        _estimate_common_shingles(texts, text_bytes, width)
    )
    postings = texts.mapInArrow(
        partial(_emit_postings, width, buckets, common),
        "bucket int, documents binary, values binary, kind byte",
    )
    memberships = (
        postings.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _invert_postings(blocks, buckets, common.value),
            "bucket int, documents binary, lengths binary, lists binary, weights binary",
        )
    )
    by_document = memberships.repartitionById(num_partitions, "bucket").groupBy(
        "bucket"
    )
    return by_document.applyInArrow(
        lambda blocks: _profiles(blocks, threshold), _PROFILE_FIELDS
    )


def _estimate_common_shingles(
    texts: DataFrame, text_bytes: int, width: int
) -> pa.Table:
    """Return a bounded set of frequent ``shingle`` values from a sample, each with its estimated list ``length``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    {"shingle": shingle_sets(word_hashes(chunk), width).values}
                )

    return (
        texts.where(pmod(xxhash64("document"), lit(_SAMPLING_MODULUS)) == 0)
        .mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .where(
            col("count")
            >= _COMMON_SHINGLE_MIN_COUNT + text_bytes // _TEXT_BYTES_PER_OCCURRENCE
        )
        .orderBy(desc("count"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
        .select("shingle", (col("count") * _SAMPLING_MODULUS).alias("length"))
        .toArrow()
    )


def _emit_postings(
    width: int, buckets: int, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket regular postings by shingle, and common-shingle postings and document sizes by document."""
    release_free_memory()
    for batch in batches:
        remaining_ids = batch["document"].to_numpy()
        for texts in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BLOCK):
            documents, remaining_ids = np.split(remaining_ids, [len(texts)])
            sets = RaggedArray.concatenate(
                [
                    shingle_sets(word_hashes(chunk), width)
                    for chunk in texts.slices(1 << 18)
                ]
            )
            posting_docs = np.repeat(documents, sets.lengths)
            shingles = sets.values
            is_common = pc.is_in(shingles, common.value["shingle"]).to_numpy(
                zero_copy_only=False
            )
            for kind, doc_ids, values in (
                (_POSTINGS, posting_docs[~is_common], shingles[~is_common]),
                (_COMMON_POSTINGS, posting_docs[is_common], shingles[is_common]),
                (_SIZES, documents, sets.lengths),
            ):
                blocks = _pack_buckets(
                    values if kind == _POSTINGS else doc_ids,
                    buckets,
                    documents=doc_ids,
                    values=values,
                )
                yield blocks.append_column(
                    "kind", pa.array(np.full(len(blocks), kind, np.int8))
                )


def _invert_postings(blocks: pa.Table, buckets: int, common: pa.Table) -> pa.Table:
    """Emit the length, id and weight of each document's lists. Document size is encoded as a list of length 0."""

    def unpack_kind(kind: int) -> list[np.ndarray]:
        return _unpack_buckets(
            blocks.filter(pc.field("kind") == kind), "documents", "values"
        )

    shared = _find_shared_posting_lists(*unpack_kind(_POSTINGS))
    shingles, doc_ids = _distinct_pairs(*reversed(unpack_kind(_COMMON_POSTINGS)))
    est_lengths = (
        common["length"].take(pc.index_in(shingles, common["shingle"])).to_numpy()
    )
    size_docs, sizes = _distinct_pairs(*unpack_kind(_SIZES))
    documents, lengths, lists, weights = np.hstack(
        [
            shared,
            [doc_ids, est_lengths, shingles, np.ones_like(doc_ids)],
            [size_docs, 0 * size_docs, 0 * size_docs, sizes],
        ]
    )
    return pa.table(
        _pack_buckets(
            documents,
            buckets,
            documents=documents,
            lengths=lengths,
            lists=lists,
            weights=weights,
        )
    )


def _find_shared_posting_lists(
    documents: np.ndarray, shingles: np.ndarray
) -> list[np.ndarray]:
    """Return the members of each distinct multi-document posting list, with the list's length, id and weight."""
    order = np.argsort(shingles)
    is_first = run_starts(shingles[order])
    repeated = order[~(is_first & np.roll(is_first, -1))]
    shingles, documents = _distinct_pairs(shingles[repeated], documents[repeated])

    members = RaggedArray(documents, run_offsets(shingles))
    list_ids = np.add.reduceat(
        splitmix64(documents, seed=1), members.offsets[:-1]
    ).view(np.int64)
    list_ids, first_indices, weights = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    members = members.take(first_indices)
    return [
        members.values,
        *(
            np.repeat(values, members.lengths)
            for values in (members.lengths, list_ids, weights)
        ),
    ]


def _profiles(blocks: pa.Table, threshold: Fraction) -> pa.Table:
    columns = _unpack_buckets(blocks, "documents", "lengths", "lists", "weights")
    order = np.lexsort(columns[2::-1])
    documents, lengths, lists, weights = (column[order] for column in columns)
    group_starts = run_offsets(documents, lengths, lists)[:-1]
    weights, is_list = np.add.reduceat(weights, group_starts), lengths[group_starts] > 0
    documents, lists = documents[group_starts], lists[group_starts]

    entries = RaggedArray(np.arange(len(group_starts)), run_offsets(documents))
    sizes = weights[~is_list]
    doc_indices = entries.owners()
    cumulative_weights = prefix_sums(weights)
    suffix_weights = (
        cumulative_weights[entries.offsets[1:]][doc_indices] - cumulative_weights[:-1]
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefix_entries = entries.where(
        is_list & (denominator * suffix_weights >= numerator * sizes[doc_indices])
    )
    max_match_sizes = (numerator + denominator) * suffix_weights // numerator - sizes[
        doc_indices
    ]
    candidate_entries = entries.where(
        is_list & (prefix_entries.lengths > 0)[doc_indices]
    )

    def compute_minhashes(seed: int) -> np.ndarray:
        """Compute a weighted MinHash per document by exponential sampling. Similar documents usually collide."""
        hashes = splitmix64(lists, seed)
        samples = np.where(
            is_list, -np.log((hashes + 0.5) / 2.0**64) / np.maximum(weights, 1), np.inf
        )
        return hashes[np.lexsort((samples, doc_indices))[entries.offsets[:-1]]].view(
            np.int64
        )

    anchors = np.column_stack([compute_minhashes(seed) for seed in range(_NUM_ANCHORS)])
    return pa.table(
        {
            "document": documents[~is_list],
            "size": sizes,
            "anchors": RaggedArray.of_lengths(
                anchors.ravel(), [_NUM_ANCHORS] * len(anchors)
            ).to_lists(),
            "lists": RaggedArray(
                lists[candidate_entries.values], candidate_entries.offsets
            ).to_lists(),
            "weights": RaggedArray(
                weights[candidate_entries.values], candidate_entries.offsets
            ).to_lists(),
            "reaches": RaggedArray(
                max_match_sizes[prefix_entries.values], prefix_entries.offsets
            ).to_lists(),
        }
    )


def _pack_buckets(
    keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition integer columns by key into one row per bucket, packing each column as a binary value."""
    bucket = (splitmix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])
    packed = {
        name: RaggedArray(column[order], offsets).to_binary()
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack_buckets(blocks: pa.Table, *column_names: str) -> list[np.ndarray]:
    return [
        RaggedArray.from_binary(blocks[name], np.int64).values for name in column_names
    ]


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((minor, major))
    order = order[run_starts(major[order], minor[order])]
    return major[order], minor[order]
