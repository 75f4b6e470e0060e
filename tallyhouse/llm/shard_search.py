"""Partition document profiles into shards of bounded size and route each document to the shards it must search.

Profiles come from :mod:`tallyhouse.llm.inverted_lists`. Each shard has its own inverted index, which is
searched with DivideSkip (:mod:`tallyhouse.llm.divide_skip`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    max_by,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import RaggedArray, run_offsets, prefix_sums
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.grouping import look_up, materialize_like, cogroup_shards
from tallyhouse.scratch import materialize

# Per-document overhead, added to the document's list count when sizing shards.
_DOCUMENT_ENTRIES = 64
_EDGE_FIELDS = "one long, other long"

Query = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShardSearch:
    """Finds pairs with similarity of at least ``threshold``, in shards of about ``shard_entries`` list entries."""

    threshold: Fraction
    shard_entries: int

    def links_within_shards(self, profiles: DataFrame) -> DataFrame:
        """Assign each document to a shard once per anchor, self-join each shard, and materialize the edges."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in self._shards(batches):
                yield from self._link(shard, shard).to_batches()

        anchor = explode("anchors").alias("anchor")
        exploded = profiles.select(
            col("document").alias("component"), "size", "lists", "weights", anchor
        )
        ordered = _range_partition_and_sort(
            exploded, "anchor", xxhash64("anchor", "component")
        )
        return materialize(ordered.mapInArrow(search_partition, _EDGE_FIELDS), "links")

    def links_between_components(self, members: DataFrame) -> DataFrame:
        """Return materialized edges that connect all similar documents not yet in the same ``component``."""
        largest_component = max_by("component", "members")
        return materialize(
            self._visit(members, largest_component, self._link, _EDGE_FIELDS), "links"
        )

    def link_counts(self, profiles: DataFrame) -> DataFrame:
        """For each ``document`` with matches, return the total ``copies`` of those matches as ``links``."""
        members = profiles.withColumn("component", col("document"))
        counts = self._visit(
            members, F.max("component"), self._count, "document long, links long"
        )
        return counts.groupBy("document").agg(F.sum("links").alias("links"))

    def _visit(
        self,
        members: DataFrame,
        pinned_component: Column,
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup every similar pair of documents from different components and apply ``search_fn``.

        ``pinned_component`` selects the component in each inverted list that is not routed to other shards.
        """

        def assign_shard_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard in enumerate(
                self._shards(batches), TaskContext.get().partitionId() << 32
            ):
                yield from shard.append_column(
                    "shard", pa.repeat(shard_id, len(shard))
                ).to_batches()

        ordered = _range_partition_and_sort(
            members, col("anchors")[0], "component", "document"
        ).drop("anchors")
        sharded = ordered.mapInArrow(
            assign_shard_ids, StructType([*ordered.schema]).add("shard", "long")
        )
        members = materialize(sharded, "shards")
        routes = members.join(
            _route_to_shards(members, pinned_component), ["shard", "component"]
        )
        routes = materialize_like(
            routes.selectExpr("document", "target AS shard"), members, "visits"
        )
        indexed_docs = members.drop("reaches")
        probes_per_call = max(1, self.shard_entries // _DOCUMENT_ENTRIES // 2)
        return cogroup_shards(
            indexed_docs,
            indexed_docs.drop("shard"),
            routes,
            search_fn,
            schema,
            probes_per_call,
        )

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Split a partition's documents into shards, preserving their order."""

        def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
            offsets = np.zeros(1, np.int64)
            for batch in batches:
                offsets = offsets[-1] + prefix_sums(
                    batch["lists"].value_lengths().to_numpy() + _DOCUMENT_ENTRIES
                )
                shard_ids = offsets[:-1] // self.shard_entries
                for start, end in pairwise(run_offsets(shard_ids)):
                    yield shard_ids[start], batch[start:end]

        for _, slices in groupby(iter_shard_slices(), key=lambda item: item[0]):
            yield pa.Table.from_batches(rows for _, rows in slices)

    def _link(self, indexed_docs: pa.Table, probe_docs: pa.Table) -> pa.Table:
        """Return one edge per component merge, skipping the remaining documents of a merged component."""
        index = _ShardIndex(indexed_docs, self.threshold)
        edges = []
        components = np.concatenate(
            [indexed_docs["component"], probe_docs["component"]]
        )
        indexed_components = components[: len(indexed_docs)]
        for probe_idx, query in enumerate(
            _iter_queries(probe_docs), start=len(indexed_docs)
        ):
            is_candidate = indexed_components != components[probe_idx]
            for match_idx in index.similar_to(query, is_candidate):
                src = components[probe_idx]
                dst = components[match_idx]
                edges.append((src, dst))
                components[components == src] = dst
                is_candidate &= indexed_components != dst
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["one", "other"])

    def _count(self, indexed_docs: pa.Table, probe_docs: pa.Table) -> pa.Table:
        """Count matches per document. Each pair is counted for both sides when the probe has the smaller id."""
        index = _ShardIndex(indexed_docs, self.threshold)
        combined = pa.concat_tables([indexed_docs, probe_docs])
        doc_ids = combined["document"].to_numpy()
        copies = combined["copies"].to_numpy()
        match_counts = np.zeros(len(combined), np.int64)
        for probe_idx, query in enumerate(
            _iter_queries(probe_docs), start=len(indexed_docs)
        ):
            matches = [
                *index.similar_to(
                    query, doc_ids[: len(indexed_docs)] > doc_ids[probe_idx]
                )
            ]
            match_counts[matches] += copies[probe_idx]
            match_counts[probe_idx] = copies[matches].sum()
        return pa.table({"document": doc_ids, "links": match_counts}).filter(
            match_counts > 0
        )


class _ShardIndex:
    """An inverted index over one shard's documents, identified by zero-based row index."""

    def __init__(self, documents: pa.Table, threshold: Fraction) -> None:
        weights = RaggedArray.from_lists(documents["weights"])
        self._index = InvertedIndex(RaggedArray.from_lists(documents["lists"]))
        self._sizes = documents["size"].to_numpy()
        self._shared = weights.sums(weights.values)
        self._overlap_share = threshold / (1 + threshold)

    def similar_to(self, query: Query, is_candidate: np.ndarray) -> Iterator[int]:
        """Yield candidates that meet the minimum overlap. Callers may narrow ``is_candidate`` while iterating."""
        size, lists, weights = query
        min_overlap = -(
            -(self._sizes + size)
            * self._overlap_share.numerator
            // self._overlap_share.denominator
        )
        is_candidate &= min_overlap <= np.minimum(self._shared, weights.sum())

        def find_next_candidate(start: int) -> int | None:
            offset = (
                int(is_candidate[start:].argmax())
                if start < len(is_candidate)
                else None
            )
            return (
                start + offset
                if offset is not None and is_candidate[start + offset]
                else None
            )

        if is_candidate.any():
            hits = self._index.search(
                lists,
                weights,
                int(min_overlap[is_candidate].min()),
                find_next_candidate,
            )
            yield from (
                doc_idx for doc_idx, overlap in hits if overlap >= min_overlap[doc_idx]
            )


def _iter_queries(probe_docs: pa.Table) -> Iterator[Query]:
    lists = RaggedArray.from_lists(probe_docs["lists"])
    weights = RaggedArray.from_lists(probe_docs["weights"])
    return zip(probe_docs["size"].to_pylist(), lists, weights, strict=True)


def _range_partition_and_sort(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _route_to_shards(members: DataFrame, pinned_component: Column) -> DataFrame:
    """Return the ``target`` shards that all documents in each (``shard``, ``component``) group must probe.

    When two components share a prefix list, the unpinned one probes the pinned one. If neither is pinned, the one
    with the smaller id probes the other. Lists are pre-aggregated by shard and component, so even a list that
    contains a third of all documents produces few rows.
    """
    prefixes = members.select(
        "shard",
        "component",
        "size",
        "lists",
        posexplode("reaches").alias("place", "reach"),
    )
    list_stats = prefixes.groupBy(
        col("lists")[col("place")].alias("list"), "shard", "component"
    ).agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    list_stats = materialize_like(list_stats, members, "cells")
    spans_components = (F.min("component") < F.max("component")).alias("is_divided")
    shared_lists = (
        list_stats.groupBy("list")
        .agg(pinned_component.alias("staying"), spans_components)
        .where("is_divided")
    )
    rank = struct((col("component") == col("staying")).alias("stays"), "component")
    ranked = look_up(
        list_stats, materialize_like(shared_lists, list_stats, "lists"), "list"
    ).withColumn("rank", rank)

    targets = ranked.groupBy("list", col("shard").alias("target")).agg(
        F.max("rank").alias("host_rank"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    return (
        ranked.where(~col("rank.stays"))
        .join(targets, "list")
        .where("rank < host_rank AND host_size <= reach AND size <= host_reach")
        .select("shard", "component", "target")
        .distinct()
    )
