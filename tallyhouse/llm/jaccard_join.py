"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using T-occurrence search.

1. Each document is reduced to the posting lists that it shares with other documents
   (:mod:`tallyhouse.llm.inverted_lists`). Most documents have too little overlap and are pruned here.
2. The remaining candidates are partitioned into shards of bounded size, co-locating likely matches. Each shard
   is searched as a separate inverted index with DivideSkip (:mod:`tallyhouse.llm.shard_search`).
3. In the first pass, each document probes only its own shard, under two independent partitionings. These
   overlap at random, which connects nearly all of a large duplicate cluster in linear time.
4. In the second pass, each document probes every shard that may contain a match from another component.

Skipping pairs that are already connected does not change the components, so the links found span each component
but do not include every similar pair.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import utf8_bytes
from tallyhouse.llm.grouping import compute_components, look_up, materialize_like
from tallyhouse.llm.inverted_lists import build_document_profiles
from tallyhouse.llm.shard_search import ShardSearch
from tallyhouse.scratch import materialize

_MAX_BROADCAST_KEYS = 2_000_000


class JaccardJoin:
    """Similarity self-join that links documents with a Jaccard similarity of at least ``threshold``.

    Documents are compared as sets of ``shingle_words``-word shingles. Text is split on ASCII whitespace and A-Z
    is lowercased. A text shorter than ``shingle_words`` forms a single shingle. A null or blank text has no
    shingles and matches nothing. Rows with duplicate or null ids are compared as usual, and rows with the same
    id and text count as one document. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_entries: int = 1 << 16,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._documents = documents
        self._id_column = id_column
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._search = ShardSearch(self._threshold, shard_entries)

        ids = col(id_column)
        text = utf8_bytes(text_column)
        by_id = documents.groupBy(ids.alias("id")).agg(
            count("*").alias("n"), F.sum(length(text)).alias("bytes")
        )
        n_key_violations, text_bytes = by_id.agg(
            F.sum("n") - count("id"), zeroifnull(F.sum("bytes"))
        ).first()
        self._ids_are_keys = (
            not n_key_violations and dict(by_id.dtypes)["id"] == "bigint"
        )
        self._key = (ids if self._ids_are_keys else xxhash64(ids, text)).alias(
            "document"
        )

        texts = documents.select(self._key, text.alias("text"))
        self._profiles = materialize(
            build_document_profiles(texts, text_bytes, shingle_words, self._threshold),
            "profiles",
        )
        self._candidates = self._profiles.where(size("lists") > 0)
        self._components = self._connect()

    def groups(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        doc_sizes = self._with_ids(self._profiles.select("document", "size"))
        return doc_sizes.join(self._leaders(), "document", "left").select(
            col("id").alias(self._id_column),
            col("size").alias("n_shingles"),
            coalesce("leader_id", "id").alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping all columns of the row with the smallest id in each component."""
        duplicates = self._leaders().where("document != leader").select("document")
        duplicates = (
            broadcast(duplicates)
            if duplicates.count() <= _MAX_BROADCAST_KEYS
            else duplicates
        )
        deduped = self._documents.select(self._key, struct("*").alias("row")).join(
            duplicates, "document", "left_anti"
        )
        return (
            deduped if self._ids_are_keys else deduped.dropDuplicates(["document"])
        ).select("row.*")

    def link_counts(self) -> DataFrame:
        """Return each row's id and ``n_links``, the number of other documents similar to it.

        This runs a separate search that cannot skip connected pairs. Documents with identical profiles are
        searched only once, but the cost is quadratic in the size of a cluster of distinct near-duplicates.
        """
        unique_profiles = self._candidates.groupBy(
            "size", "lists", "weights", "reaches"
        ).agg(
            F.min("document").alias("document"),
            F.min("anchors").alias("anchors"),
            count("*").alias("copies"),
        )
        unique_profiles = materialize(unique_profiles, "twins")
        numerator, denominator = self._threshold.as_integer_ratio()
        overlap = aggregate(
            "weights", lit(0).cast("long"), lambda total, weight: total + weight
        )
        intra_links = when(
            overlap * (numerator + denominator) >= col("size") * 2 * numerator,
            col("copies") - 1,
        )
        n_links = (zeroifnull("links") + zeroifnull(intra_links)).alias("n_links")
        counts = unique_profiles.join(
            self._search.link_counts(unique_profiles), "document", "left"
        ).select("size", "lists", n_links)
        candidate_counts = look_up(self._candidates, counts, "size", "lists").select(
            "document", "n_links"
        )
        singletons = self._profiles.where(size("lists") == 0).select("document", lit(0))
        return self._with_ids(candidate_counts.union(singletons)).select(
            col("id").alias(self._id_column), "n_links"
        )

    def _with_ids(self, df: DataFrame) -> DataFrame:
        """Add the original ``id`` to rows keyed by ``document``, producing one row per matching input row."""
        if self._ids_are_keys:
            return df.withColumn("id", col("document"))
        return self._documents.select(col(self._id_column).alias("id"), self._key).join(
            df, "document"
        )

    def _leaders(self) -> DataFrame:
        """Map each linked ``document`` to its representative (``leader``, ``leader_id``). Null ids sort last."""
        if self._ids_are_keys:
            return self._components.selectExpr(
                "document", "component AS leader", "component AS leader_id"
            )
        members = materialize(self._with_ids(self._components).distinct(), "members")
        representative = F.min(
            struct(col("id").isNull().alias("unnamed"), "id", "document")
        ).alias("first")
        joined = look_up(
            members, members.groupBy("component").agg(representative), "component"
        )
        return joined.selectExpr(
            "document", "first.document AS leader", "first.id AS leader_id"
        )

    def _connect(self) -> DataFrame:
        """Label each linked ``document`` with the smallest document key in its connected ``component``."""
        initial = compute_components(
            self._search.links_within_shards(self._candidates)
        ).toDF("document", "component")
        component = coalesce("component", "document")
        members = self._candidates.join(initial, "document", "left").withColumn(
            "component", component
        )
        cross_links = self._search.links_between_components(
            materialize_like(members, self._profiles, "members")
        )
        if cross_links.count():
            return compute_components(initial.union(cross_links)).toDF(
                "document", "component"
            )
        return initial
