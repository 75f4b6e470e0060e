"""Exact top-k search by integer inner product, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and the sorted keys are split into
segments of bounded size (based on Jagadish, Ooi, Tan, Yu and Zhang, "iDistance", 2005). A query first searches
its home segment, the one closest to its own key, and uses the k-th best score there as a lower bound. It then
searches only the segments whose upper bound is at least that score (:mod:`tallyhouse.llm.annuli`). Queries are
shuffled, never broadcast, so the query set can be as large as the index. Clustering in the data affects how many
segments are pruned, but never the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.llm.annuli import (
    LOWEST_SCORE,
    RESULT_COLUMNS,
    padded,
    score_upper_bound,
    search_segment,
)
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.columns import is_finite_vector, integer_divide
from tallyhouse.llm.grouping import bounded_sample, look_up, cogroup_shards
from tallyhouse.operators.skew import RunningAggregate, with_running_aggregates_by_range
from tallyhouse.scratch import materialize

_LLOYD_STEPS = 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to 64 bits, or null if any is null or non-finite."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors with integer ids.

    Rows with a null id, vector or component are dropped from both the index and the queries. Shorter vectors are
    zero-padded. Scores saturate at the 64-bit limits. Duplicate rows are treated as separate candidates and
    separate queries.
    """

    pivots: np.ndarray
    entries: DataFrame
    segments: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        segment_rows: int = 4096,
        max_pivots: int = 256,
        sample_rows: int = 16_384,
    ) -> PivotIndex:
        """Index all valid rows. Only pivot fitting (one pivot per ``segment_rows`` rows) uses a bounded sample."""
        valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
        n_rows, width = valid_df.agg(
            count("*"), zeroifnull(F.max(size("vector")))
        ).first()
        sample = padded(
            bounded_sample(valid_df, sample_rows).toArrow()["vector"], width
        )
        pivots = _fit_pivots(
            sample.astype(float), min(1 + n_rows // segment_rows, max_pivots)
        )

        keyed = materialize(
            _with_pivot_distances(valid_df, pivots).drop("distances"), "keys"
        )
        ranked = with_running_aggregates_by_range(
            keyed, ["pivot"], ["radius", "id"], rank=RunningAggregate.count()
        )
        segment_id = integer_divide("rank", segment_rows) * len(pivots) + col("pivot")
        entries = materialize(
            ranked.withColumn("shard", segment_id).drop("rank"), "entries"
        )
        segments = entries.groupBy("shard", "pivot").agg(
            F.min("radius").alias("inner"),
            F.max("radius").alias("outer"),
            F.max("norm").alias("largest_norm"),
        )
        return cls(pivots, entries, materialize(segments, "segments"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        queries_per_call: int = 1024,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring neighbors per query as ``query_id``, ``rank``, ``neighbor_id``, ``score``.

        Ties are broken by ascending id. Entries with the same id as the query are excluded. The result is empty
        if the index or the query set is empty.
        """
        queries = _with_pivot_distances(
            _filter_valid_vectors(queries, id_column, vector_column), self.pivots
        )
        queries = materialize(
            queries.withColumn("query", monotonically_increasing_id()), "queries"
        )
        radial_gap = greatest(
            col("inner") - col("radius"), col("radius") - col("outer"), lit(0)
        )

        def probe_segments(query_df: DataFrame, routes: DataFrame) -> DataFrame:
            return cogroup_shards(
                self.entries,
                query_df.select("query", "id", "vector", "floor"),
                routes,
                partial(search_segment, self.pivots, k),
                ", ".join(f"{name} long" for name in RESULT_COLUMNS),
                queries_per_call,
            )

        nearest = min_by("shard", struct(radial_gap, "shard")).alias("shard")
        home_routes = materialize(
            look_up(queries, self.segments, "pivot").groupBy("query").agg(nearest),
            "homes",
        )
        home_hits = materialize(
            probe_segments(queries.withColumn("floor", lit(LOWEST_SCORE)), home_routes),
            "neighbors",
        )

        lower_bounds = home_hits.groupBy("query").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        with_bounds = queries.join(home_routes.toDF("query", "home"), "query").join(
            lower_bounds, "query", "left"
        )
        with_bounds = materialize(
            with_bounds.withColumn("floor", coalesce("floor", lit(LOWEST_SCORE))),
            "queries",
        )
        by_pivot = with_bounds.select(
            "query",
            "norm",
            "floor",
            "home",
            posexplode("distances").alias("pivot", "radius"),
        )
        upper_bound = score_upper_bound(
            col("norm"), col("largest_norm"), radial_gap, col("outer")
        )
        is_candidate = (greatest(upper_bound, lit(LOWEST_SCORE)) >= col("floor")) & (
            col("shard") != col("home")
        )
        candidate_routes = (
            look_up(by_pivot, self.segments, "pivot")
            .where(is_candidate)
            .select("query", "shard")
        )
        other_hits = probe_segments(
            with_bounds, materialize(candidate_routes, "visits")
        )

        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "neighbor")
        )
        ranked = (
            home_hits.unionByName(other_hits)
            .withColumn("rank", rank)
            .where(col("rank") <= k)
        )
        return ranked.select(
            col("id").alias("query_id"),
            "rank",
            col("neighbor").alias("neighbor_id"),
            "score",
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return df.where(
        col("id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``norm``, its ``distances`` to all pivots, and its index key (``pivot``, ``radius``)."""

    @arrow_udf("norm double, distances array<double>, pivot int, radius double")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        matrix = padded(vectors, pivots.shape[1]).astype(float)
        distances = np.column_stack(
            [np.linalg.norm(matrix - pivot, axis=1) for pivot in pivots]
        )
        distance_lists = RaggedArray.of_lengths(
            distances.ravel(), [len(pivots)] * len(matrix)
        ).to_lists()
        nearest = distances.argmin(axis=1).astype(np.int32)
        fields = [
            np.linalg.norm(matrix, axis=1),
            distance_lists,
            nearest,
            distances.min(axis=1),
        ]
        return pa.StructArray.from_arrays(
            fields, ["norm", "distances", "pivot", "radius"]
        )

    return df.withColumn("measures", compute_distances("vector")).select(
        "id", "vector", "measures.*"
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit k-means centroids, initialized from the first rows of the shuffled sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:n_pivots].copy()
    for _ in range(_LLOYD_STEPS):
        nearest = ((pivots**2).sum(axis=1) - 2 * sample @ pivots.T).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    return pivots
