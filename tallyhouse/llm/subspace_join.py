"""Exact grouping of near-duplicate embeddings using a subspace pigeonhole join.

Unit vectors with high cosine similarity are close in Euclidean distance. After a rotation, their coordinates are
split into small blocks, and by the pigeonhole principle at least one block contributes no more than its
proportional share of the squared distance. A range join on each block (:mod:`tallyhouse.llm.subspace_grid`)
therefore finds every matching pair. Each candidate is verified on the full vectors in the first block that finds it.

Identical vectors are deduplicated before the join, and skewed cells are split into tiles. Tasks never emit the
full set of pairs, only a match count per vector and enough edges to span their connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import RaggedArray, run_offsets
from tallyhouse.llm.columns import is_finite_vector
from tallyhouse.llm.grouping import compute_components, look_up
from tallyhouse.llm.subspace_grid import Subspaces, range_join, squared_norms
from tallyhouse.operators.components import find_component_roots
from tallyhouse.scratch import materialize

_CELL_ASSIGNMENT_SCHEMA = (
    "code binary, cells array<struct<block: long, cell: long, home: boolean>>"
)
_VECTORS_PER_BATCH = 1024
_COMPONENTS_PER_BATCH = 1 << 20


def find_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    block_width: int = 8,
    cell_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Two rows match if their double-precision cosine similarity is at least ``min_cosine`` and they have the same
    value in the ``within`` column, if given. A row has no matches if that column is null, or if its vector is null,
    empty, all zeros or contains a null or non-finite value. Vectors of different lengths never match. Duplicate
    rows match each other like any identical vectors. A row with a null id can match but is never marked ``kept``.
    Empty input produces an empty result.
    """
    scope = col(within) if within else lit(0)
    is_valid = (
        scope.isNotNull()
        & is_finite_vector(vector_column)
        & exists(vector_column, lambda x: x != 0)
    )
    df = embeddings.select(id_column, scope, vector_column, is_valid).toDF(
        "id", "scope", "vector", "usable"
    )
    points = (
        df.where("usable")
        .groupBy("scope", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("id"))
    )
    points = points.withColumns(
        {"point": monotonically_increasing_id(), "width": size("vector")}
    )
    points = materialize(points, "points")

    make_subspaces = partial(
        Subspaces, min_cosine=min_cosine, block_width=block_width, seed=seed
    )
    tiles = _split_cells_into_tiles(
        _explode_to_cells(points, make_subspaces, cell_rows), 4 * cell_rows
    )
    matches = tiles.groupBy("space", "block", "cell", "tile").applyInArrow(
        lambda tile: _join_tile(tile, make_subspaces, min_cosine),
        "point long, root long, links long",
    )
    components = _assign_components(points, materialize(matches, "links"))

    component_id = coalesce("component_id", "id")
    return (
        look_up(df.where("usable"), components, "scope", "vector")
        .unionByName(df.where(~col("usable")), allowMissingColumns=True)
        .select(
            col("id").alias(id_column),
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("id") == component_id, lit(False)).alias("kept"),
        )
    )


def _explode_to_cells(
    points: DataFrame, make_subspaces: Callable[[int], Subspaces], cell_rows: int
) -> DataFrame:
    """Return one row per point and assigned cell.

    Points with the same scope and width form a ``space``, whose grid is sized by its point count.
    """
    grid_depth = greatest(ceil(log2(count("*") / cell_rows)), lit(0))
    spaces = points.groupBy("scope", "width").agg(
        F.min("point").alias("space"), grid_depth.alias("halvings")
    )

    @arrow_udf(_CELL_ASSIGNMENT_SCHEMA)
    def assign_cells(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        return _compute_cell_assignments(vectors, depths.to_numpy(), make_subspaces)

    assigned = look_up(points, materialize(spaces, "spaces"), "scope", "width").select(
        "space",
        "point",
        "copies",
        "vector",
        assign_cells("vector", "halvings").alias("at"),
    )
    return materialize(assigned, "cells").select(
        "space", "point", "copies", "vector", "at.code", inline("at.cells")
    )


def _split_cells_into_tiles(df: DataFrame, strip_rows: int) -> DataFrame:
    """Hash-partition skewed cells into strips and replicate each row to every ``tile`` (strip pair) it belongs to."""
    cell_keys = ["space", "block", "cell"]
    skewed_cells = (
        df.groupBy(*cell_keys)
        .agg(ceil(count("*") / strip_rows).alias("strips"))
        .where("strips > 1")
    )
    n_strips = coalesce("strips", lit(1))
    return (
        look_up(df, materialize(skewed_cells, "crowded"), *cell_keys, how="left")
        .withColumn("strip", pmod(xxhash64("point"), n_strips))
        .withColumn("partner", explode(sequence(lit(0), n_strips - 1)))
        .withColumn(
            "tile", least("strip", "partner") * n_strips + greatest("strip", "partner")
        )
        .drop("strips")
    )


def _assign_components(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct vector in each scope."""
    components = compute_components(
        matches.where("point != root").select("point", "root")
    ).toDF("point", "component")
    match_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    matched = materialize(
        points.select("point", "id")
        .join(components, "point")
        .join(match_counts, "point"),
        "linked",
    )
    min_ids = matched.groupBy("component").agg(F.min("id").alias("smallest_id"))
    return points.join(
        look_up(matched.drop("id"), min_ids, "component"), "point", "left"
    ).select(
        "scope",
        "vector",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("smallest_id", "id").alias("component_id"),
    )


def _compute_cell_assignments(
    vectors: pa.Array, depths: np.ndarray, make_subspaces: Callable[[int], Subspaces]
) -> pa.Array:
    widths = vectors.value_lengths().to_numpy()
    order = np.lexsort((depths, widths))
    batches = RaggedArray(
        order,
        run_offsets(
            widths[order], depths[order], np.arange(len(order)) // _VECTORS_PER_BATCH
        ),
    )
    parts = []
    for rows in batches:
        subspaces = make_subspaces(int(widths[rows[0]]))
        codes = subspaces.encode(_to_scaled_matrix(vectors.take(rows)))
        by_block = [
            subspaces.cells(codes, block, int(depths[rows[0]]))
            for block in range(len(subspaces.blocks))
        ]
        blocks = np.repeat(
            np.arange(len(by_block)), [len(indices) for indices, _, _ in by_block]
        )
        indices, cells, is_home = map(np.concatenate, zip(*by_block, strict=True))
        entries = pa.StructArray.from_arrays(
            [blocks, cells, is_home], ["block", "cell", "home"]
        )
        cell_lists = RaggedArray.of_lengths(
            entries.take(np.argsort(indices, kind="stable")), np.bincount(indices)
        ).to_lists()
        code_bytes = RaggedArray.of_lengths(codes.ravel(), widths[rows]).to_binary()
        parts.append(
            pa.StructArray.from_arrays([code_bytes, cell_lists], ["code", "cells"])
        )
    return pa.concat_arrays(parts).take(np.argsort(order))


def _join_tile(
    tile: pa.Table, make_subspaces: Callable[[int], Subspaces], min_cosine: float
) -> pa.Table:
    """Return the matching row count and tile-local component root for each point with matches in the tile."""
    vectors = _to_scaled_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()
    norms = np.sqrt(squared_norms(vectors))
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _candidates(tile, make_subspaces(vectors.shape[1])):
        is_match = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= min_cosine
        )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        roots = find_component_roots(len(tile), roots[left], roots[right])[roots]
    point_ids = tile["point"].to_numpy()
    return pa.table(
        {"point": point_ids, "root": point_ids[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _candidates(
    tile: pa.Table, subspaces: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of unique pairs that are within budget in the tile's block but in no earlier block."""
    codes = (
        RaggedArray.from_binary(tile["code"], np.int16)
        .values.reshape(len(tile), -1)
        .astype(np.float32)
    )
    is_home = tile["home"].to_numpy()
    strips = tile["strip"].to_numpy()
    block, strip, partner = (
        tile[name][0].as_py() for name in ("block", "strip", "partner")
    )
    points = np.ascontiguousarray(codes[:, subspaces.blocks[block]])
    for build_strip, probe_strip in {(strip, partner), (partner, strip)}:
        build_rows = np.flatnonzero(is_home & (strips == build_strip))
        probe_rows = np.flatnonzero(strips == probe_strip)
        for left, right in range_join(
            points, build_rows, probe_rows, subspaces.budgets[block]
        ):
            unique_pairs = np.flatnonzero(~is_home[right] | (left < right))
            for pairs in np.array_split(
                unique_pairs,
                1 + len(unique_pairs) * codes.shape[1] // _COMPONENTS_PER_BATCH,
            ):
                for earlier, budget in zip(
                    subspaces.blocks[:block], subspaces.budgets, strict=False
                ):
                    pairs = pairs[
                        squared_norms(
                            codes[left[pairs], earlier] - codes[right[pairs], earlier]
                        )
                        > budget
                    ]
                yield left[pairs], right[pairs]


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-width vectors as float64, scaling each by a power of two so squares do not overflow or underflow."""
    matrix = (
        RaggedArray.from_lists(vectors)
        .values.reshape(len(vectors), -1)
        .astype(np.float64)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
