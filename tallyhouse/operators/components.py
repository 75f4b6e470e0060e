"""Connected components by iterative graph contraction.

Each iteration contracts the connected nodes within a chunk of edges into a root node, then links the roots
of chunks that share a node. Roots are chosen by a hash that is reseeded as iterations proceed, so the graph
shrinks by a constant factor in expectation, regardless of its diameter (see Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Converged components are excluded from later
iterations, and a high-degree node produces one row per chunk rather than one per edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.schemas import build_schema
from tallyhouse.scratch import materialize


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Label each ``node`` in a two-column undirected edge list with a representative node of its ``component``."""
    node_type = edges.schema[0].dataType
    edges = edges.toDF("one", "other")
    contractions = []
    for iteration in count():
        # Reuse each seed: eliminating a node that is no node's best root takes two iterations with the same order.
        priority = partial(_priority, seed=iteration // 2)
        contracted_df = edges.select(
            "*", priority("one"), priority("other")
        ).mapInArrow(
            partial(_contract_chunks, chunk_edges),
            build_schema(node=node_type, root=node_type),
        )
        local_roots = materialize(contracted_df, "components")
        best_roots = local_roots.groupBy("node").agg(
            F.min(struct(priority("root"), "root")).root.alias("best")
        )
        contractions.append((local_roots, best_roots))
        root_links = local_roots.join(best_roots, "node").where(
            col("root") != col("best")
        )
        if root_links.isEmpty():
            break
        edges = root_links.select(
            col("best").alias("one"), col("root").alias("other")
        ).distinct()

    labels = contractions.pop()[1].withColumnRenamed("best", "component")
    for local_roots, best_roots in reversed(contractions):
        hot_roots = HotKeys(local_roots, "root")
        joined_df = salted_join(
            best_roots.toDF("node", "root"),
            labels.toDF("root", "component"),
            hot_roots,
            "left",
        )
        labels = joined_df.select(
            "node", coalesce("component", "root").alias("component")
        )
    return labels


def _priority(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node).alias(f"{node}_priority")


def _contract_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest priority value in its component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["one"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate([edges["one_priority"], edges["other_priority"]])
    priority_order = np.argsort(priorities)
    src, dst = np.argsort(priority_order)[codes].reshape(2, -1)
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(find_component_roots(len(nodes), src, dst))}
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given in-memory edges with 0-based node IDs."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
