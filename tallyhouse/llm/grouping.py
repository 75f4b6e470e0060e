"""Sampling, join and grouping helpers that bound the size of each task and of the application as a whole."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.components import connected_components, find_component_roots
from tallyhouse.operators.frames import estimate_num_partitions, union_all
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.scratch import materialize

_EDGES_PER_TASK = 500_000
_BYTES_PER_TASK = 1 << 20


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing their values, so the result is deterministic across runs."""
    row_hash = xxhash64(lit(seed), *df.columns)
    num_buckets = max(1, df.count() // (2 * max_rows))
    return (
        df.where(pmod(row_hash, lit(num_buckets)) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys. ``df`` is read twice, so it should be cheap to scan."""
    return salted_join(df, lookup_df, HotKeys(df, *keys), how)


def materialize_like(df: DataFrame, source: DataFrame, label: str) -> DataFrame:
    """Materialize ``df``, capping the file count based on the size of the stored ``source`` it derives from."""
    return materialize(
        df.coalesce(estimate_num_partitions(source, _BYTES_PER_TASK)), label
    )


def compute_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components from a materialized edge list of integer pairs.

    Returns a materialized table mapping each ``node`` to its ``component``, labeled by the smallest node id.
    """
    num_tasks = 1 + edges.count() // edges_per_task
    if num_tasks == 1:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_local_components, "node long, component long"
            ),
            "components",
        )
    labels = materialize(
        connected_components(edges.coalesce(num_tasks), edges_per_task), "labels"
    )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return materialize(
        look_up(labels, min_nodes, "component").selectExpr(
            "node", "least AS component"
        ),
        "components",
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                find_component_roots(len(nodes), *endpoints.reshape(edges.shape))
            ],
        }
    )


def cogroup_shards(
    shard_rows: DataFrame,
    probes: DataFrame,
    routes: DataFrame,
    process_shard: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    probes_per_call: int,
) -> DataFrame:
    """Call ``process_shard(shard_rows, probes)`` for each shard that has probe rows, and union the results.

    ``shard_rows`` is split into bounded-size shards by its ``shard`` column. The materialized ``routes`` table maps
    the join key of ``probes`` to each target ``shard``. Hot shards are salted: their rows are replicated and their
    probes are distributed across the replicas.
    """
    (key,) = set(routes.columns) - {"shard"}
    salt_counts = routes.groupBy("shard").agg(
        ceil(count("*") / probes_per_call).alias("calls")
    )
    salt_counts = materialize_like(salt_counts, routes, "crowds")
    salted = look_up(routes, salt_counts, "shard").select(
        key, "shard", pmod(xxhash64(key), "calls").alias("call")
    )
    routed_probes = salted.join(probes, key).withColumn("resident", lit(False))
    shard_replicas = shard_rows.join(salt_counts, "shard").select(
        *shard_rows.columns,
        explode(sequence(lit(0), col("calls") - 1)).alias("call"),
        lit(True).alias("resident"),
    )

    def process_group(group: pa.Table) -> pa.Table:
        return process_shard(
            group.filter(group["resident"]), group.filter(pc.invert(group["resident"]))
        )

    return (
        union_all([shard_replicas, routed_probes])
        .groupBy("shard", "call")
        .applyInArrow(process_group, schema)
    )
