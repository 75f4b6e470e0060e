"""Validate keys as files arrive, to detect an invalid batch before its completion marker is written."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.keys import is_loadable
from tallyhouse.schemas import BOOLEAN, STRING, LONG, build_schema
from tallyhouse.sources.dataset import filter_live_mode
from tallyhouse.streaming.job import skip_if_applied
from tallyhouse.streaming.shards import ShardedJob
from tallyhouse.warehouse.table import ParquetTable

_COUNT_COLUMNS = ("rows_seen", "null_id_rows", "distinct_ids", "repeated_ids")
_COUNT_DELTA_SCHEMA = build_schema(
    folder_name=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)
_KEY_SUMMARY_SCHEMA = build_schema(
    folder_name=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG), loadable=BOOLEAN
)


class KeyQualityMonitor(ShardedJob):
    """Maintains exact key quality metrics and a ``loadable`` flag for each folder of one table.

    Spark's state store holds row counts by folder and id, in ``shards`` entries per folder. Late rows are
    always accepted, so the state never expires: switch to a new location once old folders have been purged.
    """

    def __init__(self, spark: SparkSession, location: str, shards: int = 256) -> None:
        super().__init__(spark, location, shards)
        self.verdicts = ParquetTable(spark, self.path("verdicts"), _KEY_SUMMARY_SCHEMA)

    def prepare(self, export_df: DataFrame) -> DataFrame:
        """Emit deltas to the folder's metrics for each shard that a micro-batch updates."""
        ids_df = filter_live_mode(export_df).select(
            "folder_name", col("id").cast("string").cast("binary")
        )
        id_counts_df = ids_df.mapInArrow(
            _preaggregate_id_counts, "folder_name string, id binary, copies long"
        )
        return self.update_shards(
            id_counts_df, _update_id_state, _COUNT_DELTA_SCHEMA, within=["folder_name"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if skip_if_applied(self.verdicts, batch_df, batch_id):
            return
        agg_exprs = [total(name).alias(name) for name in _COUNT_COLUMNS]
        summary_df = (
            union_all([batch_df, self.verdicts.read()])
            .groupBy("folder_name")
            .agg(*agg_exprs)
        )
        self.verdicts.replace(
            summary_df.withColumn("loadable", is_loadable()), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()


def _preaggregate_id_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count rows by folder and id before the shuffle, to avoid skew from null or hot keys."""
    for batch in batches:
        id_counts = (
            pa.table(batch)
            .group_by(["folder_name", "id"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from id_counts.rename_columns(
            ["folder_name", "id", "copies"]
        ).to_batches()


def _update_id_state(known: pa.Table, arrived: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return a shard's updated row counts per id, and one row of metric deltas."""
    combined = pa.concat_tables(
        table.select(["id", "copies"]) for table in (known, arrived)
    )
    new_state = (
        combined.group_by("id", use_threads=False)
        .aggregate([("copies", "sum")])
        .rename_columns(["id", "copies"])
    )
    deltas = {
        name: [delta]
        for name, delta in zip(
            _COUNT_COLUMNS,
            _compute_key_metrics(new_state) - _compute_key_metrics(known),
        )
    }
    return new_state, pa.table(
        {"folder_name": arrived["folder_name"].take([0]), **deltas}
    )


def _compute_key_metrics(id_counts: pa.Table) -> np.ndarray:
    counts = id_counts["copies"].to_numpy()
    is_null = id_counts["id"].is_null().to_numpy()
    return np.array(
        [
            counts.sum(),
            counts[is_null].sum(),
            (~is_null).sum(),
            (counts[~is_null] > 1).sum(),
        ]
    )
