"""Compute daily revenue from a stream of charge versions, retracting each version when it is superseded."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.daily_revenue import DailyRevenue
from tallyhouse.schemas import CHARGES, STRING, LONG, build_schema
from tallyhouse.streaming.job import skip_if_applied
from tallyhouse.streaming.shards import ShardedJob

CHARGE_SHARDS = 1024

_VALUE_COLUMNS = list(CHARGES.value_columns)
_CHANGE_SCHEMA = build_schema(**dict.fromkeys(_VALUE_COLUMNS, STRING), sign=LONG)

# A charge's current version is the one that sorts highest by these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = ["source_folder", *_VALUE_COLUMNS]


class RunningRevenue(ShardedJob):
    """Maintains daily revenue incrementally, keeping each charge's current version in Spark's state store.

    A micro-batch updates only the shards that contain its charges. Totals are adjusted only when a charge's
    values change, not when it reappears unchanged in a new snapshot.
    """

    def __init__(
        self, spark: SparkSession, location: str, shards: int = CHARGE_SHARDS
    ) -> None:
        super().__init__(spark, location, shards)
        self.summary = DailyRevenue(spark, self.path("daily_revenue"))

    def prepare(self, versions_df: DataFrame) -> DataFrame:
        # Cast to string so amounts and timestamps pass through pandas without precision loss or time zone conversion.
        encoded_df = versions_df.select(
            *(col(name).cast("string") for name in ("id", *PRECEDENCE_COLUMNS))
        )
        changes_df = self.update_shards(
            encoded_df, _update_charge_state, _CHANGE_SCHEMA
        )
        return changes_df.select(
            "sign",
            *(col(name).cast(CHARGES.schema[name].dataType) for name in _VALUE_COLUMNS),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not skip_if_applied(self.summary.table, batch_df, batch_id):
            self.summary.adjust(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.summary.read()


def _update_charge_state(
    known: pa.Table, arrived: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return a shard's current versions and a changelog of its changed values: old with sign -1, new with +1."""
    is_affected = pc.is_in(known["id"], arrived["id"])
    old = known.filter(is_affected)
    new = _get_latest_versions(pa.concat_tables([old, arrived]))
    signed = pa.concat_tables([old, new]).append_column(
        "sign", pa.array(np.repeat([-1, 1], [len(old), len(new)]))
    )
    net = signed.group_by(["id", *_VALUE_COLUMNS], use_threads=False).aggregate(
        [("sign", "sum")]
    )
    changes = (
        net.select(_VALUE_COLUMNS)
        .append_column("sign", net["sign_sum"])
        .filter(pc.not_equal(net["sign_sum"], 0))
    )
    return pa.concat_tables([known.filter(pc.invert(is_affected)), new]), changes


def _get_latest_versions(versions: pa.Table) -> pa.Table:
    sortable = versions.drop_columns("amount").append_column(
        "amount", versions["amount"].cast(pa.int64())
    )
    # Arrow sorts nulls last in either direction, so each id's highest-precedence version comes first.
    sort_order = pc.sort_indices(
        sortable.combine_chunks(),
        [(name, "descending") for name in ("id", *PRECEDENCE_COLUMNS)],
    )
    sorted_ids = versions["id"].take(sort_order)
    return versions.take(sort_order.take(pc.index_in(sorted_ids.unique(), sorted_ids)))
