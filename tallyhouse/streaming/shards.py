"""Streaming jobs with sharded state, storing many ids in each entry of Spark's state store.

Each entry costs a lookup, a write and a Python call, all far more expensive than comparing one id. To amortize
that cost, ids are hashed into shards, and each shard is one Arrow table that is updated as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tallyhouse import storage
from tallyhouse.streaming.job import StreamJob

# Maps a shard's (current state, input rows) to (new state, output rows).
StateUpdateFn = Callable[[pa.Table, pa.Table], tuple[pa.Table, pa.Table]]

_STATE_BYTES_PER_ROW = 1024


class ShardedJob(StreamJob):
    """Base class for streaming jobs with hash-sharded state.

    A micro-batch rewrites only the affected shards, so more shards make small micro-batches cheaper. Choose
    enough that each holds at most a few hundred thousand ids. Like Spark's state partition count, the shard
    count is persisted on the first start and is then fixed for that location.
    """

    def __init__(self, spark: SparkSession, location: str, shards: int) -> None:
        if shards < 1:
            raise ValueError("a job needs at least one shard")
        super().__init__(spark, location)
        self._wanted_shards = shards

    def update_shards(
        self,
        df: DataFrame,
        update_fn: StateUpdateFn,
        output_schema: StructType,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Shard each ``within`` group by ``id`` and return the output of ``update_fn`` for each affected shard."""
        schema = to_arrow_schema(df.schema)

        def update_shard(
            key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            old_state = (
                pa.ipc.open_stream(state.get[0]).read_all()
                if state.exists
                else schema.empty_table()
            )
            new_state, output = update_fn(
                old_state,
                pa.concat_tables(_to_arrow_table(pdf, schema) for pdf in pdf_iter),
            )
            state.update((state_bytes := _serialize_table(new_state),))
            # Workers flush state updates only with a full output batch. Pad with null rows so they don't accumulate.
            padded = _pad_table(output, len(state_bytes) // _STATE_BYTES_PER_ROW)
            yield padded.to_pandas(integer_object_nulls=True, use_threads=False)

        sharded_df = df.withColumn(
            "shard", pmod(xxhash64("id"), lit(self._saved_shards()))
        )
        output_df = sharded_df.groupBy("shard", *within).applyInPandasWithState(
            update_shard,
            output_schema,
            "packed binary",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )
        return output_df.dropna(how="all")

    def _saved_shards(self) -> int:
        if "shards" not in (
            info.base_name for info in storage.list_folder(self.location)
        ):
            with storage.write_atomically(self.path("shards")) as file:
                file.write(str(self._wanted_shards).encode())
        return int(storage.read_bytes(self.path("shards")))


def _to_arrow_table(pdf: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    return pa.table(
        [pa.array(pdf[field.name], field.type) for field in schema], schema=schema
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _pad_table(table: pa.Table, min_rows: int) -> pa.Table:
    null_arrays = [
        pa.nulls(max(min_rows - len(table), 0), field.type) for field in table.schema
    ]
    return pa.concat_tables([table, pa.table(null_arrays, schema=table.schema)])
