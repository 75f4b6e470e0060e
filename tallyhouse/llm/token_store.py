"""A tokenized corpus stored as binary shards sorted by key, with constant-time access by document key.

The folder contains the shards (see :mod:`tallyhouse.llm.token_shards`) and ``manifest.json``, which lists them
in order with their key ranges. The manifest is written last and references only files from successful task
attempts, so a lost executor can leave orphaned files but cannot corrupt the store.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    explode_outer,
    xxhash64,
)

from tallyhouse import storage
from tallyhouse.llm.arrays import prefix_sums, iter_text_slices
from tallyhouse.llm.columns import utf8_bytes
from tallyhouse.llm.token_shards import ShardMetadata, ShardReader, ShardWriter
from tallyhouse.llm.tokenization import (
    TOKENIZER_SLICE_BYTES,
    Encoder,
    Vocabulary,
    estimate_tokenizer_tasks,
)
from tallyhouse.operators.frames import get_shuffle_partitions

_MANIFEST = "manifest.json"


class TokenStore:
    """A persisted token store. Use ``lookup`` for bulk reads with Spark and ``get`` to read one key locally."""

    def __init__(self, folder: str, shards: list[ShardMetadata]) -> None:
        self.folder = folder
        self.shards = shards
        self._starts = prefix_sums([shard.n_tokens for shard in shards])
        self._first_keys = [
            shard.first_key for shard in shards if shard.first_key is not None
        ]
        self._last_keys = [
            shard.last_key for shard in shards if shard.last_key is not None
        ]
        self._readers: dict[int, ShardReader] = {}

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        end_id: int,
        *,
        key_column: str = "doc_id",
        text_column: str = "text",
        shard_tokens: int = 1 << 27,
    ) -> TokenStore:
        """Tokenize each full text, append ``end_id``, and write to a new folder in ascending integer key order.

        Null and empty texts encode to just ``end_id``. Every row is stored: rows with duplicate keys are
        contiguous and ordered by text hash, and null keys sort last. A shard is closed once it reaches
        ``shard_tokens`` tokens, but documents are never split. Empty input produces a store with no shards.
        """
        folder = storage.qualify_location(documents.sparkSession, folder)
        if any(child.base_name == _MANIFEST for child in storage.list_folder(folder)):
            raise FileExistsError(f"{folder} already holds a token store")
        storage.make_folder(folder)
        texts = documents.select(
            col(key_column).cast("long").alias("key"),
            utf8_bytes(text_column).alias("text"),
        )
        sort_keys = asc_nulls_last("key"), xxhash64("text")
        results = (
            texts.repartitionByRange(
                min(estimate_tokenizer_tasks(documents), get_shuffle_partitions(texts)),
                *sort_keys,
            )
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_write_shards, folder, vocabulary, end_id, shard_tokens),
                "task int, shards string",
            )
        )
        shards = [
            ShardMetadata(*shard)
            for task in sorted(results.collect())
            for shard in json.loads(task.shards)
        ]
        with storage.write_atomically(storage.join(folder, _MANIFEST)) as manifest:
            manifest.write(
                json.dumps([shard._asdict() for shard in shards], indent=1).encode()
            )
        return cls(folder, shards)

    @classmethod
    def open(cls, folder: str, spark: SparkSession | None = None) -> TokenStore:
        """Open an existing store. If a session is given, resolve ``folder`` the same way Spark does."""
        folder = storage.qualify_location(spark, folder) if spark else folder
        manifest = json.loads(storage.read_bytes(storage.join(folder, _MANIFEST)))
        return cls(folder, [ShardMetadata(**shard) for shard in manifest])

    def get(self, key: int | None) -> list[np.ndarray]:
        """Return one token id array per document stored under ``key``, or an empty list if it is not found."""
        matches = []
        for shard_index in self._shards_of(key):
            if shard_index not in self._readers:
                self._readers[shard_index] = ShardReader(
                    self.folder, self.shards[shard_index].name
                )
            reader = self._readers[shard_index]
            for documents in reader.read(
                reader.find(np.array([key or 0], np.int64)).values
            ):
                matches.extend(documents)
        return matches

    def lookup(self, keys: DataFrame, key_column: str = "doc_id") -> DataFrame:
        """Return one row per document matching ``keys``, with its key, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset in the store. Only the keys are shuffled.
        """
        store = TokenStore(self.folder, self.shards)

        @arrow_udf("array<int>")
        def find_shards(key_batch: pa.Array) -> pa.Array:
            return pa.array(
                [list(store._shards_of(key)) for key in key_batch.to_pylist()],
                pa.list_(pa.int32()),
            )

        def read_shard(
            shard: tuple[pa.Scalar], key_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return store._read(
                shard[0].as_py(), (batch["key"] for batch in key_batches)
            )

        return (
            keys.select(col(key_column).cast("long").alias("key"))
            .distinct()
            .withColumn("shard", explode_outer(find_shards("key")))
            .where(col("shard").isNotNull())
            # Repartition explicitly, or Spark would size these tasks by the input keys rather than the output tokens.
            .repartitionById(max(len(self.shards), 1), "shard")
            .groupBy("shard")
            .applyInArrow(read_shard, "key long, start long, n_tokens long, ids binary")
            .withColumnRenamed("key", key_column)
        )

    def _shards_of(self, key: int | None) -> range:
        if key is None:
            return range(len(self._last_keys), len(self.shards))
        return range(
            bisect_left(self._last_keys, key), bisect_right(self._first_keys, key)
        )

    def _read(
        self, shard_index: int, key_batches: Iterator[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        reader = ShardReader(self.folder, self.shards[shard_index].name)
        for keys in map(pa.Array.sort, key_batches):
            matches = reader.find(keys.fill_null(0).to_numpy())
            starts = self._starts[shard_index] + reader.offsets[matches.values]
            pending = pa.record_batch(
                {"key": keys.take(matches.owners()), "start": starts}
            )
            for ids in reader.read(matches.values):
                batch = pending[: len(ids)]
                pending = pending[len(ids) :]
                yield batch.append_column(
                    "n_tokens", pa.array(ids.lengths)
                ).append_column("ids", ids.to_binary())


def _write_shards(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = Encoder(vocabulary, end_id)
    id_bytes = 2 if max(vocabulary.largest_id, end_id) < 1 << 16 else 4
    shards, writer = [], None
    for keyless, keys, texts in _split_by_null_key(batches):
        for encoded in map(encode, iter_text_slices(texts, TOKENIZER_SLICE_BYTES)):
            for ids in encoded.slices(shard_tokens):
                if writer and (
                    writer.keyless != keyless or writer.n_tokens >= shard_tokens
                ):
                    shards.append(writer.finish())
                    writer = None
                writer = writer or ShardWriter(folder, id_bytes, keyless)
                writer.add(keys[: len(ids)], ids)
                keys = keys[len(ids) :]
    if writer:
        shards.append(writer.finish())
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch({"task": partition_id, "shards": [json.dumps(shards)]})


def _split_by_null_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray, pa.Array]]:
    for batch in batches:
        n_non_null = len(batch) - batch["key"].null_count
        for keyless, rows in ((False, batch[:n_non_null]), (True, batch[n_non_null:])):
            yield keyless, rows["key"].fill_null(0).to_numpy(), rows["text"]
