"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity.

The whole corpus is treated as one bin packing problem. Spark computes a histogram of piece lengths, the plan is
built from it (:mod:`tallyhouse.llm.packing_plan`), and each piece is assigned a slot by its rank among pieces of
the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import RaggedArray, ranges, iter_text_slices
from tallyhouse.llm.columns import unwrap, utf8_bytes, integer_divide
from tallyhouse.llm.packing_plan import Pattern, plan_patterns
from tallyhouse.llm.tokenization import (
    TOKENIZER_SLICE_BYTES,
    Encoder,
    Vocabulary,
    estimate_tokenizer_tasks,
)
from tallyhouse.operators.frames import local_frame, get_shuffle_partitions
from tallyhouse.scratch import materialize

_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_SLOT_FIELDS = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the tokens into pieces of at most ``capacity``.

    The result has the id column, ``piece``, ``start``, ``length`` and ``ids``. A document that fits is a single
    piece. For a longer one, the first piece holds the remainder and the rest are full. A null or empty text
    produces only ``end_id``. Every row is a document, even if its id is null or duplicated.
    """
    texts = documents.select(id_column, utf8_bytes(text_column))
    schema = StructType([texts.schema[0], *StructType.fromDDL(_PIECE_FIELDS)])
    texts = texts.toDF("id", "text").coalesce(estimate_tokenizer_tasks(documents))
    return texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, end_id, capacity, schema.names), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence, packing pieces contiguously.

    Every ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all others pass through one shuffle unchanged. Duplicate rows are packed separately. Empty
    input produces an empty result.
    """
    # Salt the length key before ranking so that a skewed length is not processed by a single task.
    salt = pmod(
        xxhash64(monotonically_increasing_id()), lit(get_shuffle_partitions(pieces))
    )
    salted_pieces = materialize(
        pieces.select(struct("*").alias("piece"), "length", salt.alias("lane")),
        "pieces",
    )
    salt_counts = salted_pieces.groupBy("length", "lane").count()
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(salted_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    # Each pattern exhausts or nearly exhausts a length, so the capacity bounds the number of slots to broadcast.
    slots = broadcast(
        local_frame(
            pieces.sparkSession, _slots(plan_patterns(counts, capacity)), _SLOT_FIELDS
        )
    )

    prior_salts = (
        Window.partitionBy("length")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    salt_offsets = salt_counts.select(
        "length", "lane", zeroifnull(F.sum("count").over(prior_salts)).alias("before")
    )
    rank_in_salt = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lane")) - 1
    )
    rank_in_slot = col("rank") - col("first_rank")
    placement_columns = {
        "sequence_id": col("first_sequence")
        + integer_divide(rank_in_slot, col("per_sequence")),
        "offset": col("first_offset")
        + rank_in_slot % col("per_sequence") * col("length"),
    }
    return (
        salted_pieces.join(salt_offsets, ["length", "lane"])
        .withColumn("rank", col("before") + rank_in_salt)
        .join(slots, "length")
        .where((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .transform(unwrap, "piece", placement_columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and the piece ``lengths`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = Encoder(vocabulary, end_id)
    for batch in batches:
        document_ids = batch["id"]
        for token_ids in map(
            encode, iter_text_slices(batch["text"], TOKENIZER_SLICE_BYTES)
        ):
            piece_counts = -(-token_ids.lengths // capacity)
            doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
            piece_indices = ranges(0, piece_counts)
            ends = (
                token_ids.lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            payload = RaggedArray.of_lengths(token_ids.values, lengths).to_binary()
            columns = [
                document_ids.take(doc_indices),
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                payload,
            ]
            yield pa.record_batch(columns, names)
            document_ids = document_ids[len(token_ids) :]


def _slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and distinct length, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, first_sequence, count, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
