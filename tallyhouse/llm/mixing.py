"""Mix data sources to target weights using Sainte-Laguë apportionment.

1. Each source gets a *target*: its weighted share of the budget, capped at a maximum number of epochs.
2. The budget is split into equal *blocks*. Block k of a source has the quotient ``target / (2k + 1)``, and the
   blocks with the highest quotients are selected. They are assigned to *shards* in quotient order, so every
   shard has an integer quota per source and every prefix of the shards is itself proportional.
3. The seed determines the contents of the blocks: a source's documents are concatenated in a seeded order,
   repeated for each epoch, and each shard takes its quota of the next blocks. No word is repeated until the
   whole source has been sampled.

Sizes are in words. Every step runs on DataFrames, so neither the size nor the number of sources is limited.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import integer_divide, word_count
from tallyhouse.llm.grouping import look_up
from tallyhouse.operators.skew import RunningAggregate, with_running_aggregates_by_range
from tallyhouse.scratch import materialize

# Blocks are made small enough for the average source to get this many, which keeps rounding errors small.
_BLOCKS_PER_SOURCE = 1024
_QUOTIENTS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class SourceMixer:
    """Configuration for a data mix. The mix is deterministic for given settings, weights and documents.

    A null source is treated as a regular source. A null or empty text has size 0 and is never sampled. Every row
    is a document, even if its id is null or duplicated. Sources without a positive weight are excluded.
    Ties between quotients are broken by ascending source name. Empty input produces empty results.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    max_block_words: int = 1 << 16
    blocks_per_shard: int = 1024
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def plan(self, documents: DataFrame, weights: DataFrame) -> MixPlan:
        """Plan a mix of ``budget_share`` times the total word count.

        ``weights`` must contain the source column and a ``weight`` column.
        """
        doc_sizes = documents.select(
            self._identity().alias("document"),
            word_count(self.text_column).alias("size"),
        )
        doc_sizes = materialize(
            doc_sizes.select("document", "document.source", "size"), "sizes"
        )
        weights = weights.groupBy(self._source().alias("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "source", "left")
        )
        sources = materialize(
            sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
        )

        n_sources, total_words = sources.agg(
            count("*"), zeroifnull(F.sum("source_size"))
        ).first()
        budget = self.budget_share * total_words
        block_words = max(
            1,
            min(
                int(budget) // (_BLOCKS_PER_SOURCE * max(n_sources, 1)),
                self.max_block_words,
            ),
        )
        sources, uncapped_words = self._with_targets(sources, budget)
        blocks = self._apportion(sources, n_sources, uncapped_words, block_words)
        return MixPlan(self, block_words, sources, blocks, self._lay_out(doc_sizes))

    def _source(self) -> Column:
        """Wrap the source in a struct to make it a null-safe join and grouping key."""
        return struct(col(self.source_column).alias("name"))

    def _identity(self) -> Column:
        fingerprint = xxhash64(self.text_column).alias("fingerprint")
        return struct(
            col(self.id_column).alias("id"), self._source().alias("source"), fingerprint
        )

    def _with_targets(
        self, sources: DataFrame, budget: float
    ) -> tuple[DataFrame, float]:
        """Add targets, redistributing excess budget until no source exceeds its cap.

        Also return the number of words allocated to uncapped sources.
        """
        cap = col("source_size") * self.max_epochs
        weight = col("weight")
        words_per_weight, prev_n_capped = 0.0, None
        while True:
            capped = cap <= weight * words_per_weight
            n_capped, capped_words, uncapped_weight = sources.agg(
                count_if(capped),
                zeroifnull(F.sum(when(capped, cap))),
                F.sum(when(~capped, weight)),
            ).first()
            if n_capped == prev_n_capped or not uncapped_weight:
                target = least(cap, weight * words_per_weight)
                return (
                    sources.withColumns({"capped": capped, "target": target}),
                    (uncapped_weight or 0) * words_per_weight,
                )
            words_per_weight = max(
                words_per_weight, (budget - capped_words) / uncapped_weight
            )
            prev_n_capped = n_capped

    def _apportion(
        self,
        sources: DataFrame,
        n_sources: int,
        uncapped_words: float,
        block_words: int,
    ) -> DataFrame:
        """Return the selected blocks as ``source``, ``block`` and ``shard``. Capped sources keep all their blocks."""
        block_budget = round(uncapped_words / block_words)
        capped = col("capped")
        target_blocks = col("target") / block_words
        # Rounding frees at most half a block per source, which bounds how many blocks any one source can receive.
        max_blocks = (
            ceil(
                target_blocks
                * (block_budget + n_sources / 2 + 1)
                / max(block_budget, 1)
            )
            + 1
        )
        n_candidates = least(
            max_blocks, ceil(col("source_size") * self.max_epochs / block_words)
        )
        last_block = least(col("first") + _QUOTIENTS_PER_ROW, n_candidates) - 1
        quotients = (
            sources.where(col("target") > 0)
            .withColumn(
                "first",
                explode(sequence(lit(0), n_candidates - 1, lit(_QUOTIENTS_PER_ROW))),
            )
            .repartition("source", "first")
            .withColumn("block", explode(sequence("first", last_block)))
            .select(
                "source",
                "capped",
                "block",
                (-col("target") / (2 * col("block") + 1)).alias("priority"),
            )
        )
        ranked = with_running_aggregates_by_range(
            quotients,
            [],
            ["priority", "source"],
            sure_before=RunningAggregate.sum(capped.cast("long")),
            rivals_before=RunningAggregate.sum((~capped).cast("long")),
        )
        position = col("sure_before") + least("rivals_before", lit(block_budget))
        selected_blocks = ranked.where(capped | (col("rivals_before") < block_budget))
        shard = integer_divide(position, self.blocks_per_shard)
        return materialize(
            selected_blocks.select("source", "block", shard.alias("shard")), "blocks"
        )

    def _lay_out(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``start``, each document's word offset in the seeded ordering of its source."""
        hashed = doc_sizes.withColumn("draw", xxhash64(lit(self.seed), "document"))
        start = RunningAggregate.sum(col("size"))
        return materialize(
            with_running_aggregates_by_range(
                hashed, ["source"], ["draw", "document"], start=start
            ),
            "layout",
        )


class MixPlan:
    """A planned mix. Planning reads the texts once and shuffles only their sizes."""

    def __init__(
        self,
        mixer: SourceMixer,
        block_words: int,
        sources: DataFrame,
        blocks: DataFrame,
        layout: DataFrame,
    ):
        self.block_words = block_words
        self._mixer = mixer
        self._sources = sources
        self._blocks = blocks
        self._layout = layout
        self._quotas = blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))
        self._names = col("document.id").alias(mixer.id_column), col(
            "source.name"
        ).alias(mixer.source_column)

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` allocated per ``shard`` and source."""
        return self._quotas.select("shard", self._names[1], "blocks")

    def documents(self) -> DataFrame:
        """Return each document's id, source, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        return self._taken().select(
            *self._names, "size", "source_size", "target", "taken"
        )

    def spans(self) -> DataFrame:
        """Return one span per ``shard``, document and ``epoch``: ``n_words`` words starting at ``first_word``."""
        size, epoch, start, end = map(col, ("size", "epoch", "start", "end"))
        first_block, last_block = (
            integer_divide(offset, self.block_words) for offset in (start, end - 1)
        )
        block_start = col("block") * self.block_words
        span_start = greatest(start, block_start)
        span_end = least(end, block_start + self.block_words)
        return (
            self._taken()
            .where(col("taken") > 0)
            .withColumn(
                "epoch",
                explode(sequence(lit(0), integer_divide(col("taken") - 1, size))),
            )
            .withColumn("start", start + epoch * col("source_size"))
            .withColumn("end", start + least(size, col("taken") - epoch * size))
            .withColumn("block", explode(sequence(first_block, last_block)))
            .join(self._blocks, ["source", "block"])
            .groupBy("shard", "document", "source", "epoch", "start")
            .agg(
                F.min(span_start - start).alias("first_word"),
                F.sum(span_end - span_start).alias("n_words"),
            )
            .select("shard", *self._names, "epoch", "first_word", "n_words")
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the rows used to plan the mix, emitting each once per time it is sampled, with its full text.

        A document truncated by its source's last block gets that final copy if at least half of it is sampled.
        Rows with the same id, source and text are represented by an arbitrary one of them.
        """
        sampled = self._taken().where(col("taken") > 0)
        copies = sampled.groupBy("document").agg(
            F.round(F.sum("taken") / F.max("size")).cast("long").alias("copies")
        )
        # Cast to the exact type of the stored key so the window and the join share one shuffle of the texts.
        join_key = self._mixer._identity().cast(copies.schema["document"].dataType)
        return (
            documents.select(join_key.alias("document"), struct("*").alias("row"))
            .withColumn(
                "nth",
                row_number().over(Window.partitionBy("document").orderBy("document")),
            )
            .where(col("nth") == 1)
            .join(copies.where(col("copies") > 0), "document")
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select("row.*")
        )

    def _taken(self) -> DataFrame:
        """Return the layout with ``taken``, the number of words sampled from each document across all epochs."""
        allocations = self._quotas.groupBy("source").agg(
            (F.sum("blocks") * self.block_words).alias("words")
        )
        sample_size = least(
            zeroifnull("words"), col("source_size") * self._mixer.max_epochs
        )
        sources = self._sources.join(allocations, "source", "left").withColumn(
            "drawn", sample_size
        )
        epoch_words = greatest("source_size", lit(1))
        partial_epoch_words = least(
            greatest(col("drawn") % epoch_words - col("start"), lit(0)), "size"
        )
        sampled_words = (
            integer_divide("drawn", epoch_words) * col("size") + partial_epoch_words
        )
        return look_up(
            self._layout, materialize(sources, "sources"), "source"
        ).withColumn("taken", sampled_words)


def assign_cyclic_weights(
    documents: DataFrame, cycle: list[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    source = col("source")
    sources = (
        documents.select(col(source_column).alias("source"))
        .distinct()
        .withColumn("is_null", source.isNull())
    )
    ranked = with_running_aggregates_by_range(
        sources, [], ["is_null", "source"], rank=RunningAggregate.count()
    )
    return ranked.select(
        source.alias(source_column),
        lit(cycle)[col("rank") % len(cycle)].alias("weight"),
    )
