"""Training corpus pipeline: quality filtering, near-duplicate removal, source mixing and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except
the last returns rows with the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.queries import (
    fit_classifier,
    score_quality,
    pack_documents,
    plan_mix,
    limit_arrow_batch_size,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import Dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that have no words or are classified as low quality based on their text and site."""
    limit_arrow_batch_size(spark)
    classifier = fit_classifier(docs, sf_dir)
    nested_docs = docs.select(struct("*").alias("document"), "source", "lang")
    return (
        score_quality(nested_docs, classifier.evidence("document.text"), classifier)
        .where("keep")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated documents keep their original id."""
    return plan_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a training sequence, including chunks of repeated documents."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
