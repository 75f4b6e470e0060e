"""Scratch folders and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LOCAL_ROOT_SETTING = "spark.tallyhouse.localScratchDir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors and survives executor loss."""
    return storage.join(
        storage.qualify_location(spark, _get_scratch_root(spark)),
        f"{label}-{uuid.uuid4().hex}",
    )


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return the qualified output path. If none is given, fall back to a scratch folder and log its location."""
    if output is None:
        output = create_scratch_folder(spark, label)
        log.warning(
            "No output location was given, so %s is used; it expires with the scratch folder",
            output,
        )
    return storage.qualify_location(spark, output)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch folder as Parquet and read it back.

    This truncates lineage, avoids recomputation and gives Spark accurate size statistics,
    so downstream joins broadcast the result if it is small and shuffle it otherwise.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(
        storage.literal_pattern(folder)
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.match(r"local\b", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    # Local mode runs on a single machine, so a local temp directory can serve as shared storage.
    if not spark.conf.get(_LOCAL_ROOT_SETTING, None):
        spark.conf.set(_LOCAL_ROOT_SETTING, tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.conf.get(_LOCAL_ROOT_SETTING)
