"""Find orphan files left by superseded table versions, rejected batches and interrupted jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from tallyhouse import storage
from tallyhouse.functions.times import time_literal
from tallyhouse.scratch import materialize
from tallyhouse.sources.listing import list_objects

_VERSION_FILE_PATTERN = r"(?:\A|/)versions/[0-9]{9}\.json\z"
_DATA_FOLDER_PATTERN = r'data/write=[0-9a-f]{32}(?:/[^/"]+=[^/"]*)?'


def find_unreferenced_files(
    spark: SparkSession, root: str, older_than: datetime
) -> DataFrame:
    """List the table files under ``root`` not referenced by any version active since ``older_than`` (UTC).

    Files written after the cutoff are also retained, so a retention period longer than the longest job protects
    both readers and in-progress writes. ``root`` must cover a whole warehouse or streaming job, because its tables
    reference each other's folders. Files that this package did not write are never listed.
    """
    root = storage.qualify_location(spark, root)
    objects = materialize(list_objects(spark, root), "table-files")
    key = col("object_key")
    cutoff = time_literal(older_than)

    table_window = Window.partitionBy(
        regexp_replace(key, _VERSION_FILE_PATTERN, "")
    ).orderBy(key)
    is_expired = coalesce(lead("last_modified").over(table_window) < cutoff, lit(False))
    versions = objects.where(key.rlike(_VERSION_FILE_PATTERN)).withColumn(
        "replaced", is_expired
    )

    retained_paths = [
        storage.join(root, row.object_key)
        for row in versions.where("NOT replaced").collect()
    ]
    metadata = spark.read.text(
        [storage.literal_pattern(location) for location in retained_paths]
    )
    in_use = metadata.select(
        explode(regexp_extract_all("value", lit(_DATA_FOLDER_PATTERN), 0)).alias(
            "folder"
        )
    )
    orphan_files = (
        objects.withColumn("folder", regexp_extract(key, _DATA_FOLDER_PATTERN, 0))
        .where((col("folder") != "") & (col("last_modified") < cutoff))
        .join(in_use, "folder", "left_anti")
    )
    return orphan_files.drop("folder").unionByName(
        versions.where("replaced").drop("replaced")
    )
