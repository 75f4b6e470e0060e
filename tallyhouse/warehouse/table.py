"""Atomic writes on plain Parquet.

Overwriting a folder deletes its rows before the new ones exist, so the write cannot read the old data.
Instead, every write goes to a new folder and is committed by a small version file that lists the table's
current folders. A job that fails before the commit leaves the table unchanged, and a DataFrame read earlier
stays valid::

    <location>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <location>/versions/000000007.json

Folders of the table and its sibling tables are stored as relative paths, so a warehouse can be copied.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse import storage
from tallyhouse.operators.frames import local_frame

_VERSION_FILE_PATTERN = re.compile(r"[0-9]{9}\.json")

# Separates the partition value from the version number in the key of an appended folder.
_APPEND_SEPARATOR = "\0"


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its folders, keyed by name or partition value, and its commit metadata (``note``)."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)
    schema: dict | None = None
    partition_by: str | None = None

    @property
    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self.folders))

    def with_paths(self, convert: Callable[[str], str]) -> TableVersion:
        """Return a copy with each folder path converted. Mappings in ``note`` may hold paths, so they are included."""

        def convert_paths(mapping: dict[str, Any]) -> dict[str, Any]:
            return {
                name: convert(value) if isinstance(value, str) else value
                for name, value in mapping.items()
            }

        note = {
            name: convert_paths(value) if isinstance(value, dict) else value
            for name, value in self.note.items()
        }
        return replace(self, folders=convert_paths(self.folders), note=note)


class ParquetTable:
    """A versioned, single-writer table, optionally partitioned by one non-null string column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = storage.qualify_location(spark, location)
        self.schema = schema
        self.partition_by = partition_by

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> ParquetTable:
        """Open an existing table using the schema of its latest version."""
        version = _read_latest_version(storage.qualify_location(spark, location))
        if version.schema is None:
            raise FileNotFoundError(f"no table at {location}")
        return cls(
            spark, location, StructType.fromJson(version.schema), version.partition_by
        )

    def version(self) -> TableVersion:
        """Return the current version, or an empty version 0 if the table has no commits."""
        return _read_latest_version(self.location)

    def read(self) -> DataFrame:
        return self.read_folders(self.version().folders)

    def read_folders(self, folders: Mapping[str, str]) -> DataFrame:
        if not folders:
            return local_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", storage.join(self.location, "data"))
        return reader.parquet(*map(storage.literal_pattern, folders.values())).select(
            *self.schema.names
        )

    def write_folders(self, df: DataFrame, rebalance: bool = True) -> dict[str, str]:
        """Write a DataFrame to new folders, which are invisible to readers until committed.

        Rebalancing a partitioned write costs a shuffle. It coalesces a small partition into one file and
        splits a large one across many tasks.
        """
        write_id = uuid.uuid4().hex
        folder = storage.join(self.location, "data", f"write={write_id}")
        df = df.select(*self.schema.names)
        if self.partition_by is None:
            df.write.parquet(folder)
            return {write_id: folder}
        df = df.hint("rebalance", self.partition_by) if rebalance else df
        df.write.partitionBy(self.partition_by).parquet(folder)
        partition_folders = (
            info.base_name
            for info in storage.list_folder(folder)
            if "=" in info.base_name
        )
        return {
            unquote(name.partition("=")[2]): storage.join(folder, name)
            for name in partition_folders
        }

    def commit(self, folders: Mapping[str, str], **note: Any) -> None:
        """Commit a version with exactly these folders. They can be anywhere, so files can be registered in place."""
        next_number = self.version().number + 1
        version = TableVersion(
            next_number, dict(folders), note, self.schema.jsonValue(), self.partition_by
        )
        version = version.with_paths(partial(_to_relative_path, self.location))
        with storage.write_atomically(
            storage.join(self.location, "versions", f"{next_number:09d}.json")
        ) as file:
            file.write(json.dumps(vars(version), ensure_ascii=False).encode())

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Overwrite the table. ``df`` may be derived from the table's current contents."""
        self.commit(self.write_folders(df), **note)

    def append(self, new_folders: Mapping[str, str], **note: Any) -> None:
        """Append already written folders to the table."""
        current = self.version()
        appended = {
            f"{name}{_APPEND_SEPARATOR}{current.number + 1}": folder
            for name, folder in new_folders.items()
        }
        self.commit(current.folders | appended, **note)

    def compact(self, max_folders: int = 200) -> None:
        """Rewrite the table if it has more than ``max_folders`` folders, preserving its rows and commit metadata."""
        current = self.version()
        if len(current.folders) > max_folders:
            self.replace(self.read_folders(current.folders), **current.note)

    def partitions_among(self, df: DataFrame) -> list[str]:
        """Return the values in the partition column of ``df`` that match an existing partition."""
        partition_col = col(self.partition_by)
        return [
            row[0]
            for row in df.select(partition_col)
            .where(partition_col.isin(self.version().partitions))
            .collect()
        ]

    def replace_partitions(
        self,
        new_folders: Mapping[str, str],
        partitions_to_clear: Iterable[str] = (),
        **note: Any,
    ) -> None:
        """Atomically replace the partitions in ``new_folders`` and empty any others in ``partitions_to_clear``."""
        replaced = {*partitions_to_clear, *new_folders}
        current_folders = self.version().folders
        unchanged = {
            name: folder
            for name, folder in current_folders.items()
            if _parse_partition_value(name) not in replaced
        }
        self.commit(unchanged | dict(new_folders), **note)


def overwrite_table(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and read it back."""
    table = ParquetTable(df.sparkSession, location, df.schema, partition_by)
    table.replace(df)
    return table.read()


def _parse_partition_value(folder_name: str) -> str:
    return folder_name.partition(_APPEND_SEPARATOR)[0]


def _read_latest_version(location: str) -> TableVersion:
    folder = storage.join(location, "versions")
    names = [
        info.base_name
        for info in storage.list_folder(folder)
        if _VERSION_FILE_PATTERN.fullmatch(info.base_name)
    ]
    version = (
        TableVersion(**json.loads(storage.read_bytes(storage.join(folder, max(names)))))
        if names
        else TableVersion()
    )
    return version.with_paths(partial(_to_absolute_path, location))


def _path_prefixes(location: str) -> dict[str, str]:
    return {"./": f"{location}/", "../": f"{location.rpartition('/')[0]}/"}


def _to_relative_path(location: str, folder: str) -> str:
    prefixes = _path_prefixes(location).items()
    return next(
        (
            relative + folder.removeprefix(absolute)
            for relative, absolute in prefixes
            if folder.startswith(absolute)
        ),
        folder,
    )


def _to_absolute_path(location: str, folder: str) -> str:
    prefixes = _path_prefixes(location).items()
    return next(
        (
            absolute + folder.removeprefix(relative)
            for relative, absolute in prefixes
            if folder.startswith(relative)
        ),
        folder,
    )
