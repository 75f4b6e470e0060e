"""Small synthetic buckets, written file by file, and delete helpers for them."""

from __future__ import annotations

import sys
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from tallyhouse import storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOW = datetime(2024, 1, 30, 19)


def delete_files(root: str, keys: list[str]) -> None:
    """Delete files from a test bucket, along with any parent folders left empty."""
    bucket_path = Path(storage.resolve_filesystem(root)[1])
    for key in keys:
        (bucket_path / key).unlink()
        for folder in Path(key).parents[:-1]:
            with suppress(OSError):
                (bucket_path / folder).rmdir()


def noop_delete(root: str, keys: list[str]) -> None:
    """Simulate an object store that accepts a delete request but deletes nothing."""
