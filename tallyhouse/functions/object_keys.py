"""Object key conventions for the bucket. Data files are stored at ``<snapshot>/<mode>/<table>/<file>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    octet_length,
    split,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

# The provider's names for production data and for the snapshot completion marker.
LIVE_MODE = "livemode"
MARKER_NAME = "coreapi_SUCCESS"

# Snapshots are named YYYYMMDDHH, but any ten ASCII digits are accepted. Names are compared lexicographically.
SNAPSHOT_NAME = "[0-9]{10}"


def is_snapshot_name(name: Column) -> Column:
    return name.rlike(rf"\A{SNAPSHOT_NAME}\z")


def extract_top_folder(key: Column) -> Column:
    """Return the first path segment of a key, or null for a file at the bucket root."""
    return when(key.contains("/"), substring_index(key, "/", 1))


def extract_snapshot_folder(key: Column) -> Column:
    """Return the snapshot folder containing a key, or null if there is none."""
    return when(key.rlike(rf"\A{SNAPSHOT_NAME}/"), substring(key, 1, 10))


def is_marker(key: Column, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> Column:
    """Check whether a key exactly matches a snapshot's completion marker path."""
    suffix = f"/{mode}/{marker}"
    return key.endswith(suffix) & key.eqNullSafe(
        concat(extract_snapshot_folder(key), lit(suffix))
    )


def snapshot_time(name: Column) -> Column:
    """Parse a folder name as a timestamp, returning null if it is not a valid date and hour."""
    year, month, day, hour = (
        substring(name, start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2), (9, 2))
    )
    timestamp = try_make_timestamp_ntz(year, month, day, hour, lit(0), lit(0))
    return when(is_snapshot_name(name) & (year >= 1), timestamp)


def has_path_traversal(key: Column) -> Column:
    """Check whether a key, used as a path, could resolve outside its leading folder."""
    padded_key = concat(lit("/"), key, lit("/"))
    return key.startswith("/") | padded_key.contains("/../") | key.contains("\0")


def is_normalized_path(key: Column) -> Column:
    """Check whether a key is a normalized path, with no empty, ``.`` or ``..`` segments."""
    padded_key = concat(lit("/"), key, lit("/"))
    return ~(
        has_path_traversal(key) | padded_key.contains("//") | padded_key.contains("/./")
    )


def is_file_path(key: Column) -> Column:
    """Check whether a key is a valid relative file path. Object stores allow keys that file systems do not."""
    valid_length = (octet_length(key) <= 255) | forall(
        split(key, "/"), lambda part: octet_length(part) <= 255
    )
    return is_normalized_path(key) & valid_length
