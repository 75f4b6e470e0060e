"""File system access using Spark paths and URIs, available on both the driver and executors."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = {"s3", "s3a", "s3n", "gs", "abfs", "abfss", "wasb", "wasbs"}

# Hadoop ``fs.s3a.*`` settings mapped to Arrow option names.
_S3_OPTION_NAMES = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}

# Spark's S3 settings per bucket, populated by ``qualify_location``. Tasks receive a copy along with this module.
_s3_options: dict[str, dict[str, str]] = {}


def join(location: str, *parts: str) -> str:
    return "/".join([location.rstrip("/"), *parts])


def qualify_location(spark: SparkSession, location: str | os.PathLike) -> str:
    """Qualify a bare path with Spark's default file system so that executors resolve it the same way."""
    location = os.fspath(location)
    if uri := _URI_PATTERN.fullmatch(location):
        if uri["scheme"] in ("s3", *_ARROW_SCHEMES):
            _s3_options[uri["host"]] = _read_s3_options(spark, uri["host"])
        return location.rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"{location!r} must be an absolute path or a URI")
    return qualify_location(spark, join(default_fs, location.strip("/")))


def is_object_store(location: str) -> bool:
    """Return whether a qualified location is in an object store, where keys are free-form strings."""
    return location.partition(":")[0] in _OBJECT_STORES


def literal_pattern(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and a path within it."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return arrow_fs.LocalFileSystem(), os.path.abspath(
            uri["path"] if uri else location
        )
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    if scheme == "s3" and _s3_options.get(uri["host"]):
        fs = arrow_fs.S3FileSystem(**_s3_options[uri["host"]])
        root = uri["host"]
    else:
        fs, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}/")
    return fs, (root.rstrip("/") + (uri["path"] or "")).rstrip("/")


def list_folder(location: str) -> list[arrow_fs.FileInfo]:
    """List a folder non-recursively. Return an empty list if it does not exist."""
    fs, path = resolve_filesystem(location)
    return fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))


def make_folder(location: str) -> str:
    fs, path = resolve_filesystem(location)
    fs.create_dir(path)
    return location


def read_bytes(location: str) -> bytes:
    fs, path = resolve_filesystem(location)
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


@contextmanager
def write_atomically(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file and move it into place on success, so readers never see a partial write."""
    fs, path = resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def _read_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the endpoint, region and credentials that Spark uses for a bucket, as Arrow options."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    options = {
        option: value
        for name, option in _S3_OPTION_NAMES.items()
        if (value := get_setting(name))
    }
    if options and not options.keys() & {"region", "endpoint_override"}:
        options["region"] = _s3_options.get(bucket, {}).get(
            "region"
        ) or arrow_fs.resolve_s3_region(bucket)
    return options | (
        {"scheme": "http"} if get_setting("connection.ssl.enabled") == "false" else {}
    )
