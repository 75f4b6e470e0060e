"""Read and write web page archives as dictionary-compressed WARC files, deduplicating large payloads.

An archive is a folder of ``.warc.zst`` files (:mod:`tallyhouse.llm.warc_files`) and a Parquet table,
``manifest``, that lists them. Spark commits that table, so it references only files from successful task
attempts. A lost executor can leave orphaned files, but never duplicate or missing records.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse import storage
from tallyhouse.llm.columns import unwrap, utf8_bytes
from tallyhouse.llm.grouping import look_up
from tallyhouse.llm.warc_files import WarcRecord, read_file, write_file
from tallyhouse.operators.skew import HotKeys, salted_join
from tallyhouse.scratch import materialize

_MANIFEST = "manifest"
_MANIFEST_FIELDS = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_PAGE_ID_FIELD = "Page-ID"
_DEFAULT_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 4 << 20
_PAGES_PER_BATCH = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row to a new folder and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest page id becomes the
    response and the rest become revisits of it. Null ids sort lowest, and rows tied for highest are all responses.
    Null html is written as an empty payload, and a null or empty URL as ``about:blank``. Invalid URL characters
    are percent-encoded. Empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    folder = storage.make_folder(storage.qualify_location(spark, folder))
    pages = pages.select(
        col("page_id").cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    pages = pages.withColumn("digest", unhex(sha1("payload")))

    is_large = octet_length("payload") >= min_revisit_bytes
    digests = materialize(
        pages.select("page_id", "url", "digest", is_large.alias("is_large")), "digests"
    )
    originals = (
        digests.where("is_large")
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .select("digest", "original")
    )
    with_originals = salted_join(
        pages, materialize(originals, "originals"), HotKeys(digests, "digest"), "left"
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    manifest = with_originals.mapInArrow(
        partial(_write_files, folder, date, level, file_bytes), _MANIFEST_FIELDS
    )
    manifest.write.parquet(storage.join(folder, _MANIFEST))
    return _read_manifest(spark, folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per WARC record, using one task per file.

    The columns are ``file``, ``offset``, ``record_id``, ``record_type``, ``refers_to_record``, ``page_id``,
    ``url``, ``payload_digest`` (SHA-1 in hex) and ``payload``, which is null for a revisit. A payload that does
    not match its digest fails the job.
    """
    folder = storage.qualify_location(spark, folder)
    files = _read_manifest(spark, folder).select("file")
    repartitioned = files.repartition(max(files.count(), 1))
    return repartitioned.mapInArrow(
        partial(_read_files, folder), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Join revisits to their responses, adding ``refers_to`` (response page id) and copying ``inherited_columns``."""
    rows = materialize(
        records.select(struct("*").alias("record"), "refers_to_record"), "records"
    )
    response = struct(
        *(col("record")[name].alias(name) for name in ("page_id", *inherited_columns))
    )
    responses = (
        rows.where(col("record.record_type") == "response")
        .select(
            col("record.record_id").alias("refers_to_record"),
            response.alias("response"),
        )
        .join(
            rows.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = {
        name: coalesce(col("response")[name], col("record")[name])
        for name in inherited_columns
    }
    is_revisit = col("refers_to_record").isNotNull()
    return (
        look_up(
            rows.where(is_revisit),
            materialize(responses, "responses"),
            "refers_to_record",
            how="left",
        )
        .unionByName(rows.where(~is_revisit), allowMissingColumns=True)
        .transform(unwrap, "record", {**resolved, "refers_to": col("response.page_id")})
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_FIELDS).parquet(
        storage.literal_pattern(storage.join(folder, _MANIFEST))
    )


def _write_files(
    folder: str,
    date: str,
    level: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(date, **page).serialize()
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_BATCH)
        for page in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
    )
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        fs, path = storage.resolve_filesystem(storage.join(folder, name))
        with fs.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            n_records = write_file(
                stream, chain([first_record], records), level, file_bytes
            )
            n_bytes = stream.tell()
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _build_record(
    date: str,
    digest: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> WarcRecord:
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields[_PAGE_ID_FIELD] = str(page_id)
    if not is_revisit:
        return WarcRecord(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(digest, **original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return WarcRecord(fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _record_id(digest: bytes, page_id: int | None, url: str | None) -> str:
    """Derive a deterministic id from the page, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=string.punctuation)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        fs, path = storage.resolve_filesystem(storage.join(folder, name))
        with fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for offset, record in read_file(stream):
                rows.append({"file": name, "offset": offset, **_record_to_row(record)})
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = (
        record.block.partition(b"\r\n\r\n")[2]
        if fields["WARC-Type"] == "response"
        else None
    )
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "page_id": int(fields[_PAGE_ID_FIELD]) if _PAGE_ID_FIELD in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest.hex(),
        "payload": payload,
    }
