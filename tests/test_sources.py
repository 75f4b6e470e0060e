"""Tests for snapshot discovery, storage location resolution, and schema drift handling."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from tallyhouse import storage
from tallyhouse.errors import BatchRejected, RejectionReason
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.schemas import (
    BOOLEAN,
    LEDGER,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    TableSpec,
    build_schema,
)
from tallyhouse.sources.snapshots import (
    get_latest_pending_snapshot,
    get_latest_snapshot_name,
)
from tests.compare import assert_rows_equal

DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 0, 123456)


def make_charges_table(**overrides) -> pa.Table:
    defaults = dict(
        id=["c"],
        status=["failed"],
        invoice_id=["i"],
        created=[DST_GAP_TIMESTAMP],
        currency=["usd"],
        amount=[5],
    )
    return pa.table(defaults | overrides)


def capture_rejection(read_fn) -> tuple:
    with pytest.raises(BatchRejected) as exc_info:
        read_fn()
    return exc_info.value.reason, exc_info.value.column


def test_older_snapshot_is_not_pending_once_latest_is_recorded(frame):
    complete_df = frame([("2024010100",), ("2024010106",)], "folder_name string")
    assert_rows_equal(
        get_latest_pending_snapshot(
            complete_df, frame([("2024010100", None)], LEDGER.schema)
        ),
        [("2024010106",)],
    )
    assert_rows_equal(
        get_latest_pending_snapshot(
            complete_df, frame([("2024010106", None)], LEDGER.schema)
        ),
        [],
    )


@pytest.mark.parametrize(
    ("value", "declared", "expected"),
    [
        ("' -12.00 '", LONG, -12),
        ("3.0D", LONG, 3),
        ("7Y", STRING, "7"),
        ("X'C3A9'", STRING, "é"),
        ("'true'", BOOLEAN, True),
        ("0", BOOLEAN, False),
        (f"DATE '{date(2023, 3, 12)}'", TIMESTAMP_NTZ, datetime(2023, 3, 12)),
        (f"TIMESTAMP '{DST_GAP_TIMESTAMP} UTC'", TIMESTAMP_NTZ, DST_GAP_TIMESTAMP),
        ("NULL", TIMESTAMP_NTZ, None),
    ],
)
def test_lossless_conversions(spark, value, declared, expected):
    spec = TableSpec("t", build_schema(id=STRING, value=declared))
    assert_rows_equal(
        conform_to_schema(spark.sql(f"SELECT {value} AS value, 'k' AS id"), spec),
        [("k", expected)],
    )


@pytest.mark.parametrize(
    ("value", "declared"),
    [
        ("'12.5'", LONG),
        ("''", LONG),
        ("'9223372036854775808'", LONG),
        ("2.5BD", LONG),
        ("1e17D", LONG),
        ("DOUBLE('NaN')", LONG),
        ("X'FF'", STRING),
        ("array('a')", STRING),
        ("2", BOOLEAN),
        ("'2023-02-30'", TIMESTAMP_NTZ),
        ("'2023-03-12 02:30:00+02:00'", TIMESTAMP_NTZ),
        ("1678588200", TIMESTAMP_NTZ),
    ],
)
def test_lossy_conversions_are_rejected(spark, value, declared):
    spec = TableSpec("t", build_schema(id=STRING, value=declared))
    df = spark.sql(f"SELECT {value} AS value, 'k' AS id")
    assert capture_rejection(lambda: conform_to_schema(df, spec)) == (
        RejectionReason.BAD_VALUE,
        "value",
    )


def test_paths_and_uris_are_normalized(spark, tmp_path):
    path = f"{tmp_path}/a b%20c"
    assert {
        storage.resolve_filesystem(location)[1]
        for location in (path, f"file:{path}", f"file://{path}/")
    } == {path}
    assert storage.qualify_location(spark, path) == f"file:{path}"
    assert (
        storage.qualify_location(spark, "s3a://made-up-bucket/exports/")
        == "s3a://made-up-bucket/exports"
    )


def test_s3a_config_propagates_to_driver_and_executor_filesystems(spark, setting):
    # The buckets and endpoint are fake; the test never connects to them.
    setting("fs.s3a.endpoint", "store.example.test")
    setting("fs.s3a.endpoint.region", "eu-west-1")
    setting("fs.s3a.bucket.far.endpoint.region", "ap-south-1")
    default_uri, override_uri = (
        storage.qualify_location(spark, f"s3a://{name}/exports")
        for name in ("near", "far")
    )
    filesystem, path = storage.resolve_filesystem(default_uri)
    assert (filesystem.region, path) == ("eu-west-1", "near/exports")

    def get_task_region(_):
        yield pa.record_batch(
            {"region": [storage.resolve_filesystem(override_uri)[0].region]}
        )

    assert_rows_equal(
        spark.range(1, numPartitions=1).mapInArrow(get_task_region, "region string"),
        [("ap-south-1",)],
    )
