"""Tests for streaming jobs, including recovery from a crash during a micro-batch."""

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.frames import local_frame
from tallyhouse.schemas import (
    CHARGES,
    LINE_ITEMS,
    PRICES,
    PRODUCTS,
    STRING,
    build_schema,
)
from tallyhouse.streaming.failure_alerts import FailureAlerts
from tallyhouse.streaming.job import read_file_stream
from tallyhouse.streaming.key_watch import KeyQualityMonitor
from tallyhouse.streaming.paid_lines import PaidLines
from tests.compare import assert_rows_equal
from tests.crashes import crash_before_commit
from tests.work import measured

OLD = "2024010100"
NEW = "2024010106"
UNFINISHED = "2024010112"
MAY = datetime(2023, 5, 1)
JUNE = datetime(2023, 6, 1)
EXPORTED_CHARGES_SCHEMA = CHARGES.extended(folder_name=STRING, mode_name=STRING).schema


class StreamInputFolder:
    """A file stream source directory that tests write synthetic rows to."""

    def __init__(self, spark, path, schema, max_bytes=None) -> None:
        path.mkdir()
        self.stream = read_file_stream(spark, str(path), schema, max_bytes)
        self.files = (path / f"{i}.parquet" for i in count())

    def drop(self, *rows: tuple) -> None:
        pq.write_table(
            local_frame(self.stream.sparkSession, rows, self.stream.schema).toArrow(),
            next(self.files),
        )


@pytest.fixture
def stumble(monkeypatch):
    """Return a runner that crashes a job after the given number of commits, then restarts it."""

    def run(job, *sources: StreamInputFolder, commits: int) -> None:
        streams = [source.stream for source in sources]
        with crash_before_commit(monkeypatch, commits, RuntimeError):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job.catch_up(*streams)
        job.catch_up(*streams)

    return run


@pytest.fixture
def die_after_commit(monkeypatch):
    """Return a runner that crashes a job between its table writes and checkpoint commit, then restarts it."""

    def run(job, *sources: StreamInputFolder) -> None:
        streams = [source.stream for source in sources]
        original_apply = job.apply

        def apply_then_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(job, "apply", apply_then_crash)
            job.catch_up(*streams)
        job.catch_up(*streams)

    return run


@pytest.fixture(autouse=True)
def few_state_stores(setting):
    setting("spark.sql.shuffle.partitions", 2)


def exported(
    charge_id, folder, amount, created=MAY, status="succeeded", mode="livemode"
) -> tuple:
    return charge_id, status, None, created, "usd", amount, folder, mode


def test_detects_duplicate_keys_across_micro_batches(
    spark, tmp_path, stumble, die_after_commit
):
    source = StreamInputFolder(
        spark,
        tmp_path / "in",
        build_schema(id=STRING, folder_name=STRING, mode_name=STRING),
    )
    job = KeyQualityMonitor(spark, str(tmp_path / "job"))
    source.drop(
        *((str(n), OLD, "livemode") for n in range(20_000)),
        ("0", "", "livemode"),
        ("0", OLD, "testmode"),
    )
    job.catch_up(source.stream)
    assert_rows_equal(
        job.result(), [(OLD, 20_000, 0, 20_000, 0, True), ("", 1, 0, 1, 0, True)]
    )
    source.drop(
        ("0", OLD, "livemode"), ("new", OLD, "livemode"), (None, NEW, "livemode")
    )
    die_after_commit(job, source)
    source.drop(("0", OLD, "livemode"), (None, NEW, "livemode"))
    stumble(job, source, commits=0)
    assert_rows_equal(
        job.result(),
        [
            (OLD, 20_003, 0, 20_001, 1, False),
            ("", 1, 0, 1, 0, True),
            (NEW, 2, 2, 0, 0, False),
        ],
    )


def test_stream_join_emits_each_pair_once_in_any_arrival_order(
    spark, frame, tmp_path, stumble, die_after_commit
):
    charges = StreamInputFolder(spark, tmp_path / "c", CHARGES.schema)
    lines = StreamInputFolder(spark, tmp_path / "l", LINE_ITEMS.schema)
    job = PaidLines(
        frame([("p", "d")], PRICES.schema),
        frame([("d", "Tea")], PRODUCTS.schema),
        str(tmp_path / "job"),
    )
    charges.drop(
        ("c1", "succeeded", "i", MAY, "usd", 1), ("no", "failed", "i", MAY, "usd", 1)
    )
    lines.drop(("l1", "i", "p"), ("loose", None, "p"))
    stumble(job, charges, lines, commits=0)
    charges.drop(
        ("c2", "succeeded", "i", None, "usd", 1),
        ("loose", "succeeded", None, MAY, "usd", 1),
    )
    lines.drop(("l2", "i", "unknown"))
    die_after_commit(job, charges, lines)
    assert_rows_equal(
        job.result(),
        [
            ("c1", "l1", "i", MAY, "d", "Tea"),
            ("c1", "l2", "i", MAY, None, None),
            ("c2", "l1", "i", None, "d", "Tea"),
            ("c2", "l2", "i", None, None, None),
        ],
    )


def measure_rows_per_micro_batch(
    job, monkeypatch, *sources: StreamInputFolder
) -> list[int]:
    """Run the job and return the total number of rows read and shuffled in each micro-batch."""
    row_counts, original_apply = [], job.apply

    def apply_with_metrics(batch_df, batch_id):
        with measured(job.spark) as metrics:
            original_apply(batch_df, batch_id)
        row_counts.append(metrics["read"] + metrics["shuffled"])

    monkeypatch.setattr(job, "apply", apply_with_metrics)
    job.catch_up(*(source.stream for source in sources))
    return row_counts


def test_validation_cost_is_constant_across_equal_micro_batches(
    spark, tmp_path, monkeypatch
):
    source = StreamInputFolder(
        spark,
        tmp_path / "in",
        build_schema(id=STRING, folder_name=STRING, mode_name=STRING),
        max_bytes=1,
    )
    job = KeyQualityMonitor(spark, str(tmp_path / "job"))
    for batch_index in range(10):
        source.drop(
            *(
                (str(key), OLD, "livemode")
                for key in range(90 * batch_index, 90 * batch_index + 100)
            )
        )
    row_counts = measure_rows_per_micro_batch(job, monkeypatch, source)
    assert len(row_counts) == 10 and 0 < max(row_counts) <= 1.1 * min(row_counts)
    assert_rows_equal(job.result(), [(OLD, 1000, 0, 910, 90, False)])


def test_stream_join_cost_is_constant_across_equal_micro_batches(
    spark, frame, tmp_path, monkeypatch
):
    charges, lines = (
        StreamInputFolder(spark, tmp_path / spec.name, spec.schema, max_bytes=1)
        for spec in (CHARGES, LINE_ITEMS)
    )
    job = PaidLines(
        frame([], PRICES.schema), frame([], PRODUCTS.schema), str(tmp_path / "job")
    )
    for batch_index in range(10):
        invoice_ids = [f"{batch_index}-{i}" for i in range(50)]
        charges.drop(
            *(
                (invoice_id, "succeeded", invoice_id, MAY, "usd", 1)
                for invoice_id in invoice_ids
            )
        )
        lines.drop(*((invoice_id, invoice_id, None) for invoice_id in invoice_ids))
    row_counts = measure_rows_per_micro_batch(job, monkeypatch, charges, lines)
    assert len(row_counts) == 10 and 0 < max(row_counts) <= 1.1 * min(row_counts)
    assert job.result().count() == 500


def test_late_arriving_successes_retract_alerts(spark, tmp_path, stumble):
    def at(hour: int, minute: int) -> datetime:
        return datetime(2023, 3, 12, hour, minute)

    source = StreamInputFolder(spark, tmp_path / "in", CHARGES.schema)
    job = FailureAlerts(spark, str(tmp_path / "job"))
    source.drop(
        *[("f", "failed", None, at(2, 30), "usd", 1)] * 5,
        ("s", "succeeded", None, JUNE, "usd", 1),
    )
    job.catch_up(source.stream)
    assert_rows_equal(
        job.result(),
        [(start, 5, 5, 1.0) for start in (at(1, 45), at(2, 0), at(2, 15), at(2, 30))],
    )
    source.drop(*[("s", "succeeded", None, at(2, 14), "usd", 1)] * 5)
    stumble(job, source, commits=0)
    assert_rows_equal(job.result(), [(at(2, 15), 5, 5, 1.0), (at(2, 30), 5, 5, 1.0)])


def count_state_entries(job) -> int:
    return job.spark.read.format("statestore").load(job.path("progress")).count()


def test_validation_state_has_one_entry_per_shard_rather_than_per_id(spark, tmp_path):
    source = StreamInputFolder(
        spark,
        tmp_path / "in",
        build_schema(id=STRING, folder_name=STRING, mode_name=STRING),
    )
    job = KeyQualityMonitor(spark, str(tmp_path / "job"))
    source.drop(
        *(
            (key, OLD, "livemode")
            for key in [*map(str, range(3000)), *["0", None] * 11_000]
        )
    )
    source.drop(
        *((key, None, "livemode") for key in ("", "", "a", "A", "a ", "a\0", None))
    )
    job.catch_up(source.stream)
    assert count_state_entries(job) <= 2 * 256
    assert_rows_equal(
        job.result(), [(OLD, 25_000, 11_000, 3000, 1, False), (None, 7, 1, 5, 1, False)]
    )
