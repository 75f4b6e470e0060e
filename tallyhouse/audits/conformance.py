"""Validate each snapshot's charge files against the declared schema before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.errors import BatchRejected
from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import local_frame
from tallyhouse.schemas import CHARGES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.bucket import Bucket

_OUTCOME_SCHEMA = "folder_name string, outcome string, bad_column string, rows_accepted long, amount_total long"


def check_charge_conformance(bucket: Bucket) -> DataFrame:
    """Return one row per complete snapshot: ``ok`` with control totals, or the rejection reason and column."""

    def check_snapshot(folder: str) -> tuple:
        try:
            charges = bucket.table_files(folder, CHARGES).read()
        except BatchRejected as exc:
            return folder, exc.reason.value, exc.column, 0, 0
        return folder, "ok", None, *charges.agg(count("*"), total("amount")).first()

    folders = [row.folder_name for row in bucket.complete_snapshots().collect()]
    return local_frame(
        bucket.spark,
        run_concurrently(bucket.spark, check_snapshot, folders),
        _OUTCOME_SCHEMA,
    )
