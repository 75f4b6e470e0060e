"""Alerts for one-hour sliding windows in which most payment attempts fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.types import DoubleType

from tallyhouse.functions.charges import failed, is_decided
from tallyhouse.schemas import TIMESTAMP_NTZ, LONG, build_schema
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.table import ParquetTable

_ALERT_SCHEMA = build_schema(
    window_start=TIMESTAMP_NTZ, attempts=LONG, failures=LONG, failure_rate=DoubleType()
)


class FailureAlerts(StreamJob):
    """Maintains a table of windows with at least ``min_attempts`` attempts and a failure rate above 50%.

    Windows are one hour long and slide every 15 minutes. There is no watermark, so a late charge still counts
    and may retract an alert. The state is two counters per window, so it grows with time (35,040 windows a
    year) rather than with the number of charges.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, location: str, min_attempts: int = 5
    ) -> None:
        super().__init__(spark, location)
        self.min_attempts = min_attempts
        self.alerts = ParquetTable(spark, self.path("alerts"), _ALERT_SCHEMA)

    def prepare(self, charges_df: DataFrame) -> DataFrame:
        attempts = col("attempts")
        failures = col("failures")
        return (
            charges_df.where(is_decided())
            .groupBy(window("created", "60 minutes", "15 minutes"))
            .agg(count("*").alias("attempts"), count_if(failed()).alias("failures"))
            .where((attempts >= self.min_attempts) & (failures * 2 > attempts))
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "failure_rate": failures / attempts,
                }
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.replace(batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()
