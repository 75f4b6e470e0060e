"""Collect Spark task metrics from the application's status store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics for the Spark jobs run inside the block, populated on exit.

    It holds the job count (``jobs``), row counts (``read``, ``shuffled``, ``written``) and ``result_bytes``.
    ``held_by_writers`` is the peak execution memory (used for sorts, joins and aggregations) in bytes,
    summed over the stages that write output.
    """
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, scala_context.dagScheduler().numTotalJobs())
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        sid
        for job_id in job_ids
        for sid in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }:
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(result_bytes=stage.resultSize())
        if stage.outputRecords():
            metrics.update(held_by_writers=stage.peakExecutionMemory())
