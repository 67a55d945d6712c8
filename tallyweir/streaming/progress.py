"""Persistent run and batch history for streaming jobs, and reports built from it.

Spark keeps only a query's recent progress, and only in memory. The runner saves each event as a
JSON line in the job's state directory, where any session can query it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    lit,
    size,
    timestamp_millis,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyweir.sources.files import ClusterPath
from tallyweir.streaming.job import StreamJob

EVENT_SCHEMA = """
    job_name string,
    run_no int,
    sources array<string>,
    batch struct<
        batchId: bigint,
        timestamp: timestamp,
        batchDuration: bigint,
        numInputRows: bigint,
        inputRowsPerSecond: double,
        processedRowsPerSecond: double,
        stateOperators: array<struct<
            numRowsTotal: bigint,
            numRowsRemoved: bigint,
            memoryUsedBytes: bigint>>,
        observedMetrics: map<string, struct<rows: bigint>>>,
    own struct<
        state_rows: bigint,
        state_bytes: bigint,
        released_rows: bigint,
        late_rows: bigint,
        watermark_ms: bigint>
"""


class ProgressRecorder:
    """Saves a start event for a job run, then a progress event for each completed batch."""

    def __init__(self, job: StreamJob, query: StreamingQuery) -> None:
        self.job, self.query = job, query
        runs_dir = job.home / "runs"
        run_no = max(map(int, runs_dir.visible_names()), default=0) + 1
        source_names = sorted({topic.name for topic in job.sources})
        self._run = {"job_name": job.name, "run_no": run_no, "sources": source_names}
        self._folder = runs_dir / str(run_no)
        self._saved_up_to = -1
        self._looked_at: str | None = None
        (self._folder / "start.json").publish_text(json.dumps(self._run))

    def record(self) -> None:
        """Save progress for the batches completed since the last call."""
        last_progress = self.query.lastProgress
        if last_progress is None or last_progress.timestamp == self._looked_at:
            return
        self._looked_at = last_progress.timestamp
        for progress in self.query.recentProgress:
            # Spark also reports progress for idle triggers, which are skipped here.
            if (
                progress.batchId > self._saved_up_to
                and "addBatch" in progress.durationMs
            ):
                custom_metrics = self.job.figures(progress.batchId)
                event = {
                    **self._run,
                    "batch": json.loads(progress.json),
                    "own": custom_metrics,
                }
                (self._folder / f"batch-{progress.batchId}.json").publish_text(
                    json.dumps(event)
                )
                self._saved_up_to = progress.batchId


def read_events(state_dir: ClusterPath, job_names: Sequence[str] = ()) -> DataFrame:
    """Read the events of the given jobs (default: all). ``batch`` is null for run start events."""
    runs_dirs = [
        state_dir / name / "runs" for name in job_names or state_dir.visible_names()
    ]
    reader = state_dir.spark.read.schema(EVENT_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    return reader.json([runs_dir.path for runs_dir in runs_dirs if runs_dir.exists()])


def batch_report(events_df: DataFrame) -> DataFrame:
    """Return one row per batch with its input rows, duration, state size and late row count.

    Each late record is counted once. The arrival rate is null for the first batch of a run, which
    has no previous batch to measure from. Metrics that a job does not track are also null.
    """

    def get_state_metric(name: str, spark_metric: str) -> Column:
        operator_values = col(f"batch.stateOperators.{spark_metric}")
        total = aggregate(operator_values, lit(0).cast("long"), lambda acc, x: acc + x)
        return coalesce(f"own.{name}", when(size(operator_values) > 0, total)).alias(
            name
        )

    arrival_rate = col("batch.inputRowsPerSecond")
    has_arrival_rate = (arrival_rate > 0) | (col("batch.numInputRows") == 0)
    return events_df.filter(col("batch").isNotNull()).select(
        "job_name",
        "run_no",
        col("batch.batchId").alias("batch_no"),
        col("batch.timestamp").alias("started_at"),
        col("batch.batchDuration").alias("duration_ms"),
        col("batch.numInputRows").alias("input_rows"),
        when(has_arrival_rate, arrival_rate).alias("arrived_per_second"),
        col("batch.processedRowsPerSecond").alias("processed_per_second"),
        get_state_metric("state_rows", "numRowsTotal"),
        get_state_metric("state_bytes", "memoryUsedBytes"),
        get_state_metric("released_rows", "numRowsRemoved"),
        coalesce("own.late_rows", lit(0)).alias("late_rows"),
        timestamp_millis("own.watermark_ms").alias("watermark"),
    )


def input_report(events_df: DataFrame) -> DataFrame:
    """Return ``rows_read`` per job, ``source`` and run. Runs with no new input report 0."""
    row_count = try_element_at("batch.observedMetrics", col("source"))["rows"]
    return (
        events_df.withColumn("source", explode("sources"))
        .groupBy("job_name", "source", "run_no")
        .agg(coalesce(F.sum(row_count), lit(0)).alias("rows_read"))
    )
