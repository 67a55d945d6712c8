"""Run streaming jobs concurrently, stopping all of them on request or when one fails."""

from __future__ import annotations

import itertools
import threading
import time
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweir.session import SHUFFLE_PARTITIONS, default_settings, shuffle_partitions
from tallyweir.streaming.job import JobConflict, StreamJob
from tallyweir.streaming.progress import ProgressRecorder

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Use RocksDB because per-word state can outgrow the JVM heap.
ROCKSDB_SETTINGS = {
    STATE_STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted disk, Spark's default checkpoint file manager spawns a process for every rename.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

POLL_SECONDS = 0.25
FINISH_BATCH_SECONDS = 30
POLLS_PER_SOURCE_CHECK = 100

_START_LOCK = threading.Lock()


def catch_up(job: StreamJob) -> DataFrame:
    """Run a job over all available input and return its stored result."""
    run_jobs([job])
    return job.result()


def run_jobs(
    jobs: Sequence[StreamJob],
    every: str | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Run ``jobs`` and their upstream jobs from saved state, blocking until all have stopped.

    Without ``every``, jobs process the available input and terminate, upstream jobs first. With a
    trigger interval such as ``"30 seconds"``, they poll for input until ``stop`` is set. If one
    job fails, the others are stopped and its error is raised.
    """
    stop = stop or threading.Event()
    stages = [list(jobs)]
    while upstream_jobs := [job.fed_by for job in stages[0] if job.fed_by]:
        stages.insert(0, upstream_jobs)
    all_jobs = [job for stage in stages for job in stage]
    _claim_jobs(all_jobs)
    for stage in [all_jobs] if every else stages:
        if not stop.is_set():
            _run_concurrently(stage, every, stop)


def _claim_jobs(jobs: Sequence[StreamJob]) -> None:
    job_names = [job.name for job in jobs]
    for job in jobs:
        active_query_names = [query.name for query in job.spark.streams.active]
        if job_names.count(job.name) > 1 or job.query_name in active_query_names:
            raise JobConflict(f"two jobs cannot run under the name {job.name!r}")
    for job in jobs:
        job.claim()


def _run_concurrently(
    jobs: Sequence[StreamJob], every: str | None, stop: threading.Event
) -> None:
    with ExitStack() as stack:
        recorders = []
        for job in jobs:
            query = _start_query(job, every)
            stack.callback(query.stop)
            recorder = ProgressRecorder(job, query)
            stack.callback(recorder.record)
            stack.callback(_await_current_batch, query)
            recorders.append(recorder)
        _monitor_queries(recorders, stop)


def _start_query(job: StreamJob, every: str | None) -> StreamingQuery:
    writer = job.writer().queryName(job.query_name)
    writer = writer.option("checkpointLocation", (job.home / "checkpoint").path)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on startup, so queries must be started one at a time.
    with _START_LOCK, default_settings(job.spark, _state_settings(job)):
        return writer.start()


def _state_settings(job: StreamJob) -> dict[str, str]:
    settings = {SHUFFLE_PARTITIONS: str(shuffle_partitions(job.spark))}
    if job.spark.conf.get(STATE_STORE, None) in (None, ROCKSDB):
        settings |= ROCKSDB_SETTINGS
    if job.home.uri.startswith("file:"):
        settings |= MOUNTED_DISK_SETTINGS
    return settings


def _monitor_queries(
    recorders: Sequence[ProgressRecorder], stop: threading.Event
) -> None:
    for poll_count in itertools.count(1):
        active_queries = [
            recorder.query for recorder in recorders if recorder.query.isActive
        ]
        for recorder in recorders:
            recorder.record()
            if error := recorder.query.exception():
                raise error
            if poll_count % POLLS_PER_SOURCE_CHECK == 0:
                recorder.job.check_sources()
        if stop.is_set() or not active_queries:
            break
        active_queries[0].awaitTermination(POLL_SECONDS)
    for recorder in recorders:
        if recorder.query not in active_queries:
            recorder.query.awaitTermination()


def _await_current_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight batch, up to a timeout. An interrupted batch is replayed on restart."""
    deadline = time.monotonic() + FINISH_BATCH_SECONDS
    last_completed_id = _last_batch_id(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _last_batch_id(query) == last_completed_id
        and time.monotonic() < deadline
    ):
        time.sleep(POLL_SECONDS / 5)


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None
