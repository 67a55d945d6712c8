"""Start streaming jobs by name and report their progress metrics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, to_json

from tallyweir.functions.wire import TEXT
from tallyweir.plans import changelogs, joins, objects, records, words
from tallyweir.plans.places import Inputs, Outputs, LocationLike, as_locations
from tallyweir.streaming import progress
from tallyweir.streaming.job import StreamJob
from tallyweir.streaming.runner import run_jobs

STREAM_JOBS: dict[str, Callable[[Inputs, Outputs], StreamJob]] = {
    "word_count_stream": words.word_count_job,
    "word_count_once_stream": words.word_count_once_job,
    "shared_words_stream": words.shared_words_job,
    "watch_updates_live": words.watch_updates_job,
    "top_words_stream": words.top_words_job,
    "frequent_words_approx_stream": words.frequent_words_job,
    "window_join_stream": joins.window_join_job,
    "window_join_once_stream": joins.window_join_once_job,
    "window_join_counts_stream": joins.window_join_counts_job,
    "changelog_upsert_stream": changelogs.changelog_upsert_job,
    "count_tables_join_stream": changelogs.count_tables_join_job,
    "word_count_restore": changelogs.word_count_restore_job,
    "normalize_json_stream": objects.normalize_json_job,
    "object_table_upsert_stream": objects.object_upsert_job,
    "consume_messages_stream": records.consume_messages_job,
    "consume_from_latest": records.consume_from_latest_job,
    "count_by_key_stream": records.count_by_key_job,
    "fan_out_stream": records.fan_out_job,
    "archive_topics_stream": records.archive_topics_job,
    "topic_throughput_stream": records.topic_throughput_job,
}

MAIN_JOBS = ("word_count_stream", "window_join_stream", "shared_words_stream")
MONITORED_JOBS = ("word_count_stream", "window_join_stream")
VALUE_PAIR_TYPE = "struct<left_value: string, right_value: string>"


def start_jobs(
    spark: SparkSession,
    names: Sequence[str],
    data_dir: LocationLike,
    out_dir: LocationLike | None,
    every: str | None = None,
    stop: threading.Event | None = None,
    **options: Any,
) -> list[StreamJob]:
    """Run the named jobs concurrently with :func:`run_jobs` and return them after they stop.

    ``JOB:NAME`` runs a job under an alias with separate state and outputs, e.g. for a second
    consumer group. ``options`` override fields such as ``console_rows`` or ``window`` on the jobs
    that define them.
    """
    inputs, out_dir = Inputs(spark, data_dir), as_locations(spark, out_dir)
    jobs = [_build_job(name, inputs, out_dir) for name in names]
    if unknown_options := set(options).difference(*map(_option_names, jobs)):
        raise ValueError(
            f"none of these jobs has the option {', '.join(sorted(unknown_options))}"
        )
    jobs = [_with_options(job, options) for job in jobs]
    run_jobs(jobs, every, stop)
    return jobs


def run_and_restart_jobs(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Run the three main jobs concurrently, restart them, and report input row counts per run.

    This is a pre-deployment smoke test: the word count, window join and shared words jobs must read
    every row exactly once and reprocess nothing after the restart. Returns ``job_name``,
    ``source_table``, ``run_no`` and ``rows_read``, as observed by the running queries.
    """
    out_dir = as_locations(spark, out_dir)
    start_jobs(spark, MAIN_JOBS, data_dir, out_dir)
    jobs = start_jobs(spark, MAIN_JOBS, data_dir, out_dir)
    report = progress.input_report(progress.read_events(jobs[0].state_dir, MAIN_JOBS))
    return report.withColumnRenamed("source", "source_table")


def stream_progress_report(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Run the word count and window join jobs and report metrics for each micro-batch.

    Returns throughput, duration, state size and late rows per ``job_name``, ``run_no`` and
    ``batch_no``, including earlier runs. Extend the grace period if ``late_rows`` is rising, and
    add executors if ``duration_ms`` is rising.
    """
    jobs = start_jobs(spark, MONITORED_JOBS, data_dir, out_dir)
    return progress.batch_report(
        progress.read_events(jobs[0].state_dir, MONITORED_JOBS)
    )


def run_joins_with_joiner(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Run the window join and the table join with a custom joiner that preserves both values.

    Concatenating or summing loses the individual values, so this joiner publishes both in a JSON
    object. Pass your own ``joiner`` to :func:`start_jobs` in the same way. Returns the results of
    the ``window`` and ``table`` jobs: ``job_name``, ``join_key``, ``left_value`` and
    ``right_value``.
    """

    def join_as_json(left: Column, right: Column) -> Column:
        return to_json(
            struct(left.alias("left"), right.alias("right")).cast(VALUE_PAIR_TYPE)
        )

    def read_result(job: StreamJob, key_col: str, value_col: str) -> DataFrame:
        parsed_values = inline(array(from_json(value_col, VALUE_PAIR_TYPE)))
        id_cols = lit(job.name).alias("job_name"), col(key_col).alias("join_key")
        return job.result().select(*id_cols, parsed_values)

    names = ["window_join_stream:window", "count_tables_join_stream:table"]
    window_job, table_job = start_jobs(
        spark, names, data_dir, out_dir, joiner=join_as_json, codec=TEXT
    )
    return read_result(window_job, "value", "key").union(
        read_result(table_job, "word", "n")
    )


def _build_job(job_spec: str, inputs: Inputs, out_dir: LocationLike) -> StreamJob:
    job_type, _, alias = job_spec.partition(":")
    if job_type not in STREAM_JOBS:
        raise ValueError(f"no such streaming job: {job_type}")
    return STREAM_JOBS[job_type](
        inputs, Outputs(inputs.spark, out_dir, alias or job_type)
    )


def _option_names(job: StreamJob) -> set[str]:
    upstream_options = _option_names(job.fed_by) if job.fed_by else set()
    return {field.name for field in fields(job)} | upstream_options


def _with_options(job: StreamJob, options: Mapping[str, Any]) -> StreamJob:
    overrides = {
        field.name: options[field.name]
        for field in fields(job)
        if field.name in options
    }
    return replace(
        job, fed_by=job.fed_by and _with_options(job.fed_by, options), **overrides
    )
