"""Tests for streaming job startup, shutdown and conflict detection."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tallyweir.plans import operations, words
from tallyweir.plans.operations import start_jobs
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.topics import open_topic
from tallyweir.streaming import runner
from tallyweir.streaming.counts import KeyCount, WordCount
from tallyweir.streaming.job import JobConflict
from tallyweir.streaming.runner import STATE_STORE, run_jobs
from tests.support import assert_rows_equal, append_input_files, record, collect_rows


@pytest.fixture
def job(spark, tmp_path):
    append_input_files(tmp_path, text_lines=[record(0, "k", "one two two")])
    return WordCount(
        name="words",
        state_dir=ClusterPath(spark, f"{tmp_path}/state"),
        lines=open_topic(spark, f"{tmp_path}/text_lines.parquet"),
        changelog=open_topic(spark, f"{tmp_path}/counts"),
    )


def wait_until(condition, future):
    deadline = time.monotonic() + 120
    while not condition():
        assert not future.done(), future.result()
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_job_name_conflicts_are_rejected(spark, tmp_path, job):
    run_jobs([job])
    shared_kwargs = {
        "name": job.name,
        "state_dir": job.state_dir,
        "changelog": job.changelog,
    }
    conflicting_jobs = [
        KeyCount(**shared_kwargs, records=job.lines),
        replace(job, once=True),
        replace(job, lines=open_topic(spark, f"{tmp_path}/elsewhere")),
    ]
    for conflicting_job in conflicting_jobs:
        with pytest.raises(JobConflict, match="different job"):
            run_jobs([conflicting_job])
    with pytest.raises(JobConflict, match="two jobs"):
        run_jobs([job, job])
    equivalent_topic = open_topic(spark, f"file:{tmp_path}/counts/")
    run_jobs([replace(job, console_rows=0, changelog=equivalent_topic)])
    assert_rows_equal(job.result(), [("one", 1), ("two", 2)])


def test_output_ownership_conflicts_are_rejected(spark, tmp_path, job):
    run_jobs([job])
    conflicting_jobs = [
        replace(job, name="second"),
        replace(job, state_dir=ClusterPath(spark, f"{tmp_path}/fresh")),
        replace(job, name="into-its-input", changelog=job.lines),
    ]
    for conflicting_job in conflicting_jobs:
        with pytest.raises(JobConflict, match="another job"):
            run_jobs([conflicting_job])


def test_path_traversal_in_job_name_is_rejected(job):
    with pytest.raises(ValueError, match="job name"):
        replace(job, name="../words")


def test_unknown_job_names_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no such streaming job: nonsense"):
        start_jobs(spark, ["nonsense"], tmp_path, tmp_path)


def test_consumer_groups_track_offsets_independently(spark, tmp_path):
    def append_and_consume(offset, *groups):
        append_input_files(tmp_path, message_log=[record(offset, topic="t")])
        names = [f"consume_messages_stream:{group}" for group in groups]
        jobs = start_jobs(spark, names, tmp_path, tmp_path / "out")
        return [job.result().select("batch_no", "log_offset") for job in jobs]

    append_and_consume(7, "billing")
    billing, audit = append_and_consume(8, "billing", "audit")
    assert_rows_equal(billing, [(0, 7), (1, 8)])
    assert_rows_equal(audit, [(0, 7), (0, 8)])
    with pytest.raises(JobConflict, match="different job"):
        start_jobs(spark, ["archive_topics_stream:billing"], tmp_path, tmp_path / "out")


def test_start_jobs_forwards_supported_options_and_rejects_others(spark, tmp_path):
    left = [record(0, "k", "a")]
    right = [record(0, "k", "b", 45_000)]
    append_input_files(tmp_path, left_records=left, right_records=right)
    names = ["window_join_counts_stream"]
    window = timedelta(minutes=1)
    (count_job,) = start_jobs(spark, names, tmp_path, None, window=window)
    assert_rows_equal(count_job.result(), [("a-b", 1)])
    with pytest.raises(ValueError, match="option window"):
        start_jobs(spark, ["word_count_stream"], tmp_path, None, window=window)


def test_run_jobs_preserves_session_config(spark, job):
    original_conf = spark.conf.getAll
    run_jobs([job])
    assert spark.conf.getAll == original_conf and STATE_STORE not in original_conf


def test_all_jobs_stop_when_one_fails(spark, tmp_path, job):
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken/part.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    topics = {"lines": f"{tmp_path}/broken", "changelog": f"{tmp_path}/unused"}
    failing_job = replace(
        job, name="failing", **{k: open_topic(spark, v) for k, v in topics.items()}
    )
    with pytest.raises(StreamingQueryException):
        run_jobs([job, failing_job], every="100 milliseconds")
    assert not spark.streams.active
    run_jobs([job])
    assert_rows_equal(job.result(), [("one", 1), ("two", 2)])


def test_started_jobs_stop_when_another_cannot_start(spark, tmp_path, job):
    class FailingWordCount(WordCount):
        def writer(self):
            assert spark.streams.active
            raise OSError("made-up failure")

    topics = {"lines": job.lines, "changelog": open_topic(spark, f"{tmp_path}/unused")}
    failing_job = FailingWordCount(name="failing", state_dir=job.state_dir, **topics)
    with pytest.raises(OSError, match="made-up failure"):
        run_jobs([job, failing_job], every="100 milliseconds")
    assert not spark.streams.active


def test_job_name_is_reusable_after_missing_source_error(spark, tmp_path, job):
    topics = {"lines": f"{tmp_path}/missing", "changelog": f"{tmp_path}/unused"}
    failing_job = replace(
        job, name="failing", **{k: open_topic(spark, v) for k, v in topics.items()}
    )
    with pytest.raises(AnalysisException):
        run_jobs([job, failing_job], every="100 milliseconds")
    assert not spark.streams.active
    run_jobs([replace(failing_job, lines=job.lines)])


def test_chained_jobs_start_on_empty_topics_and_run_until_stopped(spark, tmp_path):
    for name in ("left_records", "right_records"):
        (tmp_path / f"{name}.parquet").mkdir()
    stop_event, name = threading.Event(), "window_join_counts_stream"
    with ThreadPoolExecutor() as pool:
        args = [
            spark,
            [name],
            tmp_path,
            tmp_path / "out",
            "100 milliseconds",
            stop_event,
        ]
        future = pool.submit(start_jobs, *args)
        try:
            wait_until(lambda: len(spark.streams.active) == 2, future)
            append_input_files(
                tmp_path, left_records=[record(0, "k", "a"), record(1, "k", "a")]
            )
            append_input_files(tmp_path, right_records=[record(0, "k", "b")])
            wait_until(
                lambda: any((tmp_path / "out" / name).glob("changelog/batch_no=*")),
                future,
            )
        finally:
            stop_event.set()
        assert_rows_equal(future.result()[-1].result(), [("a-b", 2)])
    assert not spark.streams.active


def test_progress_report_counts_all_input_rows(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    row_counts = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet").count()
        for name in ("text_lines", "left_records", "right_records")
    }
    report = operations.stream_progress_report(spark, data_dir)
    assert_rows_equal(
        report.groupBy("job_name").sum("input_rows", "late_rows"),
        [
            ("word_count_stream", row_counts["text_lines"], 0),
            (
                "window_join_stream",
                row_counts["left_records"] + row_counts["right_records"],
                0,
            ),
        ],
    )
    batches = collect_rows(report)
    assert all(batch["duration_ms"] > 0 and batch["started_at"] for batch in batches)
    (word_count_batch,) = (
        batch for batch in batches if batch["job_name"] == "word_count_stream"
    )
    assert (
        word_count_batch["state_rows"]
        == words.word_count_stream(spark, data_dir).count()
    )
    assert word_count_batch["processed_per_second"] > 0


def test_restart_is_rejected_after_source_topic_is_replaced(spark, tmp_path, job):
    job_copy = replace(job, lines=open_topic(spark, f"{tmp_path}/copy"))
    job_copy.lines.replace(job.lines.read())
    run_jobs([job_copy])
    job_copy.lines.replace(job.lines.read())
    with pytest.raises(JobConflict, match="has been replaced"):
        run_jobs([job_copy])


def test_running_stream_stops_when_source_topic_is_replaced(
    spark, tmp_path, job, monkeypatch
):
    monkeypatch.setattr(runner, "POLLS_PER_SOURCE_CHECK", 1)
    job_copy = replace(job, lines=open_topic(spark, f"{tmp_path}/copy"))
    stop_event = threading.Event()
    job_copy.lines.replace(job.lines.read())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_jobs, [job_copy], "100 milliseconds", stop_event)
        try:
            wait_until(lambda: spark.streams.active, future)
            job_copy.lines.replace(job.lines.read())
            assert isinstance(future.exception(timeout=120), JobConflict)
        finally:
            stop_event.set()
    assert not spark.streams.active
