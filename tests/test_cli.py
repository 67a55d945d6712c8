"""Tests for the CLI, run in-process with the test SparkSession."""

import os
import signal
import threading
import time
from pathlib import Path

import pytest

from tallyweir.cli import main
from tallyweir.plans.catalog import JOBS
from tallyweir.plans.operations import STREAM_JOBS
from tests.support import at, append_input_files, record


@pytest.fixture
def cli(spark, tmp_path, capsys, console):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and returns output without spaces."""

    def run(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return (capsys.readouterr().out + console()).replace(" ", "")

    return run


def test_every_job_is_listed_and_documented(cli):
    listed = cli("list")
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in listed or f"`{name}`" not in readme
    ] == []
    assert [name for name in STREAM_JOBS if f"*{name}" not in listed] == []
    assert "--setwindow=" in cli("describe window_join")


def test_generated_records_are_counted_and_progress_is_reported(cli):
    for _ in range(2):
        cli("generate @/in/text_lines.parquet --count 50 --numbered")
    path_args = "--data @/in --out @/out --state @/state"
    assert "|record|100|" in cli(
        f"start word_count_once_stream {path_args} --catch-up --rows 99"
    )
    changelog = "@/out/word_count_once_stream/changelog"
    assert "|this|100|" in cli(f"peek {changelog} --value long --rows 99")
    assert "|word_count_once_stream|1|0|" in cli("progress @/state")


def test_generated_words_are_deterministic(cli):
    cli("generate @/words --count 1 --keyless --length 3")
    assert "|NULL|Sit|" in cli("peek @/words")


def test_report_accepts_parameters_and_writes_result(cli, tmp_path):
    append_input_files(tmp_path, left_records=[record(0, "k", "a")])
    append_input_files(tmp_path / "other", right_records=[record(0, "k", "b", 45_000)])
    command = "run window_join_fanout --data @ --out @/out"
    command += " --at right_records=@/other/right_records.parquet"
    assert "|k|1|1|0|0|" in cli(command)
    assert "|k|1|1|1|1|" in cli(f"{command} --set window=1m")
    (superseded_path,) = cli("superseded @/out/window_join_fanout/result").splitlines()
    assert superseded_path.endswith("batches-0000000000-0000000000")
    with pytest.raises(SystemExit, match="no parameter grace"):
        cli(f"{command} --set grace=1h")
    with pytest.raises(SystemExit, match="window takes a duration"):
        cli(f"{command} --set window=60")


def test_messages_are_published_and_read_in_separate_steps(cli, tmp_path):
    append_input_files(
        tmp_path,
        outbox=[{"message_id": 9, "long_key": -1, "body": "hi", "created_at": at(0)}],
    )
    assert cli("messages @/topic --publish @/outbox.parquet --partitions 1") == ""
    assert "|9|0|0|-1|hi|" in cli("messages @/topic --read")
    with pytest.raises(SystemExit, match="--publish"):
        cli("messages @/topic")


def test_sigterm_stops_jobs_after_current_batch(cli, spark, tmp_path):
    append_input_files(tmp_path, text_lines=[record(0, None, "word")])
    finished = threading.Event()

    def terminate_once_started():
        while not finished.is_set():
            if (tmp_path / "out/state/word_count_stream/checkpoint/offsets/0").exists():
                return os.kill(os.getpid(), signal.SIGTERM)
            time.sleep(0.05)

    threading.Thread(target=terminate_once_started).start()
    try:
        assert "|word|1|" in cli("start word_count_stream --data @ --out @/out")
    finally:
        finished.set()
    assert not spark.streams.active
    assert cli("start word_count_stream --data @ --out @/out --catch-up") == ""
