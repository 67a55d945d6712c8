"""Every exact streaming job against DuckDB, after being cut into batches, stopped and crashed."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyweir.plans import changelogs, records
from tallyweir.plans.operations import STREAM_JOBS, start_jobs
from tallyweir.session import default_settings
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.topics import FetchLimit
from tests.expected import EXPECTED_SQL
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    HOUR_MS,
    assert_matches_sql,
    at,
    append_input_files,
    run_checks_concurrently,
)

EXACT_JOBS = [job for job in EXPECTED_SQL if job.__name__ in STREAM_JOBS]
BOOTSTRAP_INPUT_BY_JOB = {
    changelogs.word_count_restore: "left_counts",
    records.consume_from_latest: "message_log",
}
pytestmark = pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)


def generate_input_batches(count: int) -> list[dict[str, list[dict]]]:
    """The odd tables in parts, in no order, but with nothing too late for the join."""
    parts: list[dict] = [{} for _ in range(count)]
    for name, rows in generate_edge_case_tables(seed=2).items():
        is_join_input = name in ("left_records", "right_records")
        for index, row in enumerate(rows):
            must_be_early = is_join_input and row["sent_at"] < at(60 * HOUR_MS)
            parts[0 if must_be_early else index % count].setdefault(name, []).append(
                row
            )
    return parts


def generate_batches_for_job(job) -> list[dict[str, list[dict]]]:
    parts = generate_input_batches(3)
    if name := BOOTSTRAP_INPUT_BY_JOB.get(job):
        for later in parts[1:]:
            parts[0][name] += later.pop(name)
    return parts


@pytest.fixture(scope="module")
def in_instalments(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("instalments")

    def check(session, job):
        name, folder = job.__name__, root / job.__name__
        first, *others = generate_batches_for_job(job)
        with default_settings(session, LARGE_INPUT_CONF):
            append_input_files(folder, **first)
            job(session, folder, folder / "out")
            for part in others:
                append_input_files(folder, **part)
            start_jobs(
                session, [name], folder, folder / "out", fetch_limit=FetchLimit(1)
            )
        stored = sorted((folder / "out" / name).rglob("*"))
        assert_matches_sql(
            job(session, folder, folder / "out"), folder, EXPECTED_SQL[job]
        )
        assert sorted((folder / "out" / name).rglob("*")) == stored

    return run_checks_concurrently(spark, request, check)


@pytest.fixture(scope="module")
def with_crashes(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("crashes")
    publish = ClusterPath.publish_rows

    def publish_then_crash(*arguments):
        if publish(*arguments):
            raise OSError("made-up crash")
        return False

    def check(session, job):
        folder = root / job.__name__
        for part in generate_batches_for_job(job)[:2]:
            append_input_files(folder, **part)
            result = None
            while result is None:
                try:
                    result = job(session, folder, folder / "out")
                except (OSError, StreamingQueryException) as error:
                    assert "made-up crash" in str(error)
            assert_matches_sql(result, folder, EXPECTED_SQL[job])

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(ClusterPath, "publish_rows", publish_then_crash)
        return run_checks_concurrently(spark, request, check)


def test_any_cut_into_batches_and_runs_gives_the_same_result(in_instalments, job):
    in_instalments[job].result()


def test_a_crash_after_any_write_loses_and_repeats_nothing(with_crashes, job):
    with_crashes[job].result()
