"""Validate every job against DuckDB on sample, edge-case and empty tables."""

import pytest

from tallyweir.plans.places import INPUT_SCHEMAS
from tallyweir.session import default_settings
from tests.expected import EXPECTED_SQL
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    append_input_files,
    run_checks_concurrently,
)

pytestmark = pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)


def compare_jobs_with_sql(spark, request, data_dir, settings) -> dict:
    def check_job(session, job) -> int:
        with default_settings(session, settings):
            return assert_matches_sql(
                job(session, data_dir), data_dir, EXPECTED_SQL[job]
            )

    return run_checks_concurrently(spark, request, check_job)


@pytest.fixture(scope="module")
def on_samples(spark, request, sample_data):
    return compare_jobs_with_sql(spark, request, sample_data / "sf0.01", {})


@pytest.fixture(scope="module")
def on_odd_rows(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    append_input_files(data_dir, **generate_edge_case_tables(seed=1))
    return compare_jobs_with_sql(spark, request, data_dir, LARGE_INPUT_CONF)


@pytest.fixture(scope="module")
def on_no_rows(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    append_input_files(data_dir, **{name: [] for name in INPUT_SCHEMAS})
    return compare_jobs_with_sql(spark, request, data_dir, {})


def test_sample_tables(on_samples, job):
    assert on_samples[job].result() > 0


def test_edge_case_tables_on_large_input_code_paths(on_odd_rows, job):
    assert on_odd_rows[job].result() > 0


def test_empty_tables(on_no_rows, job):
    on_no_rows[job].result()
