"""Test how often streaming joins scan a micro-batch, and that input metrics count edge-case rows.

All records are synthetic, including the malformed keys.
"""

from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyweir.plans import operations
from tallyweir.plans.operations import start_jobs
from tallyweir.session import default_settings
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.tables import MergedTable
from tallyweir.streaming import progress
from tests.expected import EXPECTED_SQL
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DAY_MS,
    assert_matches_sql,
    assert_rows_equal,
    append_input_files,
    record,
)

WINDOW_JOINS = ["window_join_stream", "window_join_once_stream"]


class Scan(NamedTuple):
    action: str
    is_cached: bool
    columns: set[str]


@pytest.fixture
def scans(spark, monkeypatch) -> list[Scan]:
    """Record a Scan for each leaf relation in every plan that is executed or cached."""
    recorded_scans = []

    def spy_on(cls, action):
        original_method = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            # Force replanning: a DataFrame reuses its first plan, which may predate caching.
            leaves = (
                df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
            )
            for leaf in map(leaves.apply, range(leaves.size())):
                is_cached = leaf.nodeName() == "InMemoryRelation"
                recorded_scans.append(
                    Scan(action, is_cached, set(leaf.schema().fieldNames()))
                )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("count", "collect", "checkpoint", "persist"):
        spy_on(type(spark.range(0)), action)
    for action in ("parquet", "save"):
        spy_on(DataFrameWriter, action)
    return recorded_scans


def rows_read(job):
    report_df = progress.input_report(progress.read_events(job.state_dir))
    return report_df.select("source", "run_no", "rows_read")


def test_window_join_scans_backlog_once_per_use(spark, tmp_path, scans):
    append_input_files(
        tmp_path,
        left_records=[record(0, "k", "a")],
        right_records=[record(0, "k", "b")],
    )
    start_jobs(spark, ["window_join_stream"], tmp_path, None)
    batch_scans = [scan for scan in scans if scan.is_cached and "side" in scan.columns]
    # One scan each for the time range, skewed cells, left side, right side, state size and state rows.
    assert len(batch_scans) == 6


def test_deduplicated_backlog_is_checkpointed_without_caching(spark, tmp_path, scans):
    append_input_files(
        tmp_path,
        left_records=[record(0, "k", "a")] * 2,
        right_records=[record(0, "k", "b")],
    )
    start_jobs(spark, ["window_join_once_stream"], tmp_path, None)
    batch_scans = [scan for scan in scans if "side" in scan.columns]
    assert batch_scans[0].action == "checkpoint"
    assert not any(scan.is_cached for scan in batch_scans)


def test_duplicates_join_once_but_remain_in_input_metrics_and_late_records(
    spark, tmp_path
):
    def append_and_run(**inputs):
        append_input_files(tmp_path, **inputs)
        return start_jobs(
            spark, ["window_join_once_stream"], tmp_path, tmp_path / "out"
        )[0]

    key_values = [(b"k\xff", "a"), (b"k\xfe", "a"), ("", ""), (None, "a"), ("", None)]
    left = [record(offset, *key_value) for offset, key_value in enumerate(key_values)]
    right = [record(0, "k\ufffd", "b"), record(1, "", ""), record(2, None, "b")]
    append_and_run(left_records=left[3:] * 2, right_records=[])
    append_and_run(left_records=left * 2, right_records=right * 3)
    job = append_and_run(
        left_records=[*left, record(8, "", "new"), record(9, "", "late", -2 * DAY_MS)]
        * 2
    )
    pairs_df = job.result().select("left_log_offset", "right_log_offset", "value")
    assert_rows_equal(
        pairs_df, [(0, 0, "a-b"), (1, 0, "a-b"), (2, 1, "-"), (8, 1, "new-")]
    )
    assert_rows_equal(job.refused().select("log_offset"), [(9,)] * 2)
    left_metrics_df = rows_read(job).filter("source = 'left_records'").drop("source")
    assert_rows_equal(left_metrics_df, [(1, 4), (2, 10), (3, 14)])


def test_table_join_aggregates_batch_once(spark, tmp_path, scans, monkeypatch, capsys):
    def explain_and_publish(path, df, *args):
        if path.parent.name == "sides":
            df.explain()
        return original_publish_rows(path, df, *args)

    original_publish_rows = ClusterPath.publish_rows
    monkeypatch.setattr(ClusterPath, "publish_rows", explain_and_publish)
    updates = [record(n, "a", n) for n in range(50)]
    append_input_files(tmp_path, left_counts=updates, right_counts=updates)
    (job,) = start_jobs(spark, ["count_tables_join_stream"], tmp_path, None)
    assert not any(scan.is_cached for scan in scans if "side" in scan.columns)
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan
    state_df = spark.read.parquet(f"{job.home}/sides/*").select("side", "value")
    assert_rows_equal(state_df, [("left", 49), ("right", 49)])
    assert_rows_equal(job.result(), [("a", 98)])


def test_table_join_handles_null_duplicate_and_conflicting_updates(spark, tmp_path):
    def append_and_run(**inputs):
        append_input_files(tmp_path, **inputs)
        return start_jobs(
            spark, ["count_tables_join_stream"], tmp_path, tmp_path / "out"
        )[0]

    invalid = [record(8, None, 1), record(9, "", b"short")]
    conflicting = [record(1, "clash", n) for n in (2, 7, None, 3)]
    left = [
        *invalid,
        *conflicting,
        record(2, "", 1),
        record(3, "gone", 1),
        record(4, "gone", None),
    ]
    right = [
        record(offset, word, 10)
        for offset, word in enumerate(["clash", "", "gone", None])
    ]
    assert append_and_run(left_counts=[], right_counts=[]).result().isEmpty()
    assert append_and_run(left_counts=invalid).result().isEmpty()
    job = append_and_run(left_counts=left * 2, right_counts=right * 2)
    assert_rows_equal(job.result(), [("clash", 17), ("", 11)])
    left_metrics_df = rows_read(job).filter("source = 'left_counts'").drop("source")
    assert_rows_equal(left_metrics_df, [(1, 0), (2, 2), (3, 18)])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_input_metrics_count_each_null_and_duplicate_row_once(
    spark, tmp_path, adaptive
):
    for _ in range(2):
        append_input_files(tmp_path, **generate_edge_case_tables(seed=2))
    job = operations.run_and_restart_jobs
    with default_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_matches_sql(job(spark, tmp_path), tmp_path, EXPECTED_SQL[job])


@pytest.mark.parametrize("name", WINDOW_JOINS)
@pytest.mark.parametrize(
    "left",
    [[], [record(0, None, "a"), record(1, "k", None)] * 2, [record(0, "alone", "a")]],
    ids=["no rows", "nulls", "no partner"],
)
def test_batch_without_matches_reports_metrics_and_writes_no_output(
    spark, tmp_path, name, left
):
    append_input_files(tmp_path, left_records=left, right_records=[])
    (job,) = start_jobs(spark, [name], tmp_path, None)
    assert not job.pairs.folder.visible_names()
    assert_rows_equal(
        rows_read(job), [("left_records", 1, len(left)), ("right_records", 1, 0)]
    )


def test_replay_of_merged_batch_reports_input_metrics(spark, tmp_path, monkeypatch):
    def simulate_crash(table):
        raise OSError("made-up crash")

    append_input_files(
        tmp_path,
        left_records=[record(0, "k", "a")] * 2,
        right_records=[record(0, "k", "b")],
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patched.setattr(MergedTable, "size", simulate_crash)
        start_jobs(spark, ["window_join_stream"], tmp_path, tmp_path / "out")
    (job,) = start_jobs(spark, ["window_join_stream"], tmp_path, tmp_path / "out")
    assert_rows_equal(job.result().select("key"), [("a-b",)] * 2)
    replay_metrics_df = rows_read(job).filter("run_no = 2")
    assert_rows_equal(
        replay_metrics_df, [("left_records", 2, 2), ("right_records", 2, 1)]
    )
