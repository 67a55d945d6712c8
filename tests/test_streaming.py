"""Tests for streaming job output, state and quarantine with incremental input."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from tallyweir.operators.changelog import audit_count_updates
from tallyweir.plans import changelogs, joins, readers, records, words
from tallyweir.plans.operations import start_jobs
from tallyweir.plans.places import Locations
from tallyweir.session import default_settings, freeze
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.tables import RETAINED_BATCHES
from tallyweir.sources.topics import FetchLimit, open_topic
from tallyweir.streaming import progress
from tallyweir.streaming.job import JobConflict
from tests import brute_force
from tests.expected import EXPECTED_SQL
from tests.odd_tables import MAX_LONG, MIN_LONG, generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    DAY_MS,
    HOUR_MS,
    assert_matches_sql,
    assert_rows_equal,
    to_row_multiset,
    append_input_files,
    record,
    collect_rows,
)


class ChangelogHarness:
    """Runs a job and returns the changelog updates published since the previous run."""

    def __init__(self, spark, job, base_dir):
        self.spark = spark
        self.job = job
        self.folder = base_dir
        self.seen = set()

    def after(self, **inputs) -> dict:
        append_input_files(self.folder, **inputs)
        self.job(self.spark, self.folder, self.folder / "out")
        topic = open_topic(
            self.spark, f"{self.folder}/out/{self.job.__name__}/changelog"
        )
        new_updates = (
            set(to_row_multiset(audit_count_updates(topic.read()))) - self.seen
        )
        self.seen |= new_updates
        return {word: n for _, _, word, n, _ in new_updates}


def collect_batch_report(spark, base_dir) -> list[dict]:
    events = progress.read_events(ClusterPath(spark, f"{base_dir}/out/state"))
    return collect_rows(progress.batch_report(events).orderBy("batch_no"))


def append_inputs_and_start_join(
    spark, base_dir, left, right, name="window_join_stream", **options
):
    append_input_files(base_dir, left_records=left, right_records=right)
    return start_jobs(spark, [name], base_dir, base_dir / "out", **options)[0]


def test_console_prints_all_rows_untruncated_unless_preview_requested(
    spark, tmp_path, console, capsys
):
    values = [f"{n} {'long ' * 2000}" for n in range(50)]
    left = [record(n, "k", value) for n, value in enumerate([*values, "a|b\n\\"])]
    job = append_inputs_and_start_join(
        spark, tmp_path, left, [record(0, "k", "r"), record(1, "k", "r", 9 * DAY_MS)]
    )
    printed = re.findall(
        r"(?m)^window_join_stream, batch 0 \|k\|(.*)-r\|[^|]*\|$", console()
    )
    assert (
        sorted(printed) == sorted([*values, r"a\|b\n\\"]) and job.result().count() == 51
    )
    start_jobs(spark, ["window_join_stream"], tmp_path, None, console_rows=20)
    assert "20 of 51 rows" in capsys.readouterr().out and not console()


def test_only_changed_words_are_published_and_printed(spark, tmp_path, console):
    changelog = ChangelogHarness(spark, words.word_count_stream, tmp_path)
    assert changelog.after(text_lines=[record(0, None, "Ab ab cd")]) == {
        "ab": 2,
        "cd": 1,
    }
    console()
    assert changelog.after(text_lines=[record(1, None, "ab", -400 * DAY_MS)]) == {
        "ab": 3
    }
    printed = console()
    assert "|ab|3|" in printed and "cd" not in printed


def test_shared_word_is_emitted_once_present_in_both_streams(spark, tmp_path):
    changelog = ChangelogHarness(spark, words.shared_words_stream, tmp_path)
    lines = [record(0, None, "Ab ab Cd")]
    replies = [record(0, None, "Ab Ef")]
    assert changelog.after(text_lines=lines, reply_lines=replies) == {"ab": 3}
    assert changelog.after(reply_lines=[record(1, None, "Cd")]) == {"cd": 2}
    assert changelog.after(text_lines=[record(1, None, "Ab")]) == {"ab": 4}
    assert changelog.after() == {}


def test_count_join_applies_decreases_and_tombstones_and_ignores_stale_records(
    spark, tmp_path
):
    changelog = ChangelogHarness(spark, changelogs.count_tables_join_stream, tmp_path)
    left = [record(10, "a", 5), record(11, "alone", 1), record(12, "never", None)]
    right = [record(10, "a", 2), record(11, "never", 3)]
    assert changelog.after(left_counts=left, right_counts=right) == {"a": 7}
    assert changelog.after(
        left_counts=[record(20, "a", 1), record(21, "alone", None)]
    ) == {"a": 3}
    assert (
        changelog.after(left_counts=[record(20, "a", 1), record(15, "a", None)]) == {}
    )
    assert changelog.after(right_counts=[record(30, "a", None)]) == {"a": None}
    stale_records = [record(25, "a", 9)]
    assert (
        changelog.after(
            left_counts=[record(40, "a", MAX_LONG)], right_counts=stale_records
        )
        == {}
    )
    assert changelog.after(right_counts=[record(50, "a", 1)]) == {"a": MIN_LONG}
    tombstones = [record(60, "a", None)]
    assert changelog.after(left_counts=tombstones, right_counts=tombstones) == {
        "a": None
    }


def test_joined_counts_are_published_only_when_they_change(spark, tmp_path):
    changelog = ChangelogHarness(spark, changelogs.count_tables_join_stream, tmp_path)
    left = [record(1, "a", 5), record(2, "brief", 1), record(3, "brief", None)]
    right = [record(1, "a", 2), record(2, "brief", 1)]
    assert changelog.after(left_counts=left, right_counts=right) == {"a": 7}
    assert (
        changelog.after(
            left_counts=[record(9, "a", 4)], right_counts=[record(9, "a", 3)]
        )
        == {}
    )


def test_restart_with_different_joiner_raises_conflict(spark, tmp_path):
    job = append_inputs_and_start_join(
        spark, tmp_path, [record(0, "k", "a")], [record(0, "k", "b")], joiner=least
    )
    assert_rows_equal(job.result().select("key"), [("a",)])
    append_inputs_and_start_join(
        spark, tmp_path, [], [], joiner=lambda left, right: least(left, right)
    )
    with pytest.raises(JobConflict, match="different job"):
        append_inputs_and_start_join(spark, tmp_path, [], [], joiner=greatest)


@pytest.mark.parametrize("name", ["window_join_stream", "window_join_once_stream"])
def test_state_is_evicted_while_one_stream_is_idle(spark, tmp_path, name):
    hourly_records = [
        record(hour, "k", str(hour), hour * HOUR_MS) for hour in range(38 * 24)
    ]
    append_inputs_and_start_join(spark, tmp_path, hourly_records[: 28 * 24], [], name)
    append_inputs_and_start_join(spark, tmp_path, hourly_records[28 * 24 :], [], name)
    on_time_record = hourly_records[-25]
    late_record = hourly_records[-26]
    job = append_inputs_and_start_join(
        spark, tmp_path, [record(-1, "k", "old")], [on_time_record, late_record], name
    )
    assert job.result().count() == 1
    rejected_df = job.refused().select("side", "log_offset")
    assert_rows_equal(rejected_df, [("left", -1), ("right", late_record["log_offset"])])
    batches = collect_batch_report(spark, tmp_path)
    metrics = [
        (batch["state_rows"], batch["released_rows"], batch["late_rows"])
        for batch in batches
    ]
    assert metrics == [(25, 0, 0), (25, 25, 0), (26, 0, 2)]


def test_catch_up_after_outage_emits_all_matches_and_retains_one_day_of_state(
    spark, tmp_path
):
    hourly_records = [
        record(hour, "k", str(hour), hour * HOUR_MS) for hour in range(12 * 24)
    ]
    append_inputs_and_start_join(
        spark, tmp_path, hourly_records[:48], hourly_records[:40]
    )
    assert append_inputs_and_start_join(
        spark, tmp_path, hourly_records[48:], hourly_records[40:]
    ).result().count() == len(hourly_records)
    assert [batch["state_rows"] for batch in collect_batch_report(spark, tmp_path)] == [
        42,
        50,
    ]
    assert spark.read.parquet(f"{tmp_path}/out/state/*/waiting/*").count() == 42 + 50
    assert [
        batch["arrived_per_second"] for batch in collect_batch_report(spark, tmp_path)
    ] == [None, None]


def test_join_evicts_state_after_one_day(spark, tmp_path, console):
    def append_and_join(left, right):
        append_input_files(tmp_path, left_records=left, right_records=right)
        joined_df = joins.window_join_stream(spark, tmp_path, tmp_path / "out")
        return sorted(row["out_key"] for row in collect_rows(joined_df))

    assert append_and_join([record(0, "G", "l")], [record(0, "G", "r", 1000)]) == [
        "l-r"
    ]
    assert "|G|l-r|" in console()
    before_eviction_ms = DAY_MS + 29_999
    assert append_and_join(
        [record(1, "P", "x", before_eviction_ms)],
        [record(1, "Q", "x", before_eviction_ms)],
    ) == ["l-r"]
    assert append_and_join([], [record(2, "G", "late", 30_000)]) == ["l-late", "l-r"]
    append_and_join(
        [record(2, "P", "x", 3 * DAY_MS)], [record(3, "Q", "x", 3 * DAY_MS)]
    )
    assert append_and_join([], [record(4, "G", "lost", 3000)]) == ["l-late", "l-r"]

    events = progress.read_events(ClusterPath(spark, f"{tmp_path}/out/state"))
    batches = collect_rows(progress.batch_report(events).orderBy("batch_no"))
    assert sum(batch["late_rows"] for batch in batches) == 1
    assert sum(batch["released_rows"] for batch in batches) > 0
    assert batches[-1]["state_rows"] <= 3


@pytest.mark.parametrize(
    "job", [joins.window_join_stream, joins.window_join_once_stream]
)
def test_only_last_day_of_backlog_is_stored_in_state(spark, tmp_path, job):
    cutoff_ms = 9 * DAY_MS - 30_000
    event_times = [
        *range(0, 8 * DAY_MS, HOUR_MS),
        cutoff_ms - 1,
        cutoff_ms,
        cutoff_ms + 1,
        10 * DAY_MS,
    ]
    backlog = [
        record(offset, "k", str(offset), ms) for offset, ms in enumerate(event_times)
    ]
    append_input_files(tmp_path, left_records=backlog, right_records=backlog)
    job(spark, tmp_path, tmp_path / "out")
    append_input_files(
        tmp_path, left_records=[record(999, "k", "just in time", 9 * DAY_MS + 1)]
    )
    assert_matches_sql(
        job(spark, tmp_path, tmp_path / "out"), tmp_path, EXPECTED_SQL[job]
    )
    events = progress.read_events(ClusterPath(spark, f"{tmp_path}/out/state"))
    assert progress.batch_report(events).agg(F.max("state_rows")).first()[0] < 25


@pytest.mark.parametrize(
    "job", [joins.window_join_stream, joins.window_join_once_stream]
)
def test_matches_spanning_backlog_cutoff_are_published_once(spark, tmp_path, job):
    cutoff_ms = 9 * DAY_MS - 30_000
    event_times = [
        *(cutoff_ms + ms for ms in (-30_000, -0.001, 0, 29_999.999, 30_000)),
        10 * DAY_MS,
    ]
    backlog = [
        record(offset, "k", str(offset), ms) for offset, ms in enumerate(event_times)
    ]
    append_input_files(tmp_path, left_records=backlog, right_records=backlog)
    assert_matches_sql(job(spark, tmp_path), tmp_path, EXPECTED_SQL[job])


def test_old_and_recent_matches_are_printed_before_key_value_swap(
    spark, tmp_path, console
):
    backlog = [record(0, "k", "old"), record(1, "k", "new", 9 * DAY_MS)]
    append_input_files(tmp_path, left_records=backlog, right_records=backlog)
    joins.window_join_stream(spark, tmp_path)
    printed = console()
    assert printed.count("|k|old-old|") == printed.count("|k|new-new|") == 1


def test_record_older_than_retained_state_is_reported_as_late(spark, tmp_path):
    backlog = [record(0, "k", "old"), record(1, "k", "new", 9 * DAY_MS)]
    append_input_files(tmp_path, left_records=backlog, right_records=backlog)
    joins.window_join_stream(spark, tmp_path, tmp_path / "out")
    append_input_files(tmp_path, left_records=[record(2, "k", "lost")])
    joined_df = joins.window_join_stream(spark, tmp_path, tmp_path / "out")
    assert_rows_equal(joined_df.select("out_key"), [("old-old",), ("new-new",)])
    events = progress.read_events(ClusterPath(spark, f"{tmp_path}/out/state"))
    assert_rows_equal(
        progress.batch_report(events).groupBy("run_no").sum("late_rows"),
        [(1, 0), (2, 1)],
    )


def test_new_hot_key_is_split_after_restart_with_more_shuffle_partitions(
    spark, tmp_path
):
    hot_key_records = [
        record(offset, "hot", str(offset), 60_000) for offset in range(60)
    ]
    append_inputs_and_start_join(spark, tmp_path, [], [])
    append_inputs_and_start_join(spark, tmp_path, hot_key_records, [])
    scaled_spark = spark.newSession()
    scaled_spark.conf.set("spark.sql.shuffle.partitions", "30")
    with default_settings(scaled_spark, LARGE_INPUT_CONF):
        joined_df = append_inputs_and_start_join(
            scaled_spark, tmp_path, [], hot_key_records
        ).result()
    expected = [(f"{left}-{right}",) for left in range(60) for right in range(60)]
    assert_rows_equal(joined_df.select("key"), expected)
    assert (
        max(
            row["count"]
            for row in collect_rows(joined_df.groupBy("partition_no").count())
        )
        < 3600 / 3
    )
    assert collect_batch_report(spark, tmp_path)[-1]["state_rows"] == 120


def test_stream_join_distributes_duplicate_records_across_tasks(spark, tmp_path):
    duplicates = [record(0, "hot", "v", 60_000)] * 300
    append_input_files(tmp_path, left_records=duplicates, right_records=duplicates)
    with default_settings(spark, LARGE_INPUT_CONF):
        (job,) = start_jobs(spark, ["window_join_stream"], tmp_path, None)
    partition_sizes = [
        row["count"]
        for row in collect_rows(job.result().groupBy("partition_no").count())
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_deduplication_state_uses_under_one_byte_per_record(spark, tmp_path):
    changelog = ChangelogHarness(spark, words.word_count_once_stream, tmp_path)
    boundary = 2**15
    even_offset_records = [
        record(offset, None, "w") for offset in range(0, 2 * boundary, 2)
    ]
    assert changelog.after(text_lines=even_offset_records * 2) == {"w": boundary}
    new_records = [
        record(offset, None, "w")
        for offset in (-1, boundary - 1, boundary + 1, MIN_LONG, MAX_LONG)
    ]
    other_partition_record = record(0, None, "w", partition=1)
    assert changelog.after(
        text_lines=[
            *new_records,
            *even_offset_records,
            *new_records,
            other_partition_record,
        ]
    ) == {"w": boundary + 6}
    assert changelog.after(text_lines=[*new_records, other_partition_record]) == {}
    assert 0 < collect_batch_report(spark, tmp_path)[-1]["state_bytes"] < boundary


@pytest.mark.parametrize(
    "name",
    ["word_count_once_stream", "archive_topics_stream", "window_join_once_stream"],
)
def test_deduplicates_before_shuffle_without_python_udfs(
    spark, tmp_path, monkeypatch, capsys, name
):
    def explain_then_publish(path, df, *args):
        df.explain()
        return original_publish(path, df, *args)

    def explain_then_freeze(df):
        df.explain()
        return freeze(df)

    original_publish = ClusterPath.publish_rows
    monkeypatch.setattr("tallyweir.streaming.joins.freeze", explain_then_freeze)
    monkeypatch.setattr(ClusterPath, "publish_rows", explain_then_publish)
    append_input_files(tmp_path, **generate_edge_case_tables(seed=2))
    start_jobs(spark, [name], tmp_path, None)
    plans = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow", plans)
    assert re.search(
        r"Exchange .*log_offset.*\n.*HashAggregate.*log_offset.*functions=\[\]", plans
    )


def test_lag_report_uses_offsets_committed_by_consumer(spark, tmp_path):
    def get_consumer_lag():
        commits_path = f"{tmp_path}/out/consume_messages_stream/commits"
        lag_df = readers.consumer_lag(
            spark, Locations(str(tmp_path), {"group_commits": commits_path})
        )
        return lag_df.select("partition_no", "start_offset", "pending")

    append_input_files(
        tmp_path,
        message_log=[record(5, topic="t"), record(3, b"bad", partition=1, topic="t")],
    )
    records.consume_messages_stream(spark, tmp_path, tmp_path / "out")
    append_input_files(
        tmp_path, message_log=[record(9, topic="t"), record(1, partition=1, topic="t")]
    )
    assert_rows_equal(get_consumer_lag(), [(0, 6, 1), (1, 4, 0)])
    (job,) = start_jobs(spark, ["consume_messages_stream"], tmp_path, tmp_path / "out")
    assert_rows_equal(get_consumer_lag(), [(0, 10, 0), (1, 4, 0)])
    assert (
        job.committed().select("commit_no").distinct().count()
        == job.committed().count()
        == 3
    )


def test_consume_from_latest_does_not_reset_offsets_on_restart(spark, tmp_path):
    locations = Locations(
        str(tmp_path), {"later_messages": f"{tmp_path}/message_log.parquet"}
    )
    append_input_files(tmp_path, message_log=[record(5, topic="t")])
    assert records.consume_from_latest(
        spark, locations, tmp_path / "out", group="g"
    ).isEmpty()
    append_input_files(
        tmp_path, message_log=[record(offset, topic="t") for offset in (4, 6)]
    )
    consumed_df = records.consume_from_latest(
        spark, locations, tmp_path / "out", group="g"
    )
    assert_rows_equal(consumed_df.select("log_offset"), [(6,)])


def test_running_job_retains_bounded_number_of_versions(spark, tmp_path):
    for offset in range(6):
        append_input_files(tmp_path, text_lines=[record(offset, None, "word")])
    with default_settings(spark, {RETAINED_BATCHES.key: "2"}):
        (job,) = start_jobs(
            spark, ["top_words_stream"], tmp_path, None, fetch_limit=FetchLimit(1)
        )
    assert_rows_equal(job.result(), [(1, "word", 6)])
    assert len(job.ranking.visible_names()) == 3


def test_word_entering_top_n_includes_counts_from_earlier_batches(spark, tmp_path):
    common_words = " ".join(f"w{n:03d}" for n in range(100))
    append_input_files(
        tmp_path,
        text_lines=[
            record(
                0, None, f"{common_words} {common_words} {common_words} climber climber"
            )
        ],
    )
    before_df = words.top_words_stream(spark, tmp_path, tmp_path / "out")
    assert before_df.where("word = 'climber'").isEmpty()
    append_input_files(tmp_path, text_lines=[record(1, None, "climber climber")])
    after_df = words.top_words_stream(spark, tmp_path, tmp_path / "out")
    assert_rows_equal(
        after_df, [(1, "climber", 4), *((n + 2, f"w{n:03d}", 3) for n in range(99))]
    )


def test_fetch_limit_splits_input_into_micro_batches(spark, tmp_path):
    for offset in range(3):
        append_input_files(tmp_path, message_log=[record(offset, 1, "text", topic="t")])
    limit = FetchLimit(max_bytes=1)
    (job,) = start_jobs(
        spark, ["consume_messages_stream"], tmp_path, None, fetch_limit=limit
    )
    assert_rows_equal(job.result().select("batch_no"), [(0,), (1,), (2,)])


def is_malformed_long(raw):
    return raw is not None and len(raw) != 8


def is_invalid_json_payload(raw):
    return brute_force.classify_payload(raw)[0] not in ("valid", "no_payload")


@pytest.mark.parametrize(
    ("output", "source", "is_refused"),
    [
        (
            "consume_messages_stream/quarantine",
            "message_log",
            lambda key, _: is_malformed_long(key),
        ),
        (
            "changelog_upsert_stream/quarantine",
            "right_counts",
            lambda key, value: key is None or is_malformed_long(value),
        ),
        (
            "object_table_upsert_stream/quarantine",
            "object_records",
            lambda key, value: key is None or is_invalid_json_payload(value),
        ),
        (
            "normalize_json_stream/dead_letters",
            "object_records",
            lambda _, value: value is None or is_invalid_json_payload(value),
        ),
    ],
)
def test_rejected_records_are_quarantined_raw_with_reason(
    spark, tmp_path, output, source, is_refused
):
    rows = generate_edge_case_tables(seed=2)[source]
    append_input_files(tmp_path, **{source: rows})
    start_jobs(spark, [output.partition("/")[0]], tmp_path, tmp_path / "out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/{output}").where(
        "reason IS NOT NULL"
    )
    rejected_rows = [
        row for row in rows if is_refused(row["record_key"], row["record_value"])
    ]
    assert rejected_rows
    assert_rows_equal(
        quarantine_df.select(*rows[0]), [tuple(row.values()) for row in rejected_rows]
    )


def test_json_normalization_preserves_keys_and_is_idempotent(spark, tmp_path):
    raw_records = [record(3, b"\xff", ' {"name": 1.50} x'), record(4, None, "{}")]
    append_input_files(tmp_path, object_records=raw_records)
    (first_job,) = start_jobs(spark, ["normalize_json_stream"], tmp_path, None)
    normalized_df = first_job.clean.read()
    assert_rows_equal(
        normalized_df.select("record_key", "record_value"),
        [(b"\xff", b'{"id":null,"name":"1.50"}'), (None, b'{"id":null,"name":null}')],
    )
    append_input_files(tmp_path / "again", object_records=collect_rows(normalized_df))
    (second_job,) = start_jobs(
        spark, ["normalize_json_stream"], tmp_path / "again", None
    )
    assert_rows_equal(second_job.clean.read(), to_row_multiset(normalized_df))


def test_late_record_is_archived_in_its_event_date_partition(spark, tmp_path):
    for offset, ms in enumerate([40 * DAY_MS, 0]):
        append_input_files(tmp_path, message_log=[record(offset, ms=ms, topic="news")])
        records.archive_topics_stream(spark, tmp_path, tmp_path / "out")
    partition_dirs = (
        tmp_path / "out/archive_topics_stream/archive/topic=news"
    ).iterdir()
    assert sorted(path.name for path in partition_dirs) == [
        "sent_day=2024-01-01",
        "sent_day=2024-02-10",
    ]
