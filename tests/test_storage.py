"""Tests for stored tables and file-backed topics: reruns, failure recovery and quarantine."""

from contextlib import suppress
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tallyweir import session
from tallyweir.operators.counts import add_counts
from tallyweir.plans import changelogs, joins, objects, readers, records, words
from tallyweir.plans.places import Locations
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.tables import (
    RETAINED_BATCHES,
    MergedTable,
    VersionedTable,
    current_parts,
    superseded_parts,
)
from tallyweir.sources.topics import open_topic
from tests import brute_force
from tests.expected import EXPECTED_SQL
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_row_multiset,
    append_input_files,
    create_dataframe,
    record,
    collect_rows,
)


def read_latest_snapshot(spark, table_dir):
    return spark.read.parquet(str(max(table_dir.glob("batches-*"))))


@pytest.mark.parametrize(
    "job",
    [
        words.word_count,
        words.shared_words,
        joins.window_join,
        changelogs.changelog_snapshot,
        objects.publish_routed_objects,
        objects.route_by_key,
        records.ingest_records,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_overwrites_output(spark, tmp_path, job):
    for seed in (2, 4):
        input_dir = tmp_path / str(seed)
        append_input_files(input_dir, **generate_edge_case_tables(seed))
        assert_matches_sql(
            job(spark, input_dir, tmp_path / "out"), input_dir, EXPECTED_SQL[job]
        )


def test_failed_write_raises_and_preserves_previous_version(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    topic.replace(create_dataframe(spark, [record(0, "old")]))
    new_df = create_dataframe(
        spark, [record(offset, "new") for offset in range(100)]
    ).repartition(8)
    failing_col = when(col("log_offset") == 99, raise_error("made-up failure")).cast(
        "binary"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        topic.replace(new_df.withColumn("record_value", failing_col))
    assert_rows_equal(topic.read().select("record_key"), [(b"old",)])
    topic.replace(new_df)
    assert topic.read().count() == 100


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = VersionedTable(ClusterPath(spark, str(tmp_path / "table")), "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (1, 5)
    assert [part.last for part in superseded_parts(table.folder)] == [0]


def test_concurrent_publish_to_same_directory_fails(spark, tmp_path):
    target = ClusterPath(spark, str(tmp_path / "contested"))

    def write_after_concurrent_publish(path):
        target.publish_rows(spark.range(1))
        spark.range(9).write.parquet(path)

    writer = SimpleNamespace(
        partitionBy=lambda: SimpleNamespace(parquet=write_after_concurrent_publish)
    )
    with pytest.raises(OSError, match="another job"):
        target.publish_rows(SimpleNamespace(write=writer))
    assert spark.read.parquet(target.path).count() == 1


def test_merge_compacts_small_parts_without_rewriting_large_part(spark, tmp_path):
    table_dir = ClusterPath(spark, str(tmp_path / "table"))
    table = MergedTable(table_dir, "word string, n bigint", add_counts, max_parts=3)

    def make_unit_counts(num_words):
        return spark.range(num_words).selectExpr("string(id) AS word", "1L AS n")

    table.merge(make_unit_counts(20_000), 0)
    for batch_no in (1, 2, 2, 5, 6, 7, 3, 8, 9):
        table.merge(make_unit_counts(2), batch_no)
        assert len(current_parts(table_dir)) <= 3
    assert tuple(current_parts(table_dir)[0]) == (0, 0)
    assert_rows_equal(table.read().groupBy("n").count(), [(8, 2), (1, 19_998)])
    for batch_no in (10, 11, 12):
        table.merge(make_unit_counts(40_000), batch_no)
    assert current_parts(table_dir)[0].last > 0
    assert_rows_equal(
        table.read().groupBy("n").count(), [(11, 2), (4, 19_998), (3, 20_000)]
    )


def test_compaction_aggregates_precombined_batches(spark, tmp_path):
    table_dir = ClusterPath(spark, str(tmp_path / "table"))
    schema = "word string, n bigint"
    table = MergedTable(table_dir, schema, add_counts, max_parts=1, precombined=True)
    for batch_no in range(3):
        table.merge(spark.sql("SELECT 'a' AS word, 1L AS n"), batch_no)
    assert_rows_equal(table.changes(), [("a", 3)])


def test_append_assigns_unique_increasing_offsets(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    for key in ("first", "second"):
        batch_df = create_dataframe(spark, [record(0, key)] * 50).drop(
            "partition_no", "log_offset"
        )
        topic.append(batch_df.repartition(3))
    topic.append(batch_df, batch_no=1)
    written_rows = collect_rows(topic.read().orderBy("log_offset"))
    assert (
        len({(row["partition_no"], row["log_offset"]) for row in written_rows}) == 100
    )
    assert [row["record_key"] for row in written_rows] == [b"first"] * 50 + [
        b"second"
    ] * 50


def test_mixing_append_and_replace_is_rejected(spark, tmp_path):
    df = create_dataframe(spark, [record(0)])
    append_topic, replace_topic = (
        open_topic(spark, str(tmp_path / name)) for name in ("log", "table")
    )
    append_topic.append(df)
    replace_topic.replace(df)
    for write in (append_topic.replace, replace_topic.append):
        with pytest.raises(ValueError, match="another way"):
            write(df)


def test_read_excludes_records_appended_after_it_starts(spark, tmp_path):
    append_input_files(tmp_path, left_counts=[record(0, "a", 1)])
    updates_df = changelogs.consume_count_changelog(spark, tmp_path)
    append_input_files(tmp_path, left_counts=[record(1, "a", 2)])
    assert updates_df.count() == 1


def test_ingest_rejects_table_without_raw_topic_schema(spark, tmp_path):
    invalid_df = create_dataframe(spark, [record(0)]).withColumn(
        "record_key", lit("text")
    )
    invalid_df.write.parquet(str(tmp_path / "message_log.parquet"))
    with pytest.raises(
        ValueError, match="topic .* is missing; record_key .* but is string"
    ):
        records.ingest_records(spark, tmp_path)


def test_output_and_quarantine_account_for_all_records(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    output_dir = tmp_path / "out"
    append_input_files(tmp_path, **tables)

    def assert_reconciles_with_source(output_df, quarantine_dir, source, columns):
        quarantine_df = read_latest_snapshot(spark, output_dir / quarantine_dir).select(
            columns
        )
        assert not quarantine_df.isEmpty()
        expected = [
            tuple(map(row.get, columns)) for row in brute_force.distinct(tables[source])
        ]
        assert_rows_equal(output_df.select(columns).union(quarantine_df), expected)

    position_cols = ["partition_no", "log_offset"]
    ingested_df = records.ingest_records(spark, tmp_path, output_dir)
    assert_reconciles_with_source(
        ingested_df,
        "ingest_records/quarantine",
        "message_log",
        ["topic", *position_cols],
    )
    valid_df = objects.ingest_json(spark, tmp_path, output_dir).filter("is_valid")
    assert_reconciles_with_source(
        valid_df, "ingest_json/invalid", "object_records", position_cols
    )
    published_df = objects.publish_routed_objects(spark, tmp_path, output_dir)
    assert_reconciles_with_source(
        published_df, "publish_routed_objects/quarantine", "outbox", ["message_id"]
    )
    objects.route_by_key(spark, tmp_path, output_dir)
    routed_df = read_latest_snapshot(spark, output_dir / "route_by_key/routed")
    all_cols = list(record(0))
    assert_reconciles_with_source(
        routed_df, "route_by_key/quarantine", "object_records", all_cols
    )
    assert any((output_dir / "route_by_key/routed").glob("*/target_partition=7"))


def test_late_records_are_written_to_side_output(spark, tmp_path):
    latest_record = record(0, "k", "new", 86_400_001)
    late_record = record(1, "k", "late", 0)
    left = [latest_record, late_record, late_record, record(2, "k", "in time", 1)]
    append_input_files(tmp_path, left_records=left, right_records=[record(0, "k", "r")])
    joined_df = joins.window_join_on_time(spark, tmp_path, tmp_path / "out")
    assert_rows_equal(joined_df.select("out_key"), [("in time-r",)])
    late_df = read_latest_snapshot(spark, tmp_path / "out/window_join_on_time/late")
    expected = [("left", b"late", 86_400_001)] * 2
    assert_rows_equal(late_df.select("side", "record_value", "late_ms"), expected)


def test_changelog_compaction_is_idempotent(spark, tmp_path):
    rows = generate_edge_case_tables(seed=2)["object_records"]
    append_input_files(tmp_path, object_records=rows)
    compacted_df = changelogs.compact_changelog(spark, tmp_path, tmp_path / "out")
    compacted_locations = Locations(
        "", {"object_records": f"{tmp_path}/out/compact_changelog/compacted"}
    )
    assert_rows_equal(
        changelogs.compact_changelog(spark, compacted_locations),
        to_row_multiset(compacted_df),
    )
    null_key_rows = [
        row for row in brute_force.distinct(rows) if row["record_key"] is None
    ]
    assert (
        read_latest_snapshot(
            spark, tmp_path / "out/compact_changelog/quarantine"
        ).count()
        == len(null_key_rows)
        > 0
    )


def test_resume_recovers_from_crash_before_offset_commit(spark, tmp_path, monkeypatch):
    def append_messages(*offsets):
        append_input_files(
            tmp_path, message_log=[record(offset, topic="t") for offset in offsets]
        )

    def consume_offsets():
        consumed_df = readers.resume_from_commits(spark, tmp_path, tmp_path / "out")
        return sorted(row["log_offset"] for row in collect_rows(consumed_df))

    def simulate_crash(*_):
        raise OSError("made-up crash")

    commit = {
        "commit_no": 1,
        "group_name": "main_reader",
        "topic": "t",
        "partition_no": 0,
    }
    append_input_files(tmp_path, group_commits=[{**commit, "next_offset": 2}])
    append_messages(0, 1, 2, 5)
    with monkeypatch.context() as patched, suppress(OSError):
        patched.setattr(VersionedTable, "replace", simulate_crash)
        consume_offsets()
    append_messages(6)
    assert [consume_offsets() for _ in range(3)] == [[2, 5], [6], []]


def test_committed_offsets_show_zero_lag_after_resume(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    append_input_files(tmp_path, **tables)
    assert not readers.resume_from_commits(spark, tmp_path, tmp_path / "out").isEmpty()
    offsets_path = f"{tmp_path}/out/resume_from_commits/positions/main_reader"
    resumed_locations = Locations(str(tmp_path), {"group_commits": offsets_path})
    partitions = {(row["topic"], row["partition_no"]) for row in tables["message_log"]}
    lag_df = readers.consumer_lag(spark, resumed_locations)
    assert_rows_equal(
        lag_df.select("was_reset", "pending"), [(False, 0)] * len(partitions)
    )
    assert readers.resume_from_commits(spark, resumed_locations).isEmpty()


def test_offset_reset_to_latest_consumes_only_new_records(spark, tmp_path):
    def append_and_consume(*offsets):
        append_input_files(
            tmp_path, message_log=[record(offset, topic="t") for offset in offsets]
        )
        consumed_df = readers.resume_from_commits(
            spark, tmp_path, tmp_path / "out", reset="latest"
        )
        return [row["log_offset"] for row in collect_rows(consumed_df)]

    commit = {
        "commit_no": 1,
        "group_name": "main_reader",
        "topic": "t",
        "partition_no": 0,
    }
    append_input_files(tmp_path, group_commits=[{**commit, "next_offset": None}])
    assert (append_and_consume(3, 4), append_and_consume(7)) == ([], [7])
    lag_df = readers.consumer_lag(spark, tmp_path, reset="latest")
    assert_rows_equal(lag_df, [("main_reader", "t", 0, 8, True, 8, 0)])
    with pytest.raises(ValueError, match="earliest"):
        readers.consumer_lag(spark, tmp_path, reset="newest")


def test_scratch_dir_is_under_session_shared_dir(spark):
    assert session.new_shared_dir(spark).startswith(
        session.shared_dir(spark).rstrip("/") + "/"
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_table_expires_only_its_own_superseded_parts(spark, tmp_path):
    table_dir = ClusterPath(spark, str(tmp_path / "table"))
    previous_table, current_table = (
        MergedTable(table_dir, "word string, n bigint", add_counts, 2) for _ in "ab"
    )
    batch_df = spark.sql("SELECT 'w' AS word, 1L AS n")
    with session.default_settings(spark, {RETAINED_BATCHES.key: "2"}):
        previous_table.merge(batch_df, 0)
        for batch_no in range(1, 12):
            snapshot_df = current_table.read()
            current_table.merge(batch_df, batch_no)
            assert_rows_equal(snapshot_df, [("w", batch_no)])
            assert len(table_dir.visible_names()) <= 5
    assert tuple(superseded_parts(table_dir)[0]) == (0, 0)


def test_invalid_input_schema_preserves_existing_output(spark, tmp_path):
    append_input_files(
        tmp_path, text_lines=[record(0, None, "word")], documents=[{"text": "other"}]
    )
    words.word_count(spark, tmp_path, tmp_path / "out")
    paths_before = sorted((tmp_path / "out").rglob("*"))
    invalid_locations = Locations(
        str(tmp_path), {"text_lines": f"{tmp_path}/documents.parquet"}
    )
    with pytest.raises(
        ValueError, match="record_value should be binary but is missing"
    ):
        words.word_count(spark, invalid_locations, tmp_path / "out")
    assert sorted((tmp_path / "out").rglob("*")) == paths_before


def test_routed_objects_are_written_to_target_partition_in_message_order(
    spark, tmp_path
):
    append_input_files(tmp_path, outbox=generate_edge_case_tables(seed=2)["outbox"])
    objects.publish_routed_objects(spark, tmp_path, tmp_path / "out")
    written_df = read_latest_snapshot(
        spark, tmp_path / "out/publish_routed_objects/records"
    )
    next_offsets = {}
    for row in collect_rows(written_df.orderBy("message_id")):
        assert row["partition_no"] == row["target_partition"]
        assert row["log_offset"] == next_offsets.get(row["partition_no"], 0)
        next_offsets[row["partition_no"]] = row["log_offset"] + 1
    assert len(next_offsets) > 1


def test_new_commits_supersede_existing_commits(spark, tmp_path):
    append_input_files(tmp_path, **generate_edge_case_tables(seed=2))
    assert not readers.resume_from_commits(spark, tmp_path, tmp_path / "out").isEmpty()
    new_commits_df = read_latest_snapshot(
        spark, tmp_path / "out/resume_from_commits/positions/main_reader"
    )
    append_input_files(tmp_path, group_commits=collect_rows(new_commits_df))
    assert readers.resume_from_commits(spark, tmp_path).isEmpty()


def test_repaired_changelog_needs_no_further_repair(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    append_input_files(tmp_path, **tables)
    changelogs.repair_count_changelog(spark, tmp_path, tmp_path / "out")
    corrections = collect_rows(
        read_latest_snapshot(spark, tmp_path / "out/repair_count_changelog/corrections")
    )
    positions = {(row["log_offset"], row["partition_no"]) for row in corrections}
    assert len(positions) == len(corrections)
    assert min(positions)[0] > max(row["log_offset"] for row in tables["left_counts"])
    append_input_files(tmp_path, left_counts=corrections)
    assert changelogs.repair_count_changelog(spark, tmp_path).isEmpty()
