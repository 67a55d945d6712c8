"""Test jobs with no SQL reference: estimates, unspecified offsets, connected components, JSON parsing."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyweir.plans import joins, objects, records, words
from tallyweir.plans.places import INPUT_SCHEMAS, Locations
from tallyweir.session import default_settings
from tallyweir.sources.topics import open_topic
from tests import brute_force
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    DAY_MS,
    assert_rows_equal,
    append_input_files,
    record,
    collect_rows,
)


@pytest.fixture(params=["odd as if large", "odd", "empty", "sample"])
def tables(request, spark, tmp_path):
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_data") / "sf0.001"
        input_tables = {
            name: pq.read_table(
                data_dir / f"{name}.parquet", columns=schema.names
            ).to_pylist()
            for name, schema in INPUT_SCHEMAS.items()
        }
    elif request.param == "empty":
        input_tables = {name: [] for name in INPUT_SCHEMAS}
    else:
        input_tables = generate_edge_case_tables(
            seed=2 if request.param == "odd" else 1
        )
    append_input_files(tmp_path, **input_tables)
    with default_settings(
        spark, LARGE_INPUT_CONF if request.param == "odd as if large" else {}
    ):
        yield input_tables


def near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.02 * exact


def test_match_groups(spark, tmp_path, tables):
    expected = brute_force.match_groups(tables["left_records"], tables["right_records"])
    assert_rows_equal(joins.join_match_groups(spark, tmp_path), expected)


def test_json_reject_report(spark, tmp_path, tables):
    outcome_counts = Counter(
        (row["sent_at"].date(), brute_force.classify_payload(row["record_value"])[0])
        for row in brute_force.distinct(tables["object_records"])
    )
    daily_totals = Counter(day for day, _ in outcome_counts.elements())
    expected = [
        (*key, n, float(f"{n / daily_totals[key[0]]:.10g}"))
        for key, n in outcome_counts.items()
    ]
    assert_rows_equal(objects.json_reject_report(spark, tmp_path), expected)


def test_published_records_are_read_back_in_order(spark, tmp_path, tables):
    published_df = records.publish_and_read_back(spark, tmp_path)
    columns = ("message_id", "long_key", "body")
    assert_rows_equal(
        published_df.select(*columns),
        [tuple(map(row.get, columns)) for row in tables["outbox"]],
    )
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in collect_rows(published_df.orderBy("message_id")):
        offsets_by_partition[row["partition_no"]].append(row["log_offset"])
        partitions_by_key[row["long_key"]].add(row["partition_no"])
    assert set(offsets_by_partition) <= set(range(records.PUBLISHED_PARTITIONS))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        (len(partitions) > 1) == (key is None)
        for key, partitions in partitions_by_key.items()
    )


def test_copartitioned_topics_pass_audit_and_preserve_all_records(
    spark, tmp_path, tables
):
    assignments = collect_rows(
        joins.copartition_topics(spark, tmp_path, tmp_path / "out", partitions=3)
    )
    partitions_by_key = defaultdict(set)
    output_paths = {}
    for side in ("left", "right"):
        output_paths[f"{side}_records"] = f"{tmp_path}/out/copartition_topics/{side}"
        repartitioned_df = open_topic(
            spark, output_paths[f"{side}_records"], joins.REPARTITIONED_RECORD_SCHEMA
        ).read()
        source_columns = [
            "source_partition",
            "source_offset",
            "sent_at",
            "record_key",
            "record_value",
        ]
        source_rows = brute_force.distinct(tables[f"{side}_records"])
        assert_rows_equal(
            repartitioned_df.select(source_columns),
            [tuple(row.values()) for row in source_rows],
        )
        assert sum(assignment["side"] == side for assignment in assignments) == len(
            source_rows
        )
        offsets_by_partition = defaultdict(list)
        for row in collect_rows(
            repartitioned_df.orderBy("source_offset", "source_partition")
        ):
            offsets_by_partition[row["partition_no"]].append(row["log_offset"])
            if row["record_key"] is not None:
                partitions_by_key[row["record_key"].decode(errors="replace")].add(
                    row["partition_no"]
                )
        assert all(
            offsets == list(range(len(offsets)))
            for offsets in offsets_by_partition.values()
        )
    assert all(
        len(partitions) == 1 and partitions <= {0, 1, 2}
        for partitions in partitions_by_key.values()
    )
    assert joins.copartition_audit(spark, Locations("", output_paths)).isEmpty()


def test_broker_round_trip_reports_folder_transport(spark, tmp_path, tables):
    expected = [
        (row["message_id"], 1, "delivered", "folder") for row in tables["outbox"]
    ]
    assert_rows_equal(records.broker_round_trip(spark, tmp_path), expected)


def test_lateness_quantiles(spark, tmp_path, tables):
    exact = {
        side: brute_force.compute_sorted_lateness(tables[f"{side}_records"])
        for side in ("left", "right")
    }
    actual = collect_rows(joins.lateness_quantiles_approx(spark, tmp_path))
    assert len(actual) == 5 * sum(map(bool, exact.values()))
    for row in actual:
        sorted_lateness = exact[row["side"]]
        target_rank = len(sorted_lateness) * row["per_mille"] / 1000
        assert row["n_records"] == len(sorted_lateness)
        acceptable_ms = [
            ms
            for rank, ms in enumerate(sorted_lateness, 1)
            if abs(rank - target_rank) <= 1
        ]
        assert row["late_ms"] in acceptable_ms


def assert_distinct_keys(spark, data_dir, tables):
    expected = {}
    for side in ("left", "right"):
        rows = tables[f"{side}_records"]
        for day in {row["sent_at"].date() for row in rows}:
            daily_keys = {
                row["record_key"] for row in rows if row["sent_at"].date() == day
            }
            cumulative_keys = {
                row["record_key"] for row in rows if row["sent_at"].date() <= day
            }
            expected[side, day] = len(daily_keys - {None}), len(
                cumulative_keys - {None}
            )
    actual = collect_rows(joins.distinct_keys_approx(spark, data_dir))
    assert sorted((row["side"], row["sent_day"]) for row in actual) == sorted(expected)
    for row in actual:
        daily_count, cumulative_count = expected[row["side"], row["sent_day"]]
        assert near(row["day_keys"], daily_count) and near(
            row["keys_to_date"], cumulative_count
        )


def assert_overlap(spark, data_dir, tables):
    left, right = (
        set(brute_force.count_words(tables[name]))
        for name in ("text_lines", "reply_lines")
    )
    (actual,) = collect_rows(words.vocabulary_overlap_approx(spark, data_dir))
    assert near(actual["left_words"], len(left)) and near(
        actual["right_words"], len(right)
    )
    assert near(actual["all_words"], len(left | right))
    assert abs(actual["both_words"] - len(left & right)) <= 0.02 * len(left | right)


def test_distinct_estimates(spark, tmp_path, tables):
    assert_distinct_keys(spark, tmp_path, tables)
    assert_overlap(spark, tmp_path, tables)


def test_distinct_estimates_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    def generate_lines(offsets):
        return [
            record(n, None, " ".join(f"w{n}x{i}" for i in range(100))) for n in offsets
        ]

    tables = {
        "text_lines": generate_lines(range(3000)),
        "reply_lines": generate_lines(range(2000, 4000)),
        "left_records": [
            record(n, f"k{n % 90_001}", "v", n % 3 * DAY_MS) for n in range(150_000)
        ],
        "right_records": [record(0, None, "a day without any key")],
    }
    append_input_files(tmp_path, **tables)
    assert_distinct_keys(spark, tmp_path, tables)
    assert_overlap(spark, tmp_path, tables)


def assert_frequent_words(frequent_words_df, lines):
    exact_counts = brute_force.count_words(lines)
    total = exact_counts.total()
    actual = {row["word"]: row for row in collect_rows(frequent_words_df)}
    assert {word for word, n in exact_counts.items() if n >= 0.005 * total} <= set(
        actual
    )
    for word, row in actual.items():
        assert exact_counts[word] >= 0.004 * total
        assert 0 <= exact_counts[word] - row["n_estimate"] <= 0.0005 * total
        assert row["n_total"] == total


def test_frequent_words(spark, tmp_path, tables):
    assert_frequent_words(
        words.frequent_words_approx_stream(spark, tmp_path), tables["text_lines"]
    )


def test_frequent_words_error_and_state_size_stay_bounded_across_restarts(
    spark, tmp_path
):
    rng, all_lines = random.Random(0), []
    for run in range(4):
        # Each run adds many new medium-frequency words, the worst case for counter decrements.
        new_words = [f"r{run}w{n}" for n in range(2500)] * 12
        recurring_words = [f"steady{n}" for n in range(20) for _ in range(80 + 8 * n)]
        tokens = new_words + recurring_words + ["latecomer"] * (800 if run == 3 else 1)
        rng.shuffle(tokens)
        lines = [
            record(len(all_lines) + n, None, " ".join(tokens[n::50])) for n in range(50)
        ]
        all_lines += lines
        append_input_files(tmp_path, text_lines=lines)
        frequent_words_df = words.frequent_words_approx_stream(
            spark, tmp_path, tmp_path / "out"
        )
        assert_frequent_words(frequent_words_df, all_lines)
    versions = (tmp_path / "out/frequent_words_approx_stream/summary").glob("batches-*")
    assert max(spark.read.parquet(str(version)).count() for version in versions) <= 2001


def test_live_updates_converge_to_exact_counts(spark, tmp_path, tables):
    exact_counts = brute_force.count_words(tables["text_lines"])
    assert_rows_equal(
        words.watch_updates_live(spark, tmp_path),
        [(0, *item) for item in exact_counts.items()],
    )
