"""Tests for the batch interval join and reports that count pairs without materializing them."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id, timestamp_millis

from tallyweir.operators import join_profile
from tallyweir.operators.interval_join import (
    PAIRS_PER_TILE,
    plan_salt_grids,
    interval_join,
)
from tallyweir.operators.records import union_sides, decode, swap
from tallyweir.session import default_settings
from tests import brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    at,
    create_dataframe,
    record,
)


def create_join_input(spark, *records):
    return decode(
        create_dataframe(
            spark, [record(offset, *fields) for offset, fields in enumerate(records)]
        )
    )


def test_values_are_joined_left_first_and_swapped_with_key(spark):
    left = create_join_input(spark, ("G", "one", 5000), ("J", "two", 1000))
    right = create_join_input(spark, ("Y", "three", 0), ("G", "four", 1000))
    pairs = swap(interval_join(left, right)).select("key", "value", "sent_at")
    assert_rows_equal(pairs, [("one-four", "G", at(5000))])


def test_window_bounds_are_inclusive_after_millisecond_truncation(spark):
    times = [69_999.999, 70_000, 130_000.999, 130_001]
    right = create_join_input(
        spark, *(("B", f"r{index}", ms) for index, ms in enumerate(times))
    )
    pairs = interval_join(create_join_input(spark, ("B", "l", 100_000.5)), right)
    assert_rows_equal(
        pairs.select("value", "sent_at"), [("l-r1", at(100_000)), ("l-r2", at(130_000))]
    )


def test_join_keeps_duplicates_and_drops_null_keys_and_values(spark):
    left = create_join_input(
        spark, ("M", "a"), ("M", "b"), (None, "x"), ("N", None), ("", "")
    )
    right = create_join_input(
        spark, ("M", "x"), ("M", "x"), (None, "x"), ("N", "x"), ("", "")
    )
    assert_rows_equal(
        interval_join(left, right).select("value"), [("a-x",), ("b-x",)] * 2 + [("-",)]
    )


def test_join_uses_custom_joiner(spark):
    pairs = interval_join(
        create_join_input(spark, ("k", "ab")),
        create_join_input(spark, ("k", "c")),
        joiner=array,
    )
    assert_rows_equal(pairs.select("value"), [(("ab", "c"),)])


@pytest.mark.parametrize("window_ms", [0, 1, 7, 1000])
@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF], ids=["plain", "divided"])
def test_join_and_reports_match_brute_force(spark, window_ms, settings):
    rng = random.Random(window_ms)
    left, right = (
        [
            record(n, rng.choice("aaab"), str(n), rng.randrange(-150, 150))
            for n in range(120)
        ]
        for _ in range(2)
    )
    expected = [
        (left_row["log_offset"], right_row["log_offset"])
        for left_row in left
        for right_row in right
        if left_row["record_key"] == right_row["record_key"]
        and abs(brute_force.ms_of(left_row) - brute_force.ms_of(right_row)) <= window_ms
    ]
    join_args = [
        decode(create_dataframe(spark, left)),
        decode(create_dataframe(spark, right)),
    ]
    join_args.append(timedelta(milliseconds=window_ms))
    with default_settings(spark, settings):
        pairs = interval_join(*join_args)
        assert_rows_equal(pairs.select("left_log_offset", "right_log_offset"), expected)
        assert_rows_equal(
            join_profile.profile_fanout(*join_args).agg(F.sum("n_pairs")),
            [(len(expected),)],
        )
        expected_groups = brute_force.match_groups(left, right, window_ms)
        assert_rows_equal(join_profile.find_match_groups(*join_args), expected_groups)


def test_hot_key_with_identical_rows_is_joined_across_partitions(spark, tmp_path):
    def create_hot_key_input(size):
        columns = {"key": lit("hot"), "value": lit("v"), "sent_at": lit(at(60_000))}
        df = spark.range(0, size, numPartitions=1).withColumns(columns).drop("id")
        # Write to Parquet first so the optimizer cannot constant-fold the literal join key.
        df.write.parquet(f"{tmp_path}/{size}")
        return spark.read.parquet(f"{tmp_path}/{size}")

    with default_settings(spark, {PAIRS_PER_TILE.key: "1000"}):
        pairs = interval_join(create_hot_key_input(1000), create_hot_key_input(400))
        partition_sizes = [
            row["count"]
            for row in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salt_grids_match_for_separate_and_unioned_inputs(spark):
    left = create_join_input(
        spark, *[("hot", "v", 1000)] * 7, *[(None, "v", 1000)] * 9, ("quiet", "v")
    )
    right = create_join_input(spark, *[("hot", "v", -1000)] * 3, ("quiet", "v"))
    time_bucket = int(at(0).timestamp()) // 120
    with default_settings(spark, LARGE_INPUT_CONF):
        for grids in (
            plan_salt_grids(left, right),
            plan_salt_grids(union_sides(left, right)),
        ):
            assert_rows_equal(grids.drop("key_hash"), [(time_bucket, 4, 2)])


def test_reports_count_a_trillion_pairs_without_materializing_them(spark):
    columns = {"key": lit("hot"), "value": lit("v"), "partition_no": lit(0)}
    skewed_df = (
        spark.range(1_000_000)
        .withColumns(columns)
        .withColumnRenamed("id", "log_offset")
    )
    skewed_df = skewed_df.withColumn(
        "sent_at", timestamp_millis(col("log_offset") % 30_001)
    )
    size = 10**6
    assert_rows_equal(
        join_profile.profile_fanout(skewed_df, skewed_df),
        [("hot", size, size, size * size, size)],
    )
    assert_rows_equal(
        join_profile.find_match_groups(skewed_df, skewed_df).select(
            "left_n", "right_n"
        ),
        [(size, size)],
    )


def test_transitive_matches_form_a_single_group(spark):
    left = create_join_input(spark, *(("k", "v", 60_000 * step) for step in range(500)))
    right = create_join_input(
        spark, *(("k", "v", 60_000 * step + 30_000) for step in range(500))
    )
    with default_settings(spark, LARGE_INPUT_CONF):
        groups = join_profile.find_match_groups(left, right)
    assert_rows_equal(groups, [("k", at(0), at(60_000 * 499 + 30_000), 500, 500)])
