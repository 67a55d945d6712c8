"""Tests comparing distributed prefix scans with standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    last,
    least,
    lit,
    row_number,
    spark_partition_id,
    timestamp_millis,
    when,
    xxhash64,
)

from tallyweir.operators import ordered
from tallyweir.operators.lateness import with_lateness
from tallyweir.operators.offsets import find_offset_gaps
from tallyweir.operators.ordered import BLOCK_SIZE
from tallyweir.operators.skew import HOT_KEY_ROWS, with_salt
from tallyweir.session import default_settings
from tests.support import assert_rows_equal, to_row_multiset

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rows(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 200).cast("string")
    )
    # Long runs of nulls produce blocks that contribute nothing to the running aggregates.
    value = when((row_id % 1000 > 600) & (row_id % 7 > 0), F.hash(row_id) % 50)
    return spark.range(3000).select(
        key.alias("key"),
        (floor(row_id / 10) - 150).alias("major"),
        (-row_id).alias("minor"),
        value.alias("value"),
    )


def scan_by_key_size(rows, keys, order, **columns):
    return ordered.apply_with_skew_handling(
        rows, keys, lambda df, scan: scan(df, keys, order, **columns)
    )


def numbered(scan, rows, order):
    return scan(rows, ["key"], [order], n=ordered.running_sum(lit(1)))


@pytest.mark.parametrize(
    "scan", [ordered.scan_in_blocks, ordered.scan_sorted, scan_by_key_size]
)
@pytest.mark.parametrize("block_size", [8, 500, 100_000])
def test_scan_matches_window_functions(spark, rows, scan, block_size):
    aggregates = {
        "total": (ordered.running_sum, F.sum("value")),
        "high": (ordered.running_max, F.max("value")),
        "low": (ordered.running_min, F.min("value")),
        "seen": (ordered.last_seen, last("value", ignorenulls=True)),
    }
    asc_window = Window.partitionBy("key").orderBy("major", "minor")
    desc_window = Window.partitionBy("key").orderBy(desc("major"), desc("minor"))
    scan_columns, window_columns = {}, {}
    for name, (running_agg, aggregate) in aggregates.items():
        for direction, column, window in [
            ("up", running_agg("value"), asc_window),
            ("down", running_agg("value").from_end(), desc_window),
        ]:
            for frame_end, variant in [(0, column), (-1, column.before())]:
                frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
                scan_columns[f"{name}_{direction}_{-frame_end}"] = variant
                window_columns[f"{name}_{direction}_{-frame_end}"] = aggregate.over(
                    frame
                )
    settings = {
        BLOCK_SIZE.key: str(block_size),
        HOT_KEY_ROWS.key: "8",
        **NO_COALESCE_CONF,
    }
    with default_settings(spark, settings):
        actual_df = scan(rows, ["key"], ["major", "minor"], **scan_columns)
        assert_rows_equal(actual_df, to_row_multiset(rows.withColumns(window_columns)))


def test_block_scan_bounds_window_size_for_sparse_order_column(spark, monkeypatch):
    row_id = col("id")
    sparse_df = spark.range(20_000).select(
        lit("key").alias("key"),
        ((row_id - 5000) * 1009).alias("at"),
        when(row_id % 3000 > 2500, row_id % 17).alias("value"),
    )
    columns = {
        "total": ordered.running_sum("value"),
        "next": ordered.last_seen("value").from_end().before(),
    }
    original_scan = ordered.scan_whole
    max_window_sizes = []
    expected = to_row_multiset(original_scan(sparse_df, ["key"], ["at"], **columns))

    def scan_and_record_size(df, keys, order, **aggregates):
        max_window_sizes.append(
            df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        )
        return original_scan(df, keys, order, **aggregates)

    monkeypatch.setattr(ordered, "scan_whole", scan_and_record_size)
    with default_settings(spark, {BLOCK_SIZE.key: "32"}):
        span = ordered.get_value_range(sparse_df, "at")
        assert_rows_equal(
            ordered.scan_in_blocks(sparse_df, ["key"], ["at"], span, **columns),
            expected,
        )
    assert max(max_window_sizes) <= 32 * ordered.TOTALS_BLOCK_FACTOR
    assert ordered.get_value_range(sparse_df.limit(0), "at") == 0


def test_lateness_and_gap_detection_support_64_bit_offsets(spark):
    stride, row_id = 2**55, col("id")
    log_df = spark.range(250).select(
        lit(0).alias("partition_no"),
        (row_id * stride).alias("log_offset"),
        timestamp_millis(row_id % 100).alias("sent_at"),
    )
    expected_lateness = [(n * stride, min(n, 99) - n % 100) for n in range(250)]
    assert_rows_equal(
        with_lateness(log_df).select("log_offset", "late_ms"), expected_lateness
    )
    expected_gaps = [(n * stride + 1, stride - 1) for n in range(249)]
    assert_rows_equal(
        find_offset_gaps(log_df).select("gap_start", "n_missing"), expected_gaps
    )


def test_only_hot_keys_use_sorted_scan(spark, rows):
    def tag_scan_type(df, scan):
        return df.withColumn("is_sorted", lit(scan is ordered.scan_sorted))

    with default_settings(spark, {HOT_KEY_ROWS.key: "400"}):
        tagged_df = ordered.apply_with_skew_handling(rows, ["key"], tag_scan_type)
    assert_rows_equal(
        tagged_df.where("is_sorted").select("key").distinct(), [("hot",), (None,)]
    )
    assert tagged_df.count() == 3000
    assert (
        ordered.apply_with_skew_handling(rows, ["key"], tag_scan_type)
        .where("is_sorted")
        .isEmpty()
    )


def test_identical_rows_are_numbered_and_spread_across_partitions(spark):
    skewed_df = spark.range(0, 40_000, numPartitions=1)
    skewed_df = skewed_df.select(lit("same").alias("key"), lit(5).alias("time"))
    with default_settings(spark, {BLOCK_SIZE.key: "100", **NO_COALESCE_CONF}):
        numbered_df = numbered(scan_by_key_size, skewed_df, "time")
        result_pdf = numbered_df.select(
            "n", spark_partition_id().alias("task")
        ).toPandas()
    assert sorted(result_pdf["n"]) == list(range(1, 40_001))
    assert result_pdf["task"].value_counts().max() < len(result_pdf) / 3


def test_nondeterministic_input_is_sorted_once(spark):
    random_value = xxhash64(expr("reflect('java.util.UUID', 'randomUUID')"))
    random_df = spark.range(5000).select(
        lit("key").alias("key"), random_value.alias("at")
    )
    with default_settings(spark, {BLOCK_SIZE.key: "100", **NO_COALESCE_CONF}):
        numbered_df = numbered(ordered.scan_sorted, random_df, "at")
    assert_rows_equal(numbered_df.select("n"), [(n,) for n in range(1, 5001)])


def test_salts_are_independent_of_row_order_within_partition(spark, rows):
    df = rows.select("key", "value").coalesce(1)
    first_df, retry_df = (
        df.sortWithinPartitions(order) for order in ("key", desc("value"))
    )
    assert_rows_equal(
        with_salt(first_df, "ticket"), to_row_multiset(with_salt(retry_df, "ticket"))
    )
    assert with_salt(first_df, "ticket").distinct().count() == 3000


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(5000).withColumn("key", least(col("id") % 7, lit(2)))
    expected_row_number = row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    with default_settings(spark, NO_COALESCE_CONF):
        actual_df = ordered.with_row_number(df, "n", ["key"], ["id"])
    assert_rows_equal(
        actual_df.select("id", "n"),
        to_row_multiset(df.select("id", expected_row_number)),
    )
