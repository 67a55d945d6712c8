"""Profile the output of an interval join without materializing any pairs.

Records are first counted per key and millisecond. The counts are partitioned into time spans, each
padded with a margin from adjacent spans, and match counts are differences of running sums. A window
partition therefore has at most one row per millisecond of its padded span, even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tallyweir.functions.arithmetic import floor_div
from tallyweir.functions.clock import millis
from tallyweir.operators.interval_join import WINDOW
from tallyweir.operators.ordered import (
    Scan,
    apply_with_skew_handling,
    running_max,
    running_min,
)
from tallyweir.operators.records import (
    LEFT,
    RIGHT,
    SIDES,
    union_sides,
    drop_null_key_or_value,
    deduplicate_by_position,
)
from tallyweir.operators.skew import lookup_join

WINDOWS_PER_SPAN = 16
SWEEP_WINDOW_SECONDS = (0, 1, 5, 15, 30, 60, 300)

POSITION_COLUMNS = ("side", "partition_no", "log_offset")


def profile_fanout(
    left: DataFrame, right: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return ``left_n``, ``right_n``, ``n_pairs`` and ``max_partners`` per ``key``.

    ``max_partners`` is the largest number of matches for a single left record.
    """
    return _count_pairs(
        drop_null_key_or_value(union_sides(left, right)), ["key"], window
    )


def sweep_window_sizes(
    left: DataFrame,
    right: DataFrame,
    window_seconds: Sequence[int] = SWEEP_WINDOW_SECONDS,
) -> DataFrame:
    """Compute ``n_pairs``, ``left_matched`` and ``right_matched`` per ``window_seconds`` in one pass."""
    windows = {seconds: timedelta(seconds=seconds) for seconds in window_seconds}
    timestamp_counts = _count_by_timestamp(
        drop_null_key_or_value(union_sides(left, right)), ["key"], max(windows.values())
    )
    count_exprs = {
        f"{side}_within_{seconds}": _count_in_window(side, ["key"], window)
        for seconds, window in windows.items()
        for side in SIDES
    }

    def build_totals(seconds: int) -> Column:
        left_in_window = col(f"left_within_{seconds}")
        right_in_window = col(f"right_within_{seconds}")
        return struct(
            lit(seconds).alias("window_seconds"),
            _sum_or_zero(col("left_n") * right_in_window).alias("n_pairs"),
            _sum_or_zero(when(right_in_window > 0, col("left_n"))).alias(
                "left_matched"
            ),
            _sum_or_zero(when(left_in_window > 0, col("right_n"))).alias(
                "right_matched"
            ),
        )

    window_counts = timestamp_counts.withColumns(count_exprs).filter("is_home")
    return window_counts.agg(array(*map(build_totals, windows)).alias("totals")).select(
        inline("totals")
    )


def find_cross_partition_keys(
    left: DataFrame, right: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return keys in multiple partitions, with ``n_partitions``, ``n_pairs`` and ``missed_pairs``.

    Missed pairs are those that a partition-wise join would not produce. Pairs are counted only for
    cross-partition keys, which are normally few.
    """
    records = drop_null_key_or_value(union_sides(left, right))
    cross_partition_keys = (
        records.groupBy("key")
        .agg((F.min("partition_no") < F.max("partition_no")).alias("is_scattered"))
        .filter("is_scattered")
        .select("key")
    )
    # Count each record twice: within its partition, and across all partitions (null scope).
    scopes = explode(array("partition_no", lit(None)))
    scoped = lookup_join(
        records, cross_partition_keys, ["key"], "left_semi"
    ).withColumn("scope", scopes)
    is_key_total = col("scope").isNull()
    n_pairs = col("n_pairs")
    return (
        _count_pairs(scoped, ["key", "scope"], window)
        .groupBy("key")
        .agg(
            count("scope").alias("n_partitions"),
            F.sum(when(is_key_total, n_pairs)).alias("n_pairs"),
            F.sum(when(is_key_total, n_pairs).otherwise(-n_pairs)).alias(
                "missed_pairs"
            ),
        )
    )


def find_match_groups(
    left: DataFrame, right: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return the connected components of matched records, with time range and count per side.

    A record whose timestamp falls between those of a matched pair also matches one of the two.
    Groups are therefore contiguous time ranges that end where no pair spans the gap to the next
    timestamp, so no iterative connected components search is needed.
    """
    records = drop_null_key_or_value(union_sides(left, right)).select(
        *POSITION_COLUMNS, "key", "sent_at"
    )
    ms = col("ms")
    span_window = _span_window(["key"])
    following_window = span_window.orderBy(ms.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = span_window.orderBy(ms).rowsBetween(
        Window.unboundedPreceding, -1
    )
    times = {side: when(col(f"{side}_n") > 0, ms) for side in SIDES}
    is_matched = (_millis_to_nearest(LEFT) <= millis(window)) & (
        _millis_to_nearest(RIGHT) <= millis(window)
    )
    min_cross_side_gap = least(
        col("next_right") - col("last_left"), col("next_left") - col("last_right")
    )
    group_start = when(min_cross_side_gap <= millis(window), None).otherwise(ms)
    side_counts = [F.sum("left_n").alias("left_n"), F.sum("right_n").alias("right_n")]
    partial_groups = (
        _count_by_timestamp(deduplicate_by_position(records), ["key"], window)
        .withColumns(
            {
                f"next_{side}": F.min(time).over(following_window)
                for side, time in times.items()
            }
        )
        .withColumns(
            {
                f"last_{side}": F.max(time).over(preceding_window)
                for side, time in times.items()
            }
        )
        .filter(col("is_home") & is_matched)
        .withColumn("start", F.max(group_start).over(span_window.orderBy(ms)))
        .groupBy("key", "span", "start")
        .agg(F.max(ms).alias("end"), *side_counts)
    )
    # A group has a start only in its first span, so forward-fill it. One join window holds at most
    # two groups, so the number of partial groups is bounded by the time range, not the data volume.
    filled_start = F.max("start").over(Window.partitionBy("key").orderBy("end"))
    return (
        partial_groups.withColumn("first_at", timestamp_millis(filled_start))
        .groupBy("key", "first_at")
        .agg(timestamp_millis(F.max("end")).alias("last_at"), *side_counts)
    )


def find_unmatched_records(
    left: DataFrame, right: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Return the ``side``, position and ``reason`` of each unmatched record.

    The reasons are ``null_key``, ``null_value``, ``no_such_key`` and ``outside_window``.
    """
    side = col("side")
    has_value = col("has_value")
    records = union_sides(left, right).select(
        *POSITION_COLUMNS,
        "key",
        unix_millis("sent_at").alias("ms"),
        col("value").isNotNull().alias("has_value"),
    )
    times = {name: when(has_value & (side == name), col("ms")) for name in SIDES}
    last_times = {f"last_{name}": running_max(time) for name, time in times.items()}
    next_times = {
        f"next_{name}": running_min(time).from_end() for name, time in times.items()
    }

    def with_adjacent_times(rows: DataFrame, scan: Scan) -> DataFrame:
        return scan(rows, ["key"], ["ms", "side"], **last_times, **next_times)

    scanned = apply_with_skew_handling(records, ["key"], with_adjacent_times)
    distance_ms = when(side == LEFT, _millis_to_nearest(RIGHT)).otherwise(
        _millis_to_nearest(LEFT)
    )
    reason = (
        when(col("key").isNull(), "null_key")
        .when(~has_value, "null_value")
        .when(distance_ms.isNull(), "no_such_key")
        .when(distance_ms > millis(window), "outside_window")
    )
    return deduplicate_by_position(
        scanned.filter(reason.isNotNull()).select(
            *POSITION_COLUMNS, reason.alias("reason")
        )
    )


def _millis_to_nearest(side: str) -> Column:
    """Return the milliseconds to the nearest record of ``side`` in either direction."""
    return least(col("ms") - col(f"last_{side}"), col(f"next_{side}") - col("ms"))


def _count_pairs(
    records: DataFrame, keys: Sequence[str], window: timedelta
) -> DataFrame:
    left_n = col("left_n")
    match_count = col("partners")
    return (
        _count_by_timestamp(records, keys, window)
        .withColumn("partners", _count_in_window(RIGHT, keys, window))
        .filter("is_home")
        .groupBy(*keys)
        .agg(
            F.sum(left_n).alias("left_n"),
            F.sum("right_n").alias("right_n"),
            F.sum(left_n * match_count).alias("n_pairs"),
            F.max(when(left_n > 0, match_count).otherwise(0)).alias("max_partners"),
        )
    )


def _count_by_timestamp(
    records: DataFrame, keys: Sequence[str], margin: timedelta
) -> DataFrame:
    """Count ``left_n`` and ``right_n`` per key and ``ms``, replicated to each ``span`` within ``margin``.

    ``is_home`` marks the span that contains the timestamp; copies in other spans are only padding.
    """
    margin_ms = millis(margin)
    span_ms = max(1, WINDOWS_PER_SPAN * margin_ms)
    side, ms = col("side"), col("ms")
    spans = sequence(
        floor_div(ms - margin_ms, span_ms), floor_div(ms + margin_ms, span_ms)
    )
    return (
        records.groupBy(*keys, unix_millis("sent_at").alias("ms"))
        .agg(
            count_if(side == LEFT).alias("left_n"),
            count_if(side == RIGHT).alias("right_n"),
        )
        .withColumn("span", explode(spans))
        .withColumn("is_home", col("span") == floor_div(ms, span_ms))
    )


def _span_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "span")


def _count_in_window(side: str, keys: Sequence[str], window: timedelta) -> Column:
    """Count the records of ``side`` within ``window`` of the current row's timestamp."""
    window_spec = _span_window(keys).orderBy("ms")

    # Spark recomputes a sliding frame for every row, but updates a growing frame incrementally.
    def count_up_to(offset_ms: int) -> Column:
        return F.sum(f"{side}_n").over(
            window_spec.rangeBetween(Window.unboundedPreceding, offset_ms)
        )

    return count_up_to(millis(window)) - coalesce(
        count_up_to(-millis(window) - 1), lit(0)
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
