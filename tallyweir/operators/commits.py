"""Consumer group offsets, lag and commit history.

A group's position in a partition is the ``next_offset`` of its commit with the highest
``commit_no``. A missing or out-of-range position is reset to the first record (``earliest``) or to
the end of the log (``latest``).
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    unix_millis,
    when,
)

from tallyweir.functions.clock import utc_day
from tallyweir.operators.offsets import get_offset_ranges, with_remaining_record_count
from tallyweir.operators.ordered import (
    Scan,
    apply_with_skew_handling,
    last_seen,
    running_min,
    scan_in_blocks,
    get_value_range,
)
from tallyweir.operators.records import deduplicate_by_position
from tallyweir.operators.skew import lookup_join

PARTITION_KEYS = ["topic", "partition_no"]
GROUP_PARTITION_KEYS = ["group_name", *PARTITION_KEYS]

# Summing many epoch-millisecond timestamps would overflow a 64-bit integer.
EXACT_DECIMAL_TYPE = "decimal(18, 0)"

OffsetReset = Literal["earliest", "latest"]


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, or null if deleted."""
    latest_offset = max_by("next_offset", "commit_no").alias("next_offset")
    return commits.groupBy(*GROUP_PARTITION_KEYS).agg(latest_offset)


def lag(
    log: DataFrame, commits: DataFrame, reset: OffsetReset = "earliest"
) -> DataFrame:
    """Count each group's ``pending`` records in every partition of the topics it has commits for."""
    subscribed_partitions = (
        commits.select("group_name", "topic")
        .distinct()
        .join(get_offset_ranges(log), "topic")
    )
    start_positions = _with_offset_range(
        subscribed_partitions.join(
            committed_offsets(commits), GROUP_PARTITION_KEYS, "left"
        ),
        reset,
    )
    return with_remaining_record_count(
        start_positions, log, "start_offset"
    ).withColumnRenamed("n_records", "pending")


def start_offsets(
    log: DataFrame, commits: DataFrame, group: str, reset: OffsetReset = "earliest"
) -> DataFrame:
    """Return the ``start_offset`` for ``group`` in every partition of the log."""
    positions = committed_offsets(commits.filter(col("group_name") == group))
    start_positions = _with_offset_range(
        get_offset_ranges(log).join(positions, PARTITION_KEYS, "left"), reset
    )
    return start_positions.select(*PARTITION_KEYS, "start_offset")


def get_unread_records(log: DataFrame, start_positions: DataFrame) -> DataFrame:
    """Return the deduplicated records at or after their partition's ``start_offset``."""
    joined = lookup_join(log, start_positions, PARTITION_KEYS)
    return deduplicate_by_position(
        joined.filter(col("log_offset") >= col("start_offset")).select(log.columns)
    )


def end_offsets(log: DataFrame) -> DataFrame:
    """Return each partition's log end offset (last offset + 1) as ``next_offset``."""
    return get_offset_ranges(log).select(
        *PARTITION_KEYS, (col("last_offset") + 1).alias("next_offset")
    )


def furthest(positions: DataFrame) -> DataFrame:
    """Return the maximum ``next_offset`` per partition."""
    return positions.groupBy(*PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset")
    )


def filter_from_offsets(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep the rows at or after their partition's ``next_offset``, or all rows if it has none."""
    joined = lookup_join(
        log, positions.select(*PARTITION_KEYS, "next_offset"), PARTITION_KEYS, "left"
    )
    is_unread = coalesce(col("log_offset") >= col("next_offset"), lit(True))
    return joined.filter(is_unread).select(log.columns)


def consumer_backlog(log: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Return ``next_offset``, ``end_offset`` and the ``pending`` count per partition for one group.

    Unlike :func:`lag`, this includes topics for which the group has no commits yet.
    """
    positions = committed_offsets(commits.filter(col("group_name") == group))
    start_positions = _with_offset_range(
        get_offset_ranges(log).join(positions, PARTITION_KEYS, "left"), "earliest"
    )
    return with_remaining_record_count(start_positions, log, "start_offset").select(
        *PARTITION_KEYS,
        when(~col("was_reset"), col("start_offset")).alias("next_offset"),
        "end_offset",
        col("n_records").alias("pending"),
    )


def offsets_to_commits(
    positions: DataFrame, group: str, first_commit_no: int
) -> DataFrame:
    """Build a commit for each ``next_offset``, numbered consecutively from ``first_commit_no``."""
    # repartition(1) is safe: there is one row per topic partition, regardless of record volume.
    return positions.repartition(1).select(
        (monotonically_increasing_id() + first_commit_no).alias("commit_no"),
        lit(group).alias("group_name"),
        *PARTITION_KEYS,
        "next_offset",
        current_timestamp().alias("committed_at"),
    )


def build_delivery_commits(
    start_positions: DataFrame,
    delivered: DataFrame,
    group: str,
    existing_commits: DataFrame,
) -> DataFrame:
    """Build the commits for a ``group`` that read from ``start_positions`` and wrote ``delivered``.

    They are numbered after ``existing_commits``, so they take precedence when appended to it.
    """
    positions = furthest(
        end_offsets(delivered).union(
            start_positions.select(*PARTITION_KEYS, "start_offset")
        )
    )
    return offsets_to_commits(
        positions, group, (existing_commits.agg(F.max("commit_no")).first()[0] or 0) + 1
    )


def find_offset_rewinds(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the commits that rewound a group's offset, with the ``n_replayed`` record count."""

    def with_previous_offset(df: DataFrame, scan: Scan) -> DataFrame:
        previous = last_seen(struct("next_offset")).before()
        return scan(df, GROUP_PARTITION_KEYS, ["commit_no"], previous=previous)

    offset_columns = ["previous_offset", "next_offset"]
    columns = ["commit_no", *GROUP_PARTITION_KEYS, *offset_columns]
    rewind_bounds = (
        apply_with_skew_handling(
            commits.drop("committed_at"), GROUP_PARTITION_KEYS, with_previous_offset
        )
        .withColumn("previous_offset", col("previous.next_offset"))
        .filter(col("next_offset") < col("previous_offset"))
        .select(*columns, explode(array(*offset_columns)).alias("end"))
    )
    replayed_count = F.max("n_records") - F.min("n_records")
    return (
        with_remaining_record_count(rewind_bounds, log, "end")
        .groupBy(*columns)
        .agg(replayed_count.alias("n_replayed"))
    )


def daily_commit_latency(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate latency from each record to the first commit past it, by group, topic, ``sent_day``.

    Records and commits are unioned and scanned in descending offset order. The running minimum of
    ``commit_no`` gives the first commit covering each record, which avoids a range join.
    """
    records = deduplicate_by_position(
        log.select(*PARTITION_KEYS, "log_offset", "sent_at")
    )
    group_partitions = commits.select(*GROUP_PARTITION_KEYS).distinct()
    commit_markers = (
        commits.filter(col("next_offset").isNotNull())
        .groupBy(*GROUP_PARTITION_KEYS, col("next_offset").alias("log_offset"))
        .agg(F.min("commit_no").alias("commit_no"))
    )
    records_and_commits = (
        lookup_join(records, group_partitions, PARTITION_KEYS)
        .unionByName(commit_markers, allowMissingColumns=True)
        .withColumn("is_record", col("sent_at").isNotNull())
    )
    first_commit = running_min("commit_no").from_end()
    offset_range = get_value_range(log, "log_offset")
    sent_ms = unix_millis("sent_at")
    committed_ms = unix_millis("committed_at")
    per_commit = (
        scan_in_blocks(
            records_and_commits,
            GROUP_PARTITION_KEYS,
            ["log_offset", "is_record"],
            offset_range,
            commit_no=first_commit,
        )
        .filter("is_record")
        .groupBy("commit_no", utc_day("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("n"),
            F.sum(sent_ms.cast(EXACT_DECIMAL_TYPE)).alias("total_sent_ms"),
            F.min(sent_ms).alias("first_sent_ms"),
        )
    )
    total_delay = F.sum(
        committed_ms.cast(EXACT_DECIMAL_TYPE) * col("n") - col("total_sent_ms")
    )
    return (
        per_commit.join(commits, "commit_no")
        .groupBy("group_name", "topic", "sent_day")
        .agg(
            F.sum("n").alias("n_records"),
            (total_delay.cast("double") / F.sum("n")).alias("mean_delay_ms"),
            F.max(committed_ms - col("first_sent_ms")).alias("max_delay_ms"),
        )
    )


def _with_offset_range(partitions: DataFrame, reset: OffsetReset) -> DataFrame:
    """Resolve the start and end offsets from a partition's offset range and ``next_offset``."""
    first = col("first_offset")
    position = col("next_offset")
    end = col("last_offset") + 1
    reset_offsets = {"earliest": first, "latest": end}
    if reset not in reset_offsets:
        raise ValueError(f"reset is 'earliest' or 'latest', not {reset!r}")
    is_in_range = coalesce(position.between(first, end), lit(False))
    return partitions.withColumns(
        {
            "start_offset": when(is_in_range, position).otherwise(reset_offsets[reset]),
            "was_reset": ~is_in_range,
            "end_offset": end,
        }
    ).drop("first_offset", "last_offset", "next_offset")
