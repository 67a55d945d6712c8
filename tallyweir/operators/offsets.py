"""Track which offsets are present in each partition of a log.

Offsets are packed into 64-bit bitmaps before any shuffle. This deduplicates redeliveries and
reduces a dense log to 1/64 of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    desc,
    get,
    getbit,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from tallyweir.functions.arithmetic import floor_div
from tallyweir.functions.clock import utc_day
from tallyweir.functions.columns import ColumnOrName
from tallyweir.operators.ordered import (
    last_seen,
    running_max,
    running_sum,
    scan_in_blocks,
    get_value_range,
)
from tallyweir.operators.records import partition_columns
from tallyweir.operators.skew import lookup_join
from tallyweir.session import freeze

BITMAP_BITS = 64


def build_offset_bitmaps(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build a 64-bit bitmap (``mask``) of the offsets present per partition and ``mask_no``.

    Each row also has the ``first_offset`` and ``last_offset`` present, and any ``extra_aggs``.
    """
    return log.groupBy(
        *partition_columns(log), _bitmap_index("log_offset").alias("mask_no")
    ).agg(
        bit_or(_shift_to_offset(1, "log_offset")).alias("mask"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        *extra_aggs,
    )


def exclude_seen_offsets(log: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows of ``log`` whose offsets are not set in ``bitmaps``.

    ``bitmaps`` must be unique by partition and ``mask_no``.
    """
    indexed = log.withColumn("mask_no", _bitmap_index("log_offset"))
    joined = lookup_join(indexed, bitmaps, [*partition_columns(log), "mask_no"], "left")
    offset_bit = coalesce("mask", lit(0)).bitwiseAND(_shift_to_offset(1, "log_offset"))
    return joined.filter(offset_bit == 0).select(log.columns)


def get_offset_ranges(log: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` and ``last_offset``."""
    return log.groupBy(*partition_columns(log)).agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def partition_summary(log: DataFrame) -> DataFrame:
    """Return each partition's row count, distinct record count, offset range and time range."""
    bitmaps = build_offset_bitmaps(
        log,
        count("*").alias("n_rows"),
        F.min("sent_at").alias("earliest_at"),
        F.max("sent_at").alias("latest_at"),
    )
    return bitmaps.groupBy(*partition_columns(log)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(bit_count("mask")).alias("n_records"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("earliest_at").alias("earliest_at"),
        F.max("latest_at").alias("latest_at"),
    )


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Return the offset gaps in each partition as ``gap_start``, ``gap_end`` and ``n_missing``."""
    partition_cols = partition_columns(log)
    first = col("first_offset")
    last = col("last_offset")
    previous_last = col("before")
    index_range = get_value_range(log, _bitmap_index("log_offset"))
    bitmaps = scan_in_blocks(
        build_offset_bitmaps(log),
        partition_cols,
        ["mask_no"],
        index_range,
        before=running_max(last).before(),
    )

    # Unpack only the bitmaps that contain or follow a gap.
    has_gap = (bit_count("mask") <= last - first) | (previous_last + 1 < first)
    present_offsets = F.filter(
        sequence(first, last), lambda x: getbit("mask", _bit_position(x)) == 1
    )
    offset = col("offset")
    previous_offset = coalesce(get("present", col("index") - 1), previous_last)
    return (
        bitmaps.filter(has_gap)
        .withColumn("present", present_offsets)
        .select("*", posexplode_outer("present").alias("index", "offset"))
        .filter(previous_offset + 1 < offset)
        .select(
            *partition_cols,
            (previous_offset + 1).alias("gap_start"),
            (offset - 1).alias("gap_end"),
            (offset - 1 - previous_offset).alias("n_missing"),
        )
    )


def with_remaining_record_count(
    probes: DataFrame, log: DataFrame, offset_col: str
) -> DataFrame:
    """Add ``n_records``, the number of records in each probe's partition at or after ``offset_col``.

    Probe offsets are unioned with the log's bitmaps and counted with a reverse running sum, so the
    cost does not scale with probes times records. A null offset gets a count of 0.
    """
    partition_cols = partition_columns(log)
    probes = freeze(probes)
    probe_offsets = (
        probes.select(
            *partition_cols, offset_col, _bitmap_index(offset_col).alias("mask_no")
        )
        .dropna()
        .distinct()
    )
    bitmaps = build_offset_bitmaps(log).select(*partition_cols, "mask_no", "mask")
    is_bitmap = col("mask").isNotNull()
    scanned = scan_in_blocks(
        probe_offsets.unionByName(bitmaps, allowMissingColumns=True).withColumn(
            "is_mask", is_bitmap
        ),
        partition_cols,
        ["mask_no", "is_mask"],
        get_value_range(log, _bitmap_index("log_offset")),
        onwards=running_sum(bit_count("mask")).from_end(),
        nearest=last_seen(when(is_bitmap, struct("mask_no", "mask"))).from_end(),
    )
    is_probe_bitmap = col("nearest.mask_no") == col("mask_no")
    probe_bitmap = when(is_probe_bitmap, col("nearest.mask")).otherwise(0)
    count_below_offset = bit_count(
        probe_bitmap.bitwiseAND(bitwise_not(_shift_to_offset(-1, offset_col)))
    )
    remaining_counts = scanned.filter(~is_bitmap).select(
        *partition_cols,
        offset_col,
        (col("onwards") - count_below_offset).alias("n_records"),
    )
    joined = probes.join(remaining_counts, [*partition_cols, offset_col], "left")
    return joined.select(
        *probes.columns, coalesce("n_records", lit(0)).alias("n_records")
    )


def find_replay_offsets(log: DataFrame) -> DataFrame:
    """Return the replay start offset for each partition and each ``replay_day`` of its topic.

    Reading from ``start_offset`` covers all records sent on or after that day; it is null if the
    partition has none. ``n_records`` counts the records from that offset on, including older ones
    that arrived late.
    """
    daily_first_offsets = freeze(
        log.groupBy(
            "topic", "partition_no", utc_day("sent_at").alias("replay_day")
        ).agg(F.min("log_offset").alias("start_offset"))
    )
    partitions = daily_first_offsets.select("topic", "partition_no").distinct()
    days = daily_first_offsets.select("topic", "replay_day").distinct()
    # Each window partition has only one row per calendar day.
    following_window = Window.partitionBy("topic", "partition_no").orderBy(
        desc("replay_day")
    )
    start_offsets = (
        partitions.join(days, "topic")
        .join(daily_first_offsets, ["topic", "partition_no", "replay_day"], "left")
        .withColumn("start_offset", F.min("start_offset").over(following_window))
    )
    return with_remaining_record_count(start_offsets, log, "start_offset")


def _bitmap_index(offset: ColumnOrName) -> Column:
    return floor_div(offset, BITMAP_BITS)


def _bit_position(offset: ColumnOrName) -> Column:
    return pmod(offset, lit(BITMAP_BITS)).cast("int")


def _shift_to_offset(bits: int, offset: ColumnOrName) -> Column:
    """Shift ``bits`` left to the position of ``offset`` in its bitmap."""
    return call_function("shiftleft", lit(bits).cast("long"), _bit_position(offset))
