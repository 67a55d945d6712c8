"""Measure record lateness and the join state required by a grace period.

A record's lateness is how far its ``sent_at`` lags the maximum ``sent_at`` at or before its offset
in its partition. Unlike a watermark, this depends only on the log, so it is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
)

from tallyweir.functions.clock import HOUR, interval_index, millis
from tallyweir.operators.interval_join import GRACE_PERIOD
from tallyweir.operators.ordered import running_max, scan_in_blocks, get_value_range
from tallyweir.operators.records import (
    deduplicate_by_position,
    partition_columns,
    position_columns,
)
from tallyweir.operators.skew import lookup_join, hash_bucket
from tallyweir.session import freeze

QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)
QUANTILE_ACCURACY = 10_000


def with_lateness(records: DataFrame) -> DataFrame:
    """Return the position, ``sent_at`` and lateness (``late_ms``) of each deduplicated record."""
    timestamps = deduplicate_by_position(
        records.select(*position_columns(records), "sent_at")
    )
    offset_range = get_value_range(records, "log_offset")
    scanned = scan_in_blocks(
        timestamps,
        partition_columns(records),
        ["log_offset"],
        offset_range,
        newest=running_max("sent_at"),
    )
    late_ms = unix_millis("newest") - unix_millis("sent_at")
    return scanned.withColumn("late_ms", late_ms).drop("newest")


def find_late_records(records: DataFrame, grace: timedelta = GRACE_PERIOD) -> DataFrame:
    """Return the rows of :func:`with_lateness` whose lateness exceeds ``grace``."""
    return with_lateness(records).filter(col("late_ms") > millis(grace))


def split_late_records(
    records: DataFrame, grace: timedelta = GRACE_PERIOD
) -> tuple[DataFrame, DataFrame]:
    """Split records into on-time rows and rows later than ``grace``, the latter with ``late_ms``.

    Lateness is computed once, from positions and timestamps only. A late record arrives long after
    most records sent in the same hour, so the first late offset per partition and hour identifies
    nearly all records as on time during the scan. Only the rest are looked up by position.
    """
    late = freeze(find_late_records(records, grace))
    bucket = hash_bucket(
        *partition_columns(records), interval_index("sent_at", HOUR)
    ).alias("_slot")
    first_late_offsets = freeze(
        late.groupBy(bucket).agg(F.min("log_offset").alias("_first_late"))
    )
    bucketed = records.select("*", bucket).join(
        broadcast(first_late_offsets), "_slot", "left"
    )
    is_candidate = coalesce(col("log_offset") >= col("_first_late"), lit(False))
    on_time = bucketed.filter(~is_candidate).select(records.columns)
    candidates = bucketed.filter(is_candidate).select(records.columns)
    checked = freeze(
        lookup_join(candidates, late.drop("sent_at"), position_columns(records), "left")
    )
    is_late = col("late_ms").isNotNull()
    return on_time.unionByName(
        checked.filter(~is_late).drop("late_ms")
    ), checked.filter(is_late)


def lateness_quantiles(
    records: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Approximate ``late_ms`` quantiles per ``side`` and ``per_mille``, with rank error at most 1/10,000."""
    probabilities = [quantile / 1000 for quantile in per_mille]
    summary = (
        with_lateness(records)
        .groupBy("side")
        .agg(
            percentile_approx("late_ms", probabilities, QUANTILE_ACCURACY).alias(
                "late_ms"
            ),
            count("*").alias("n_records"),
        )
        .withColumn("per_mille", lit(list(per_mille)))
    )
    return summary.select(
        "side", inline(arrays_zip("per_mille", "late_ms")), "n_records"
    )


def estimate_join_state_size(
    raw: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Estimate join state per ``side`` and hour with records, rounding ``grace`` up to whole hours.

    ``held_rows`` and ``held_bytes`` cover all keys, and ``max_key_rows`` is the largest key's row
    count. A key's state changes only when an hour's records are added or evicted, so each hour is
    represented by two events rather than one copy for every hour it is retained.
    """
    key = col("record_key")
    value = col("record_value")
    hour = col("hour")
    record_bytes = octet_length(key).cast("long") + octet_length(value)
    retention_hours = max(1, -(-grace // HOUR))
    events = (
        raw.filter(key.isNotNull() & value.isNotNull())
        .groupBy("side", key, interval_index("sent_at", HOUR).alias("hour"))
        .agg(count("*").alias("rows"), F.sum(record_bytes).alias("bytes"))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "hour", when(col("sign") > 0, hour).otherwise(hour + retention_hours)
        )
    )
    # At most two rows per hour and key. Within an hour, evictions sort before additions.
    key_window = Window.partitionBy("side", key).orderBy(hour, "sign")
    state_intervals = events.select(
        "side",
        hour,
        "sign",
        lead(hour).over(key_window).alias("until"),
        F.sum(col("sign") * col("rows")).over(key_window).alias("held_rows"),
        F.sum(col("sign") * col("bytes")).over(key_window).alias("held_bytes"),
    ).filter((col("held_rows") > 0) & (col("until") > hour))
    state_totals = [F.sum(name).alias(name) for name in ("held_rows", "held_bytes")]
    return (
        state_intervals.groupBy("side", hour, "until", "sign")
        .agg(*state_totals, F.max("held_rows").alias("max_key_rows"))
        .withColumn("at", explode(sequence(hour, col("until") - 1)))
        .groupBy("side", timestamp_millis(col("at") * millis(HOUR)).alias("hour_start"))
        .agg(
            *state_totals,
            F.max("max_key_rows").alias("max_key_rows"),
            bool_or((col("at") == hour) & (col("sign") > 0)).alias("has_arrivals"),
        )
        .filter("has_arrivals")
        .drop("has_arrivals")
    )
