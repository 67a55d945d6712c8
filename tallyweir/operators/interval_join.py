"""Inner join of two keyed inputs on equal keys and timestamps within a window.

Joining on the key and then filtering by time produces a cross product per key. To avoid this, a
time bucket (``cell``) is added to the join key: a left record belongs to one bucket, and a right
record is replicated to the one or two buckets its window overlaps, so each pair matches exactly once.

A burst can still skew a single bucket. Hot buckets are split into a grid of tiles by salting both
sides: each record gets one salt for its own side (``left_lane`` or ``right_lane``) and is replicated
across all salts of the other side, so each pair matches in exactly one tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from tallyweir.functions.arithmetic import floor_div
from tallyweir.functions.clock import millis
from tallyweir.operators.records import LEFT, RIGHT, union_sides, drop_null_key_or_value
from tallyweir.operators.skew import lookup_join, prefilter_by_keys, with_salt
from tallyweir.session import Setting, freeze, shuffle_partitions

WINDOW = timedelta(seconds=30)
GRACE_PERIOD = timedelta(hours=24)

WINDOWS_PER_BUCKET = 4
PAIRS_PER_TILE = Setting("spark.tallyweir.pairsPerTile", 1_000_000)
SAMPLES_PER_SALT = 10
TILES_PER_TASK = 4


def hyphenate(left: Column, right: Column) -> Column:
    """Concatenate the left and right values with a hyphen. This is the default joiner."""
    return concat(left, lit("-"), right)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    window: timedelta = WINDOW,
    joiner: Callable[[Column, Column], Column] = hyphenate,
    *,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Join records with equal keys whose millisecond timestamps differ by at most ``window``.

    Each output row has ``key``, the joined ``value`` and the later timestamp as ``sent_at``, followed
    by the inputs' other columns prefixed with ``left_`` and ``right_``. Records with a null key or
    value never match, and redelivered rows are not deduplicated.

    ``grids`` lists the buckets to salt and defaults to :func:`plan_salt_grids` of these inputs. For
    streams, see :class:`tallyweir.streaming.joins.WindowJoin`.
    """
    if grids is None:
        grids = freeze(plan_salt_grids(left, right, window))
    needs_salting = not grids.isEmpty()
    join_keys = (
        ["key", "cell", "left_lane", "right_lane"] if needs_salting else ["key", "cell"]
    )

    def prepare_side(records: DataFrame, side: str) -> DataFrame:
        bucketed = _assign_time_buckets(drop_null_key_or_value(records), side, window)
        if needs_salting:
            bucketed = _salt_records(bucketed, side, grids)
        non_key_cols = [name for name in bucketed.columns if name not in join_keys]
        return bucketed.withColumnsRenamed(
            {name: f"{side}_{name}" for name in non_key_cols}
        )

    left_ms = col("left_ms")
    right_ms = col("right_ms")
    pairs = prepare_side(left, LEFT).join(prepare_side(right, RIGHT), join_keys)
    return pairs.filter(F.abs(left_ms - right_ms) <= millis(window)).select(
        "key",
        joiner(col("left_value"), col("right_value")).alias("value"),
        timestamp_millis(greatest(left_ms, right_ms)).alias("sent_at"),
        *(f"left_{name}" for name in left.columns if name not in ("key", "value")),
        *(f"right_{name}" for name in right.columns if name not in ("key", "value")),
    )


def plan_salt_grids(
    left: DataFrame, right: DataFrame | None = None, window: timedelta = WINDOW
) -> DataFrame:
    """Return salt counts per hot bucket: ``key_hash``, ``cell``, ``left_lanes``, ``right_lanes``.

    Salting affects only how work is distributed, never the result, so bucket sizes are estimated
    from a sample. If ``right`` is omitted, ``left`` holds both sides, identified by ``side``, and is
    scanned once.
    """
    spark = left.sparkSession
    pairs_per_tile = PAIRS_PER_TILE.get(spark)
    fraction = min(1.0, SAMPLES_PER_SALT / math.sqrt(pairs_per_tile))

    def sample(records: DataFrame, *columns: str) -> DataFrame:
        return records.select("key", "sent_at", *columns).sample(fraction, seed=0)

    def estimate_count(side: str) -> Column:
        # Add one to account for a side so small that the sample misses it entirely.
        return (count_if(col("side") == side) + 1) / fraction

    sampled = (
        sample(left, "side")
        if right is None
        else union_sides(sample(left), sample(right))
    )
    left_n = col("left_n")
    right_n = col("right_n")
    required_tiles = left_n * right_n / pairs_per_tile
    num_tiles = ceil(
        least(required_tiles, lit(TILES_PER_TASK * shuffle_partitions(spark)))
    )
    # Square tiles (equal row counts from each side) minimize replication.
    num_left_salts = least(ceil(sqrt(num_tiles * left_n / right_n)), num_tiles)
    return (
        _assign_time_buckets(sampled, None, window)
        .filter(col("key").isNotNull())
        .groupBy(xxhash64("key").alias("key_hash"), "cell")
        .agg(
            estimate_count(LEFT).alias("left_n"), estimate_count(RIGHT).alias("right_n")
        )
        .filter(required_tiles > 1)
        .select(
            "key_hash",
            "cell",
            num_left_salts.alias("left_lanes"),
            ceil(num_tiles / num_left_salts).alias("right_lanes"),
        )
    )


def prefilter_by_buckets(
    records: DataFrame, others: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Filter ``records``, without a shuffle, to the buckets within ``window`` of ``others``.

    The result may include false positives. Joining a small input to a very large one then shuffles
    only the candidate matches.
    """
    other_buckets = _assign_time_buckets(others.select("key", "sent_at"), RIGHT, window)
    return prefilter_by_keys(
        _assign_time_buckets(records, LEFT, window), other_buckets, ["key", "cell"]
    ).select(records.columns)


def _assign_time_buckets(
    records: DataFrame, side: str | None, window: timedelta
) -> DataFrame:
    """Assign records to time buckets for ``side``, or by their ``side`` column if it is None."""
    margin_ms = millis(window)
    bucket_ms = max(1, WINDOWS_PER_BUCKET * margin_ms)
    if side is None:
        margin_ms = when(col("side") == LEFT, 0).otherwise(margin_ms)
    ms = col("ms")
    overlapping_buckets = sequence(
        floor_div(ms - margin_ms, bucket_ms), floor_div(ms + margin_ms, bucket_ms)
    )
    bucket = floor_div(ms, bucket_ms) if side == LEFT else explode(overlapping_buckets)
    return records.withColumn("ms", unix_millis("sent_at")).withColumn("cell", bucket)


def _salt_records(records: DataFrame, side: str, grids: DataFrame) -> DataFrame:
    """Assign each record one salt for its side and replicate it across the other side's salts."""
    other_side = RIGHT if side == LEFT else LEFT
    salted = with_salt(records, "ticket").withColumn("key_hash", xxhash64("key"))
    num_salts = coalesce(f"{side}_lanes", lit(1))
    num_other_salts = coalesce(f"{other_side}_lanes", lit(1))
    replicated = lookup_join(salted, grids, ["key_hash", "cell"], "left").select(
        *records.columns,
        pmod("ticket", num_salts).alias(f"{side}_lane"),
        explode(sequence(lit(0), num_other_salts - 1)).alias(f"{other_side}_lane"),
    )
    # Tiles have small inputs but large join outputs, so they must not be coalesced or broadcast.
    num_partitions = shuffle_partitions(records.sparkSession)
    return replicated.repartition(
        num_partitions, "key", "cell", "left_lane", "right_lane"
    ).hint("merge")
