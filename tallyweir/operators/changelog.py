"""Operators for changelog topics, where records upsert by key and a null value is a tombstone.

Records are ordered by ``log_offset``, then ``partition_no``. Results are unaffected by arrival
order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lead,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from tallyweir.functions.arithmetic import wrapping_add
from tallyweir.functions.clock import truncate_to_millis, utc_day
from tallyweir.functions.routing import hashed_partition
from tallyweir.functions.wire import LONG, TEXT, Codec
from tallyweir.operators.ordered import (
    Scan,
    apply_with_skew_handling,
    last_seen,
    running_max,
    running_sum,
    with_row_number,
)
from tallyweir.operators.records import (
    LEFT,
    RIGHT,
    SIDES,
    union_sides,
    decode,
    deduplicate_by_position,
    encode,
    union_state_and_batch,
    partition_columns,
    position_columns,
)
from tallyweir.session import freeze

LOG_ORDER = ("log_offset", "partition_no")
UPDATE_COLUMNS = ("key", "value", *LOG_ORDER)

# If rows at the same position conflict, table joins break the tie by taking the greatest value.
JOIN_ORDER = (*LOG_ORDER, "value")

Joiner = Callable[[Column, Column], Column]


def validate_updates(raw: DataFrame, codec: Codec = LONG) -> DataFrame:
    """Add a text ``key``, a typed ``value`` and a rejection ``reason`` (null for valid records)."""
    # A generator keeps the optimizer from copying the decoder into every filter on its result.
    decoded = raw.withColumn("value", explode(array(codec.decode("record_value"))))
    reason = when(col("record_key").isNull(), "null_key").when(
        col("record_value").isNotNull() & col("value").isNull(), "unreadable_value"
    )
    return decoded.withColumns({"key": TEXT.decode("record_key"), "reason": reason})


def read_updates(raw: DataFrame, codec: Codec = LONG) -> DataFrame:
    """Return the decoded, valid records of a raw changelog. A null ``value`` is a tombstone."""
    valid = validate_updates(raw, codec).filter(col("reason").isNull())
    return valid.drop("record_key", "record_value", "reason")


def count_changelog(
    counts: DataFrame, key: str = "word", codec: Codec = LONG
) -> DataFrame:
    """Encode rows of a text ``key`` and ``n`` as raw changelog records with the current time."""
    updates = counts.withColumnsRenamed({key: "key", "n": "value"})
    updates = updates.withColumn("sent_at", truncate_to_millis(current_timestamp()))
    return encode(updates, value=codec)


def audit_count_updates(raw: DataFrame) -> DataFrame:
    """Return the deduplicated records of a count changelog with ``word``, ``n`` and ``status``."""
    status = (
        when(col("record_value").isNull(), "deleted")
        .when(LONG.decode("record_value").isNull(), "bad_length")
        .otherwise("count")
    )
    updates = decode(raw.withColumn("status", status), value=LONG)
    return deduplicate_by_position(
        as_counts(updates).select("partition_no", "log_offset", "word", "n", "status")
    )


def as_counts(df: DataFrame) -> DataFrame:
    """Rename ``key`` to ``word`` and ``value`` to ``n``."""
    return df.withColumnsRenamed({"key": "word", "value": "n"})


def newest(
    updates: DataFrame, *keys: str, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest record per key, including tombstones. ``keys`` defaults to ``key``."""
    keys = keys or ("key",)
    non_key_columns = [name for name in updates.columns if name not in keys]
    sort_key = struct(*order)
    # If the sort key already holds every non-key column, avoid shuffling a second copy.
    latest = (
        F.max(sort_key)
        if set(non_key_columns) == set(order)
        else max_by(struct(*non_key_columns), sort_key)
    )
    per_key = updates.groupBy(*keys).agg(latest.alias("last"))
    return per_key.select(*keys, "last.*").select(updates.columns)


def latest_snapshot(updates: DataFrame) -> DataFrame:
    """Return a changelog's current state: the latest record per key, excluding deleted keys."""
    return newest(updates.select(*UPDATE_COLUMNS)).filter(col("value").isNotNull())


def current_counts(raw: DataFrame) -> DataFrame:
    """Return the current ``n`` for each ``word`` in a raw count changelog."""
    return as_counts(latest_snapshot(read_updates(raw))).select("word", "n")


def compact(raw: DataFrame) -> DataFrame:
    """Keep the latest record per key in each partition, without decoding."""
    return newest(raw, *partition_columns(raw), "record_key")


def compaction_savings(raw: DataFrame) -> DataFrame:
    """Return keyed record counts and bytes per partition, before and after :func:`compact`."""
    key = col("record_key")
    value = col("record_value")
    size = octet_length(key).cast("long") + coalesce(octet_length(value), lit(0))
    records = raw.filter(key.isNotNull()).select(
        *position_columns(raw),
        key,
        size.alias("size"),
        value.isNull().alias("is_deletion"),
    )
    per_key = (
        deduplicate_by_position(records)
        .groupBy(*partition_columns(raw), key)
        .agg(
            count("*").alias("n_records"),
            F.sum("size").alias("n_bytes"),
            max_by("size", "log_offset").alias("kept_bytes"),
            max_by("is_deletion", "log_offset").alias("is_deleted"),
        )
    )
    return per_key.groupBy(*partition_columns(raw)).agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("kept_records"),
        F.sum("kept_bytes").alias("kept_bytes"),
        count_if("is_deleted").alias("kept_deletions"),
    )


def daily_states(updates: DataFrame) -> DataFrame:
    """Return each key's ``value``, valid from an update day ``state_day`` to the next, ``until_day``.

    Records are first aggregated by key and day, so a window holds at most one row per day.
    """
    day_window = Window.partitionBy("key").orderBy("state_day")
    return (
        updates.groupBy("key", utc_day("sent_at").alias("state_day"))
        .agg(F.max(struct(*LOG_ORDER, "value")).alias("last"))
        .select(
            "key",
            "state_day",
            F.max("last").over(day_window)["value"].alias("value"),
            lead("state_day").over(day_window).alias("until_day"),
        )
    )


def find_value_decreases(updates: DataFrame) -> DataFrame:
    """Return the updates whose ``value`` is less than the key's ``previous`` value."""
    with_previous = apply_with_skew_handling(
        updates.select(*UPDATE_COLUMNS), ["key"], _with_previous_value
    )
    return with_previous.filter(col("value") < col("previous"))


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per key, with ``version_no``, ``from_offset`` and ``to_offset``.

    Consecutive equal values form one version. A tombstone closes a version, and ``to_offset`` is
    null for the current version.
    """
    value = col("value")

    def assign_versions(df: DataFrame, scan: Scan) -> DataFrame:
        changes = _with_previous_value(df, scan).filter(
            ~value.eqNullSafe(col("previous"))
        )
        return scan(
            changes.drop("previous"),
            ["key"],
            LOG_ORDER,
            version_no=running_sum(value.isNotNull().cast("int")),
            to_offset=last_seen("log_offset").before().from_end(),
        )

    # Decoding is expensive, so materialise the updates to avoid repeating it for skew detection.
    versions = apply_with_skew_handling(
        freeze(updates.select(*UPDATE_COLUMNS)), ["key"], assign_versions
    )
    return versions.filter(value.isNotNull()).select(
        "key",
        "version_no",
        "value",
        col("log_offset").alias("from_offset"),
        "to_offset",
    )


def latest_update_for_side(side: str, condition: Column | bool = True) -> Column:
    """Return an aggregate for the latest update on one ``side``, as a struct with its ``value``."""
    return F.max(when((col("side") == side) & condition, struct(*JOIN_ORDER)))


def join_tables(
    left: DataFrame, right: DataFrame, joiner: Joiner = wrapping_add
) -> DataFrame:
    """Inner-join two changelog snapshots into ``key``, ``left_value``, ``right_value``, ``value``.

    A single aggregation both reduces and joins the changelogs, so only one shuffle is needed.
    """
    left_value = col("left_value")
    right_value = col("right_value")
    return (
        union_sides(left.select(*UPDATE_COLUMNS), right.select(*UPDATE_COLUMNS))
        .groupBy("key")
        .agg(
            *(
                latest_update_for_side(side)["value"].alias(f"{side}_value")
                for side in SIDES
            )
        )
        .filter(left_value.isNotNull() & right_value.isNotNull())
        .withColumn("value", joiner(left_value, right_value))
    )


def join_changes(
    state: DataFrame, batch: DataFrame, joiner: Joiner = wrapping_add
) -> DataFrame:
    """Return each ``key`` whose joined ``value`` is changed by ``batch``, with null for a deletion.

    Both inputs are updates with a ``side`` column. ``state`` only needs the keys in ``batch``.
    """

    def joined_value(condition: Column | bool) -> Column:
        left, right = (
            latest_update_for_side(side, condition)["value"] for side in SIDES
        )
        return when(left.isNotNull() & right.isNotNull(), joiner(left, right))

    return (
        union_state_and_batch(state, batch)
        .groupBy("key")
        .agg(
            joined_value(col("is_old")).alias("before"),
            joined_value(True).alias("value"),
        )
        .filter(~col("value").eqNullSafe(col("before")))
        .drop("before")
    )


def reconcile_counts(raw: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the records that reconcile a raw count changelog with ``counts`` (``word``, ``n``).

    Each correction includes the ``stored_n`` it replaces. It is assigned to the partition of the
    word's latest record, at an offset above all existing ones, so every consumer sees it as latest.
    """
    max_offset, max_partition = raw.agg(
        F.max("log_offset"), F.max("partition_no")
    ).first()
    stored = newest(read_updates(raw).select(*UPDATE_COLUMNS)).toDF(
        "word", "stored_n", *LOG_ORDER
    )
    default_partition = hashed_partition("word", "word", max(max_partition or 0, 0) + 1)
    mismatches = (
        stored.join(counts, "word", "full")
        .filter(~col("n").eqNullSafe(col("stored_n")))
        .withColumn("partition_no", coalesce("partition_no", default_partition))
    )
    numbered = with_row_number(mismatches, "log_offset", ["partition_no"], ["word"])
    offset = col("log_offset") + (max_offset or 0) + 1
    return count_changelog(numbered.withColumn("log_offset", offset))


def join_history(
    left: DataFrame, right: DataFrame, joiner: Joiner = wrapping_add
) -> DataFrame:
    """Return the full update history of a table-table join between two changelogs.

    Log order is preserved within each side. The sides are interleaved by stream time (the running
    maximum of ``sent_at`` per key and side), left first on ties. A record emits a row if both sides
    have a value just before or just after it. ``value`` is null when the record deletes the key.
    """
    side, value = col("side"), col("value")
    left_value = col("left.value")
    right_value = col("right.value")
    order = ["reached", "side", *LOG_ORDER]

    def replay(updates: DataFrame, scan: Scan) -> DataFrame:
        states = scan(
            _changes_with_stream_time(updates, scan),
            ["key"],
            order,
            left=last_seen(when(side == LEFT, struct("value"))),
            right=last_seen(when(side == RIGHT, struct("value"))),
        )
        emitted = (
            states.filter(
                when(side == LEFT, right_value).otherwise(left_value).isNotNull()
            )
            .withColumn(
                "value", when(value.isNotNull(), joiner(left_value, right_value))
            )
            .drop("left", "right")
        )
        return scan(emitted, ["key"], order, update_no=running_sum(lit(1)))

    updates = union_sides(left, right).select(*UPDATE_COLUMNS, "side", "sent_at")
    history = apply_with_skew_handling(updates, ["key"], replay)
    return history.select("key", "update_no", "side", "log_offset", "value")


def _with_previous_value(updates: DataFrame, scan: Scan) -> DataFrame:
    """Add ``previous``, the key's prior value: null for its first update and after a tombstone."""
    scanned = scan(
        updates, ["key"], LOG_ORDER, previous=last_seen(struct("value")).before()
    )
    return scanned.withColumn("previous", col("previous.value"))


def _changes_with_stream_time(updates: DataFrame, scan: Scan) -> DataFrame:
    """Drop redeliveries and no-op tombstones, and add each side's stream time as ``reached``."""
    side = col("side")
    position = struct("side", *LOG_ORDER)
    # Sorting by side instead of partitioning by it lets later scans by key reuse this shuffle.
    # The running maximum resets on the right side, because the struct compares side first.
    scanned = scan(
        updates,
        ["key"],
        ["side", *LOG_ORDER],
        reached=running_max(struct("side", "sent_at")),
        previous=last_seen(struct(position.alias("position"), "value")).before(),
    )
    is_redelivery = position.eqNullSafe(col("previous.position"))
    has_previous_value = (col("previous.position.side") == side) & col(
        "previous.value"
    ).isNotNull()
    return scanned.filter(
        (col("value").isNotNull() | has_previous_value) & ~is_redelivery
    ).select(*UPDATE_COLUMNS, "side", col("reached.sent_at").alias("reached"))
