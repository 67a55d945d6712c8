"""Jobs and reports for the time-window join of ``left_records`` and ``right_records``.

Two records match when their keys are equal as text and their timestamps, in whole milliseconds, are
at most one ``window`` apart (30 seconds by default). Records with a null key or value never match.
Unless a job states otherwise, redelivered rows produce duplicate pairs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from tallyweir.operators import join_profile, lateness, routing, sketches
from tallyweir.operators.counts import explode_words
from tallyweir.operators.interval_join import (
    GRACE_PERIOD,
    WINDOW,
    plan_salt_grids,
    prefilter_by_buckets,
    interval_join,
)
from tallyweir.operators.records import (
    LEFT,
    RIGHT,
    union_sides,
    decode,
    encode,
    map_records,
    swap,
)
from tallyweir.plans.places import Inputs, Outputs, LocationLike
from tallyweir.session import freeze
from tallyweir.sources.schemas import RAW_RECORD_SCHEMA, build_schema
from tallyweir.streaming.counts import KeyCount
from tallyweir.streaming.joins import TRACED_PAIR_SCHEMA, TracedWindowJoin, WindowJoin
from tallyweir.streaming.runner import catch_up

JOIN_PARTITIONS = 16

# A repartitioned record, with its source partition and offset for lineage.
REPARTITIONED_RECORD_SCHEMA = build_schema(
    *RAW_RECORD_SCHEMA, source_partition=IntegerType(), source_offset=LongType()
)


def window_join_job(inputs: Inputs, outputs: Outputs) -> WindowJoin:
    """Build the streaming job for :func:`window_join_stream`."""
    return WindowJoin(
        **outputs.identity,
        left=inputs.topic("left_records"),
        right=inputs.topic("right_records"),
        pairs=outputs.topic("pairs"),
        late=outputs.folder("late"),
    )


def window_join_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Join two topics by key within 30 seconds and publish the pairs with key and value swapped.

    Records are buffered for matches arriving up to 24 hours late; data present at the first start
    is never considered late. Records that miss the grace period are stored in ``late``. Pairs are
    printed, then swapped and appended to the ``pairs`` topic. Returns that topic, with the
    hyphen-joined values as ``out_key``, the join key as ``out_value``, and the later timestamp as
    ``paired_at``.
    """
    outputs = Outputs(spark, out_dir, "window_join_stream")
    return _as_output(catch_up(window_join_job(Inputs(spark, data_dir), outputs)))


def window_join_once_job(inputs: Inputs, outputs: Outputs) -> TracedWindowJoin:
    """Build the streaming job for :func:`window_join_once_stream`."""
    return TracedWindowJoin(
        **outputs.identity,
        left=inputs.topic("left_records"),
        right=inputs.topic("right_records"),
        pairs=outputs.topic("pairs", TRACED_PAIR_SCHEMA),
        late=outputs.folder("late"),
    )


def window_join_once_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Join two topics by key within 30 seconds, emitting deduplicated pairs with source positions.

    Use this for at-least-once sources: redeliveries produce no duplicate pairs, even after a
    restart. Appends to the ``pairs`` topic and returns the partition and offset of both records
    with ``join_key`` and ``joined_value``.
    """
    outputs = Outputs(spark, out_dir, "window_join_once_stream")
    return catch_up(window_join_once_job(Inputs(spark, data_dir), outputs)).select(
        col("left_partition_no").alias("left_partition"),
        col("left_log_offset").alias("left_offset"),
        col("right_partition_no").alias("right_partition"),
        col("right_log_offset").alias("right_offset"),
        col("key").alias("join_key"),
        col("value").alias("joined_value"),
    )


def window_join_counts_job(inputs: Inputs, outputs: Outputs) -> KeyCount:
    """Build the streaming job for :func:`window_join_counts_stream`."""
    # Use two queries: a stream-stream join needs append mode and a running count needs update mode.
    join_job = window_join_job(inputs, outputs)
    return KeyCount(
        name=f"{outputs.job}.count",
        state_dir=outputs.state_dir,
        fed_by=join_job,
        records=join_job.pairs,
        changelog=outputs.topic("changelog"),
    )


def window_join_counts_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain a running count of each value combination produced by the 30-second join.

    The join's swapped ``pairs`` feed a count by key, which publishes to the ``changelog`` topic.
    Returns that changelog's ``out_key`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "window_join_counts_stream")
    return catch_up(window_join_counts_job(Inputs(spark, data_dir), outputs)).toDF(
        "out_key", "n"
    )


def window_join(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Backfill the 30-second join over both topics' history and publish the swapped pairs.

    Late records are included. Overwrites the ``pairs`` topic and returns its ``out_key``,
    ``out_value`` and ``paired_at``, as the streaming join does.
    """
    pairs = interval_join(*_read_decoded_sides(spark, data_dir), window)
    return _publish(Outputs(spark, out_dir, "window_join"), pairs)


def window_join_on_time(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    window: timedelta = WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Replay the join, excluding records more than 24 hours late and storing them separately.

    Which records a streaming join drops depends on micro-batch boundaries. Here lateness is derived
    from the log, so replays are deterministic. Overwrites the ``late`` table and the ``pairs``
    topic, and returns the pairs.
    """
    outputs = Outputs(spark, out_dir, "window_join_on_time")
    raw = _read_raw_sides(spark, data_dir)
    on_time, late = lateness.split_late_records(raw, grace)
    outputs.store("late", late)
    # Measuring skew on the unfiltered input works just as well and avoids recomputing the filter.
    salt_grids = freeze(
        plan_salt_grids(_decode_side(raw, LEFT), _decode_side(raw, RIGHT), window)
    )
    pairs = interval_join(
        _decode_side(on_time, LEFT),
        _decode_side(on_time, RIGHT),
        window,
        grids=salt_grids,
    )
    return _publish(outputs, pairs)


def window_join_late_pairs(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    window: timedelta = WINDOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Backfill only the pairs that a join with a 24-hour grace period drops.

    These are the pairs with at least one late record. Their union with the on-time replay equals
    the full backfill, with no overlap. Values are shuffled only for records within join range of a
    late record. Overwrites the ``pairs`` topic and returns it.
    """
    raw = _read_raw_sides(spark, data_dir)
    on_time, late = lateness.split_late_records(raw, grace)
    late_left = _decode_side(late, LEFT)
    late_right = _decode_side(late, RIGHT)
    right_candidates = prefilter_by_buckets(_decode_side(raw, RIGHT), late_left, window)
    on_time_left = prefilter_by_buckets(_decode_side(on_time, LEFT), late_right, window)
    pairs = interval_join(late_left, right_candidates, window)
    pairs = pairs.unionByName(interval_join(on_time_left, late_right, window))
    return _publish(Outputs(spark, out_dir, "window_join_late_pairs"), pairs)


def window_join_unmatched(
    spark: SparkSession, data_dir: LocationLike, *, window: timedelta = WINDOW
) -> DataFrame:
    """List the join's unmatched records and the reason each has no match.

    Returns one row per distinct record with its ``side``, position and first applicable ``reason``:
    ``null_key``, ``null_value``, ``no_such_key`` or ``outside_window``.
    """
    return join_profile.find_unmatched_records(
        *_read_decoded_sides(spark, data_dir), window
    )


def window_join_fanout(
    spark: SparkSession, data_dir: LocationLike, *, window: timedelta = WINDOW
) -> DataFrame:
    """Count records and pairs per join key to identify keys with high fan-out.

    Pairs are never materialized, so this is safe even when the join is too large to run. Returns
    ``join_key``, ``left_n``, ``right_n``, ``n_pairs``, and the maximum number of matches for a
    single left row as ``max_partners``.
    """
    fanout = join_profile.profile_fanout(*_read_decoded_sides(spark, data_dir), window)
    return fanout.withColumnRenamed("key", "join_key")


def join_window_sweep(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Count pairs and matched records for windows of 0 to 300 seconds to tune the window size.

    Returns ``window_seconds``, ``n_pairs``, and the matched row counts ``left_matched`` and
    ``right_matched``. Once the matched counts plateau, a wider window only increases fan-out.
    """
    return join_profile.sweep_window_sizes(*_read_decoded_sides(spark, data_dir))


def copartition_audit(
    spark: SparkSession, data_dir: LocationLike, *, window: timedelta = WINDOW
) -> DataFrame:
    """Find keys that span multiple partitions and count the pairs a partition-wise join would miss.

    The joins in this module shuffle by key and are unaffected, but a consumer that assumes
    co-partitioning silently loses pairs. Returns ``join_key``, ``n_partitions``, ``n_pairs`` and
    ``missed_pairs``.
    """
    cross_partition_keys = join_profile.find_cross_partition_keys(
        *_read_decoded_sides(spark, data_dir), window
    )
    return cross_partition_keys.withColumnRenamed("key", "join_key")


def copartition_topics(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    partitions: int = JOIN_PARTITIONS,
) -> DataFrame:
    """Republish both join topics, co-partitioned by key.

    This fixes the keys reported by :func:`copartition_audit`. Each record is copied once, byte for
    byte, preserving order within each source partition. Overwrites the ``left`` and ``right``
    topics and returns each record's ``side``, ``source_partition``, ``source_offset`` and new
    position.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "copartition_topics")

    def republish(side: str) -> DataFrame:
        repartitioned = routing.repartition_by_key(
            inputs.read(f"{side}_records"), partitions
        )
        return outputs.publish(side, repartitioned, REPARTITIONED_RECORD_SCHEMA)

    return union_sides(republish(LEFT), republish(RIGHT)).select(
        "side", "source_partition", "source_offset", "partition_no", "log_offset"
    )


def join_match_groups(
    spark: SparkSession, data_dir: LocationLike, *, window: timedelta = WINDOW
) -> DataFrame:
    """Group matched records into connected components, with one row per component.

    A burst that would produce a million pairs is summarized in one row. Redelivered records are
    deduplicated. Returns ``join_key``, ``first_at``, ``last_at``, ``left_n`` and ``right_n``.
    """
    groups = join_profile.find_match_groups(
        *_read_decoded_sides(spark, data_dir), window
    )
    return groups.withColumnRenamed("key", "join_key")


def word_window_join(
    spark: SparkSession, data_dir: LocationLike, *, window: timedelta = WINDOW
) -> DataFrame:
    """Count how often each word occurs in both text topics within 30 seconds.

    Re-keys ``text_lines`` and ``reply_lines`` by word and counts the pairs the join would produce.
    Returns ``word`` and ``n_pairs`` for words with at least one pair.
    """
    inputs = Inputs(spark, data_dir)
    line_words = map_records(
        explode_words(inputs.text("text_lines")), key="word", value="word"
    )
    reply_words = map_records(
        explode_words(inputs.text("reply_lines")), key="word", value="word"
    )
    matched_words = join_profile.profile_fanout(line_words, reply_words, window).filter(
        col("n_pairs") > 0
    )
    return matched_words.select(col("key").alias("word"), "n_pairs")


def late_records(
    spark: SparkSession, data_dir: LocationLike, *, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """List the join's input records that missed the 24-hour grace period and need a backfill.

    Returns one row per distinct late record with its ``side``, position, ``sent_at`` and
    ``late_ms``, the lag behind the latest timestamp previously seen in its partition.
    """
    return lateness.find_late_records(_read_raw_sides(spark, data_dir), grace)


def lateness_quantiles_approx(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Estimate lateness quantiles for each join side to help choose a grace period.

    Returns one row per ``side`` and ``per_mille`` (500 to 999), with the quantile value as
    ``late_ms`` and the side's record count as ``n_records``.
    """
    return lateness.lateness_quantiles(_read_raw_sides(spark, data_dir))


def join_buffer_size(
    spark: SparkSession, data_dir: LocationLike, *, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Estimate, for each hour, the records and bytes buffered under a 24-hour grace period.

    Use the peak to size the streaming join's state store. Returns ``side``, ``hour_start``,
    ``held_rows``, ``held_bytes``, and the largest per-key row count as ``max_key_rows``.
    """
    return lateness.estimate_join_state_size(_read_raw_sides(spark, data_dir), grace)


def distinct_keys_approx(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Estimate each side's daily and cumulative distinct key counts to size keyed state.

    Keys are compared as bytes. Returns ``side``, ``sent_day``, ``day_keys`` and ``keys_to_date``,
    with a standard error of 0.4%.
    """
    return sketches.distinct_keys_by_day(_read_raw_sides(spark, data_dir))


def _publish(outputs: Outputs, pairs: DataFrame) -> DataFrame:
    return _as_output(decode(outputs.publish("pairs", encode(swap(_content(pairs))))))


def _as_output(records: DataFrame) -> DataFrame:
    return _content(records).toDF("out_key", "out_value", "paired_at")


def _content(records: DataFrame) -> DataFrame:
    return records.select("key", "value", "sent_at")


def _read_raw_sides(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return union_sides(inputs.read("left_records"), inputs.read("right_records"))


def _decode_side(raw: DataFrame, side: str) -> DataFrame:
    return decode(raw.filter(col("side") == side).select(RAW_RECORD_SCHEMA.names))


def _read_decoded_sides(
    spark: SparkSession, data_dir: LocationLike
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.text("left_records"), inputs.text("right_records")
