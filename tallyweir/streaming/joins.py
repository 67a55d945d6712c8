"""Streaming join jobs: windowed stream-stream joins and table-table joins over changelogs.

Both keep their state in a table and run a batch join per micro-batch. Spark's built-in stream-stream
join pins a key to one task for the lifetime of its state, so it cannot split a key that becomes hot.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType

from tallyweir.functions.arithmetic import wrapping_add
from tallyweir.functions.clock import millis
from tallyweir.functions.wire import LONG, Codec
from tallyweir.operators import changelog
from tallyweir.operators.changelog import JOIN_ORDER, UPDATE_COLUMNS, Joiner
from tallyweir.operators.interval_join import (
    GRACE_PERIOD,
    WINDOW,
    plan_salt_grids,
    hyphenate,
    prefilter_by_buckets,
    interval_join,
)
from tallyweir.operators.records import (
    LEFT,
    RIGHT,
    union_sides,
    decode,
    deduplicate_by_position,
    encode,
    union_state_and_batch,
    filter_side,
    position_columns,
    swap,
)
from tallyweir.session import freeze
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.schemas import RAW_RECORD_SCHEMA, build_schema
from tallyweir.sources.tables import BatchLog, MergedTable
from tallyweir.sources.topics import Topic
from tallyweir.streaming.job import (
    StreamJob,
    fan_out,
    immutable_field,
    make_topic_writer,
    sink_field,
    source_field,
)

# A joined pair with lineage: the partition and offset of both source records.
TRACED_PAIR_SCHEMA = build_schema(
    *RAW_RECORD_SCHEMA,
    left_partition_no=IntegerType(),
    left_log_offset=LongType(),
    right_partition_no=IntegerType(),
    right_log_offset=LongType(),
)

JOIN_INPUT_SCHEMA = build_schema(*RAW_RECORD_SCHEMA, side=StringType())


@dataclass(frozen=True, kw_only=True)
class WindowJoin(StreamJob):
    """Joins two topics within ``window`` and appends the pairs with key and value swapped.

    ``joiner`` combines a pair's two values into the output text. Each batch is joined with itself
    and with the buffered records in its time range. Buckets that are skewed in that batch are salted.

    The watermark trails the maximum event time across both sides by ``grace``, as of the previous
    batch. Records in the first batch, or sent during an outage, are therefore never late. Records
    older than the watermark are written to ``late`` instead of being joined. State retains only
    records that can still match an on-time record, even with a large backlog or an idle side.
    """

    # A batch size limit would advance the watermark past on-time records that are not yet fetched.
    takes_whole_backlog = True
    once: ClassVar[bool] = False

    left: Topic = source_field()
    right: Topic = source_field()
    pairs: Topic = sink_field()
    late: ClusterPath = sink_field()
    window: timedelta = immutable_field(default=WINDOW)
    grace: timedelta = immutable_field(default=GRACE_PERIOD)
    joiner: Joiner = immutable_field(default=hyphenate)

    def writer(self) -> DataStreamWriter:
        stream_df = union_sides(self.read(self.left), self.read(self.right))
        eviction_cutoff_ms: int | None = None

        def evict_expired(df: DataFrame) -> DataFrame:
            # Sort by event time so later batches can skip files and pages outside their time range.
            return df.filter(
                _sent_at_or_after(eviction_cutoff_ms)
            ).sortWithinPartitions("sent_at")

        state_table = MergedTable(
            self.home / "waiting", JOIN_INPUT_SCHEMA, evict_expired
        )

        def join_batch(batch_df: DataFrame, batch_no: int) -> DataFrame:
            nonlocal eviction_cutoff_ms
            previous_metrics, window_ms = self.figures(batch_no - 1), millis(
                self.window
            )
            watermark_ms = previous_metrics.get("watermark_ms")
            batch_df, is_on_time = self._take_in(
                batch_df, watermark_ms
            ), _sent_at_or_after(watermark_ms)
            event_ms = when(is_on_time, unix_millis("sent_at"))
            min_ms, max_ms, late_count = batch_df.agg(
                F.min(event_ms), F.max(event_ms), count_if(~is_on_time)
            ).first()
            if late_count:
                BatchLog(self.late, JOIN_INPUT_SCHEMA).append(
                    batch_df.filter(~is_on_time), batch_no
                )

            new_df = batch_df.filter(is_on_time)
            if max_ms is not None:
                is_in_range = _sent_at_or_after(
                    min_ms - window_ms
                ) & ~_sent_at_or_after(max_ms + window_ms + 1)
                buffered_df = (
                    None
                    if watermark_ms is None
                    else state_table.changes().filter(is_in_range)
                )
                new_df = self._unseen(new_df, buffered_df)
                self._publish(self._new_pairs(new_df, buffered_df), batch_no)
                if watermark_ms is None or max_ms - millis(self.grace) > watermark_ms:
                    watermark_ms = max_ms - millis(self.grace)

            eviction_cutoff_ms = (
                None if watermark_ms is None else watermark_ms - window_ms
            )
            state_df = union_state_and_batch(state_table.changes(), new_df).filter(
                _sent_at_or_after(eviction_cutoff_ms)
            )
            state_count, carried_over_count = state_df.agg(
                count("*"), count_if("is_old")
            ).first()
            self.note(
                batch_no,
                watermark_ms=watermark_ms,
                late_rows=late_count,
                state_rows=state_count,
                released_rows=previous_metrics.get("state_rows", 0)
                - carried_over_count,
            )
            return new_df

        return self.with_table(stream_df, state_table, join_batch, preload=False)

    def result(self) -> DataFrame:
        """Return the published pairs, decoded."""
        return decode(self.pairs.read())

    def refused(self) -> DataFrame:
        """Return the raw records that arrived too late to be joined, each with its ``side``."""
        return BatchLog(self.late, JOIN_INPUT_SCHEMA).read()

    def _take_in(self, batch_df: DataFrame, watermark_ms: int | None) -> DataFrame:
        """Drop records with a null key or value, persisting the data so topics are read only once.

        Late records are stored with their duplicates. Nothing is late before the first watermark,
        so with ``once`` the backlog is deduplicated on read and the raw batch needs no cache.
        """
        required_columns = ["record_key", "record_value"]
        if self.once and watermark_ms is None:
            return freeze(
                deduplicate_by_position(batch_df.dropna(subset=required_columns))
            )
        return batch_df.persist().dropna(subset=required_columns)

    def _unseen(self, new_df: DataFrame, buffered_df: DataFrame | None) -> DataFrame:
        """If ``once`` is set, drop the redelivered records that ``_take_in`` did not remove.

        The original of any on-time duplicate is still buffered in state.
        """
        if not self.once or buffered_df is None:
            return new_df
        dedup_keys = position_columns(new_df)
        return freeze(
            deduplicate_by_position(new_df).join(
                buffered_df.select(dedup_keys), dedup_keys, "left_anti"
            )
        )

    def _new_pairs(self, new_df: DataFrame, buffered_df: DataFrame | None) -> DataFrame:
        """Return the pairs with at least one new record. Two buffered records are never rejoined."""
        left_df = decode(filter_side(new_df, LEFT))
        right_df = decode(filter_side(new_df, RIGHT))
        if buffered_df is None:
            salt_grids_df = freeze(plan_salt_grids(decode(new_df), window=self.window))
            return interval_join(
                left_df, right_df, self.window, self.joiner, grids=salt_grids_df
            )
        buffered_left_df = prefilter_by_buckets(
            decode(filter_side(buffered_df, LEFT)), right_df, self.window
        )
        buffered_right_df = prefilter_by_buckets(
            decode(filter_side(buffered_df, RIGHT)), left_df, self.window
        )
        pairs_df = interval_join(
            left_df, right_df.unionByName(buffered_right_df), self.window, self.joiner
        )
        return pairs_df.unionByName(
            interval_join(buffered_left_df, right_df, self.window, self.joiner)
        )

    def _publish(self, pairs_df: DataFrame, batch_no: int) -> None:
        pairs_df = pairs_df.select("key", col("value").cast("string"), "sent_at")
        self.store_and_show(make_topic_writer(self.pairs, lambda df: encode(swap(df))))(
            pairs_df, batch_no
        )


@dataclass(frozen=True, kw_only=True)
class TracedWindowJoin(WindowJoin):
    """A window join that deduplicates redelivered records and adds lineage to each pair.

    ``pairs`` uses ``TRACED_PAIR_SCHEMA``, and key and value are not swapped.
    """

    once = True

    def _publish(self, pairs_df: DataFrame, batch_no: int) -> None:
        pairs_df = pairs_df.withColumn("value", col("value").cast("string"))
        self.store_and_show(make_topic_writer(self.pairs, encode))(pairs_df, batch_no)


def _sent_at_or_after(cutoff_ms: int | None) -> Column:
    return (
        lit(True)
        if cutoff_ms is None
        else col("sent_at") >= timestamp_millis(lit(cutoff_ms))
    )


@dataclass(frozen=True, kw_only=True)
class CountTablesJoin(StreamJob):
    """Joins two count changelogs and publishes a word's joined value whenever it changes.

    ``joiner`` combines the two counts and ``codec`` serializes the result. A null value (tombstone)
    deletes a previously published word. State holds the latest record per side and key, including
    tombstones, so a stale out-of-order record neither changes the state nor produces output.
    """

    left: Topic = source_field()
    right: Topic = source_field()
    changelog: Topic = sink_field()
    joiner: Joiner = immutable_field(default=wrapping_add)
    codec: Codec = immutable_field(default=LONG)

    def writer(self) -> DataStreamWriter:
        raw_df = union_sides(self.read(self.left), self.read(self.right))
        updates_df = changelog.read_updates(raw_df).select("side", *UPDATE_COLUMNS)

        def get_latest_per_side(df: DataFrame) -> DataFrame:
            return changelog.newest(df, "side", "key", order=JOIN_ORDER)

        state_table = MergedTable(
            self.home / "sides",
            updates_df.schema,
            get_latest_per_side,
            precombined=True,
        )
        write_changelog = make_topic_writer(
            self.changelog, lambda df: changelog.count_changelog(df, codec=self.codec)
        )

        def publish_changes(batch_df: DataFrame, batch_no: int) -> DataFrame:
            # Neither the output nor the state needs updates that are superseded within the batch.
            latest_df = freeze(get_latest_per_side(batch_df))
            changes_df = changelog.join_changes(
                state_table.near(latest_df, ["key"]), latest_df, self.joiner
            )
            fan_out(write_changelog, self.show)(
                changelog.as_counts(changes_df), batch_no
            )
            return latest_df

        return self.with_table(updates_df, state_table, publish_changes, preload=False)

    def result(self) -> DataFrame:
        """Return the published changelog's latest snapshot: ``word`` and the joined value ``n``."""
        snapshot_df = changelog.latest_snapshot(
            changelog.read_updates(self.changelog.read(), self.codec)
        )
        return changelog.as_counts(snapshot_df).select("word", "n")
