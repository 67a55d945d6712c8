"""Streaming jobs that consume, mirror, normalize or archive topics, or measure their throughput."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from tallyweir.functions.clock import HOUR, interval_start, utc_day
from tallyweir.functions.json_objects import OBJECT, payload_outcome
from tallyweir.operators.commits import (
    offsets_to_commits,
    filter_from_offsets,
    end_offsets,
    furthest,
)
from tallyweir.operators.messages import split_messages
from tallyweir.operators.records import decode, drop_null_key_or_value
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.schemas import (
    GROUP_COMMIT_SCHEMA,
    RAW_RECORD_SCHEMA,
    build_schema,
)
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
from tallyweir.streaming.redelivery import write_deduplicated_stream

# Larger than any consumer's partition count, so commit numbers never collide across batches.
COMMITS_PER_STEP = 2**32

NEXT_OFFSET_SCHEMA = build_schema(
    topic=StringType(), partition_no=IntegerType(), next_offset=LongType()
)
POSITION_SCHEMA = build_schema(partition_no=IntegerType(), log_offset=LongType())
TEXT_RECORD_SCHEMA = build_schema(
    *POSITION_SCHEMA, sent_at=TimestampType(), key=StringType(), value=StringType()
)
MESSAGE_SCHEMA = build_schema(
    *POSITION_SCHEMA, topic=StringType(), long_key=LongType(), body=StringType()
)
ARCHIVED_RECORD_SCHEMA = build_schema(
    *RAW_RECORD_SCHEMA, topic=StringType(), sent_day=DateType()
)
HOURLY_TOTALS_SCHEMA = build_schema(
    topic=StringType(),
    hour_start=TimestampType(),
    n_rows=LongType(),
    key_bytes=LongType(),
    value_bytes=LongType(),
)


@dataclass(frozen=True, kw_only=True)
class ConsumeMessages(StreamJob):
    """Consumes ``messages`` as consumer group ``name``, decoding, storing and printing each one.

    Progress is saved only after a micro-batch is written, so a restart resumes without gaps or
    duplicates. The offsets each batch advances are appended to ``commits`` for lag reporting. If
    ``start_after`` is set, the group starts from that topic's end offsets as of the first run.
    """

    messages: Topic = source_field()
    start_after: Topic | None = immutable_field(default=None)
    delivered: ClusterPath = sink_field()
    quarantine: Topic = sink_field()
    commits: ClusterPath = sink_field()

    def writer(self) -> DataStreamWriter:
        start_offsets_df = self._start_positions()
        offset_table = MergedTable(
            self.home / "positions", NEXT_OFFSET_SCHEMA, furthest
        )

        def process_batch(df: DataFrame, batch_no: int) -> DataFrame:
            df = (
                df
                if start_offsets_df is None
                else filter_from_offsets(df, start_offsets_df)
            )
            valid_df, rejected_df = split_messages(df)
            self.quarantine.append(rejected_df, batch_no)
            BatchLog(self.delivered, MESSAGE_SCHEMA).append(valid_df, batch_no)
            self.show(valid_df, batch_no)
            new_offsets_df = end_offsets(
                df
                if offset_table.is_new()
                else filter_from_offsets(df, offset_table.read())
            )
            self._commit(new_offsets_df, batch_no + 1)
            return new_offsets_df

        return self.with_table(self.read(self.messages), offset_table, process_batch)

    def committed(self) -> DataFrame:
        """Return the consumer group's offset commit history."""
        return BatchLog(self.commits, GROUP_COMMIT_SCHEMA).read().drop("batch_no")

    def _start_positions(self) -> DataFrame | None:
        if self.start_after is None:
            return None
        offsets_path = self.home / "start_positions"
        if not offsets_path.exists():
            offsets_path.publish_rows(end_offsets(self.start_after.read()))
        start_offsets_df = self.spark.read.schema(NEXT_OFFSET_SCHEMA).parquet(
            offsets_path.path
        )
        self._commit(start_offsets_df, 0)
        return start_offsets_df

    def _commit(self, offsets_df: DataFrame, step: int) -> None:
        commits_df = offsets_to_commits(offsets_df, self.name, step * COMMITS_PER_STEP)
        BatchLog(self.commits, GROUP_COMMIT_SCHEMA).append(commits_df, step)

    def result(self) -> DataFrame:
        """Return all messages delivered so far."""
        return BatchLog(self.delivered, MESSAGE_SCHEMA).read()


@dataclass(frozen=True, kw_only=True)
class Mirror(StreamJob):
    """Decodes ``records``, writes the same rows to two directories and prints them."""

    records: Topic = source_field()
    primary: ClusterPath = sink_field()
    mirror: ClusterPath = sink_field()

    def writer(self) -> DataStreamWriter:
        writers = [
            BatchLog(path, TEXT_RECORD_SCHEMA).append
            for path in (self.primary, self.mirror)
        ]
        decoded_df = drop_null_key_or_value(decode(self.read(self.records)))
        return decoded_df.writeStream.foreachBatch(fan_out(*writers, self.show))

    def result(self) -> DataFrame:
        """Return the union of both sinks, with each row labeled by ``sink_name``."""
        primary_df, mirror_df = (
            BatchLog(path, TEXT_RECORD_SCHEMA).read().withColumn("sink_name", lit(name))
            for name, path in (("primary", self.primary), ("mirror", self.mirror))
        )
        return primary_df.unionByName(mirror_df)


@dataclass(frozen=True, kw_only=True)
class NormalizeJson(StreamJob):
    """Canonicalizes valid JSON ``records`` and sends invalid ones, raw, to a dead-letter topic."""

    records: Topic = source_field()
    clean: Topic = sink_field()
    dead_letters: Topic = sink_field()

    def writer(self) -> DataStreamWriter:
        is_valid = col("object").isNotNull()

        def normalize(parsed_df: DataFrame) -> DataFrame:
            valid_df = parsed_df.filter(is_valid)
            return valid_df.withColumn("record_value", OBJECT.encode("object")).drop(
                "object"
            )

        def get_dead_letters(parsed_df: DataFrame) -> DataFrame:
            invalid_df = parsed_df.filter(~is_valid)
            return invalid_df.withColumn(
                "reason", payload_outcome("record_value")
            ).drop("object")

        parsed_df = self.read(self.records).withColumn(
            "object", OBJECT.decode("record_value")
        )
        write_batch = fan_out(
            make_topic_writer(self.clean, normalize),
            make_topic_writer(self.dead_letters, get_dead_letters),
        )
        return parsed_df.writeStream.foreachBatch(write_batch)

    def result(self) -> DataFrame:
        """Return the normalized records, with the JSON string in the ``value`` column."""
        return decode(self.clean.read())


@dataclass(frozen=True, kw_only=True)
class Archive(StreamJob):
    """Deduplicates ``topics`` and archives the raw records, partitioned by topic and day sent."""

    topics: Topic = source_field()
    archive: ClusterPath = sink_field()

    def writer(self) -> DataStreamWriter:
        # URL encoding makes topic names safe as directory names and leaves ordinary ones unchanged.
        partition_cols = {"topic": url_encode("topic"), "sent_day": utc_day("sent_at")}

        def write_batch(df: DataFrame, batch_no: int) -> None:
            # On replay the batch is already staged, so only its remaining partitions are moved.
            staging_path = self.archive / "_staged" / str(batch_no)
            rebalanced_df = df.withColumns(partition_cols).hint(
                "rebalance", *partition_cols
            )
            staging_path.publish_rows(rebalanced_df, list(partition_cols))
            for topic_dir in staging_path.visible_names():
                for day_dir in (staging_path / topic_dir).visible_names():
                    target_path = (
                        self.archive / topic_dir / day_dir / f"batch_no={batch_no}"
                    )
                    (staging_path / topic_dir / day_dir).move_to(target_path)

        return write_deduplicated_stream(self, self.read(self.topics), write_batch)

    def result(self) -> DataFrame:
        """Return the archived records, including the ``sent_day`` partition column."""
        archived_df = (
            BatchLog(self.archive, ARCHIVED_RECORD_SCHEMA).read().drop("batch_no")
        )
        # Spark reads an empty-string partition value back as null.
        return archived_df.withColumn("topic", coalesce(url_decode("topic"), lit("")))


@dataclass(frozen=True, kw_only=True)
class Throughput(StreamJob):
    """Aggregates record and byte counts by topic and event-time hour, emitting updated totals.

    State is only one row per topic and hour, so no watermark is needed and late records are always
    counted.
    """

    topics: Topic = source_field()
    updates: ClusterPath = sink_field()

    def writer(self) -> DataStreamWriter:
        byte_totals = [
            coalesce(F.sum(octet_length(f"record_{field}")), lit(0)).alias(
                f"{field}_bytes"
            )
            for field in ("key", "value")
        ]
        totals_df = (
            self.read(self.topics)
            .groupBy("topic", interval_start("sent_at", HOUR).alias("hour_start"))
            .agg(count("*").alias("n_rows"), *byte_totals)
        )
        write_batch = fan_out(BatchLog(self.updates, HOURLY_TOTALS_SCHEMA).append)
        return totals_df.writeStream.outputMode("update").foreachBatch(write_batch)

    def result(self) -> DataFrame:
        """Return the latest totals for each topic and hour."""
        metric_cols = ("n_rows", "key_bytes", "value_bytes")
        updates_df = BatchLog(self.updates, HOURLY_TOTALS_SCHEMA).read()
        return updates_df.groupBy("topic", "hour_start").agg(
            *(max_by(name, "batch_no").alias(name) for name in metric_cols)
        )
