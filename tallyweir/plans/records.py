"""Jobs that publish, consume, copy, re-key, generate and validate key-value records.

A message is a record with an 8-byte integer key and a UTF-8 value. Decoding always preserves nulls
and replaces malformed UTF-8 with U+FFFD.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyweir.functions.wire import LONG
from tallyweir.operators import counts, messages
from tallyweir.operators.quality import field_quality
from tallyweir.operators.records import (
    as_hex,
    decode,
    deduplicate_by_position,
    encode,
    swap,
)
from tallyweir.operators.routing import assign_positions
from tallyweir.plans.places import Inputs, Outputs, LocationLike
from tallyweir.sources import synthetic
from tallyweir.sources.schemas import (
    MESSAGE_RECORD_SCHEMA,
    MULTI_TOPIC_RECORD_SCHEMA,
    with_reason_field,
)
from tallyweir.sources.topics import BrokerTopic, Topic
from tallyweir.streaming.consumers import Archive, ConsumeMessages, Mirror, Throughput
from tallyweir.streaming.counts import KeyCount
from tallyweir.streaming.runner import catch_up

PUBLISHED_PARTITIONS = 4
CHECKED_TOPICS = ("text_lines", "reply_lines", "left_records", "right_records")


def consume_messages_job(inputs: Inputs, outputs: Outputs) -> ConsumeMessages:
    """Build the job for :func:`consume_messages_stream`."""
    return ConsumeMessages(
        **outputs.identity,
        messages=inputs.topic("message_log"),
        delivered=outputs.folder("delivered"),
        quarantine=outputs.topic(
            "quarantine", with_reason_field(MULTI_TOPIC_RECORD_SCHEMA)
        ),
        commits=outputs.folder("commits"),
    )


def consume_messages_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Consume and decode the message log as a consumer group that resumes where it stopped.

    Reads ``message_log`` from the earliest offset in bounded batches. Messages are written to
    ``delivered`` and the console, and those with an invalid key length go to ``quarantine``.
    Offsets are written to ``commits``, which ``consumer_lag`` can read as ``group_commits``.
    Returns all messages delivered so far: the position, ``long_key`` and ``body``.
    """
    outputs = Outputs(spark, out_dir, "consume_messages_stream")
    delivered_df = catch_up(consume_messages_job(Inputs(spark, data_dir), outputs))
    return delivered_df.select(
        "topic", "partition_no", "log_offset", "long_key", "body"
    )


def consume_from_latest_job(inputs: Inputs, outputs: Outputs) -> ConsumeMessages:
    """Build the job for :func:`consume_from_latest`."""
    job = consume_messages_job(inputs, outputs)
    return replace(
        job, start_after=job.messages, messages=inputs.topic("later_messages")
    )


def consume_from_latest(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    group: str = "consume_from_latest",
) -> DataFrame:
    """Start a consumer group at each partition's end offset, and deliver only later records.

    The first run saves the end offsets of ``message_log``, and restarts reuse them. Records in
    ``later_messages`` from those offsets on, or in new partitions, are processed as in
    :func:`consume_messages_stream`. Both inputs may be the same topic. Returns all delivered
    messages.
    """
    job = consume_from_latest_job(
        Inputs(spark, data_dir), Outputs(spark, out_dir, group)
    )
    return catch_up(job).select(
        "topic", "partition_no", "log_offset", "long_key", "body"
    )


def count_by_key_job(inputs: Inputs, outputs: Outputs) -> KeyCount:
    """Build the job for :func:`count_by_key_stream`."""
    records = inputs.topic("left_records")
    changelog = outputs.topic("changelog")
    return KeyCount(**outputs.identity, records=records, changelog=changelog)


def count_by_key_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain a running record count per key, published as a changelog.

    Rows of ``left_records`` with a null key or value are skipped. Updated counts go to the topic
    ``changelog`` and the console. Returns that changelog's ``key_text`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "count_by_key_stream")
    return catch_up(count_by_key_job(Inputs(spark, data_dir), outputs)).toDF(
        "key_text", "n"
    )


def fan_out_job(inputs: Inputs, outputs: Outputs) -> Mirror:
    """Build the job for :func:`fan_out_stream`."""
    return Mirror(
        **outputs.identity,
        records=inputs.topic("right_records"),
        primary=outputs.folder("primary"),
        mirror=outputs.folder("mirror"),
    )


def fan_out_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Write a decoded topic to two file sinks, keeping them in sync across failures.

    Rows of ``right_records`` with a non-null key and value go to ``primary``, ``mirror`` and the
    console. A restart completes a batch that reached only one sink. Returns the rows of both sinks:
    ``sink_name``, the position, ``key_text`` and ``value_text``.
    """
    outputs = Outputs(spark, out_dir, "fan_out_stream")
    combined_df = catch_up(fan_out_job(Inputs(spark, data_dir), outputs))
    text_columns = [col("key").alias("key_text"), col("value").alias("value_text")]
    return combined_df.select("sink_name", "partition_no", "log_offset", *text_columns)


def archive_topics_job(inputs: Inputs, outputs: Outputs) -> Archive:
    """Build the job for :func:`archive_topics_stream`."""
    topics = inputs.topic("message_log")
    archive = outputs.folder("archive")
    return Archive(**outputs.identity, topics=topics, archive=archive)


def archive_topics_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Archive every record of the message log exactly once, partitioned by topic and day.

    ``archive`` keeps raw ``message_log`` records beyond the log's retention period. Each is stored
    under its UTC send date, even if it arrives late. Returns the archive with hex-encoded bytes.
    """
    outputs = Outputs(spark, out_dir, "archive_topics_stream")
    return as_hex(
        catch_up(archive_topics_job(Inputs(spark, data_dir), outputs))
    ).select(
        "topic",
        "partition_no",
        "log_offset",
        "sent_at",
        "sent_day",
        "key_hex",
        "value_hex",
    )


def topic_throughput_job(inputs: Inputs, outputs: Outputs) -> Throughput:
    """Build the job for :func:`topic_throughput_stream`."""
    topics = inputs.topic("message_log")
    updates = outputs.folder("updates")
    return Throughput(**outputs.identity, topics=topics, updates=updates)


def topic_throughput_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain hourly record and byte counts for each topic in ``message_log``.

    An hour's totals are appended to ``updates`` whenever they change, so late rows are still
    counted. Returns ``topic``, ``hour_start``, ``n_rows``, ``key_bytes`` and ``value_bytes``.
    """
    outputs = Outputs(spark, out_dir, "topic_throughput_stream")
    return catch_up(topic_throughput_job(Inputs(spark, data_dir), outputs))


def publish_outbox(
    outbox_df: DataFrame, topic: Topic, partitions: int = PUBLISHED_PARTITIONS
) -> None:
    """Overwrite ``topic`` with the outbox, partitioned by key and ordered by ``message_id``."""
    topic.replace(
        assign_positions(
            messages.encode_messages(outbox_df), ["message_id"], partitions
        )
    )


def read_published_messages(topic: Topic) -> DataFrame:
    """Read and decode all messages currently in a topic, with their partitions and offsets."""
    decoded_df = messages.decode_messages(topic.read())
    return decoded_df.select(
        "message_id", "partition_no", "log_offset", "long_key", "body"
    )


def publish_and_read_back(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    partitions: int = PUBLISHED_PARTITIONS,
) -> DataFrame:
    """Publish the outbox as a partitioned topic, and read back each row's partition and offset.

    Atomically overwrites the topic ``messages`` with ``outbox``; a failure leaves it unchanged.
    Returns one row per ``message_id``: the position, and the decoded ``long_key`` and ``body``.
    """
    topic = Outputs(spark, out_dir, "publish_and_read_back").topic(
        "messages", MESSAGE_RECORD_SCHEMA
    )
    publish_outbox(Inputs(spark, data_dir).read("outbox"), topic, partitions)
    return read_published_messages(topic)


def broker_round_trip(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Publish the outbox to a topic, read it back, and reconcile sent and received messages.

    Point the output ``probe`` at an empty broker topic to test the connection before migrating jobs
    to the broker. Otherwise the probe uses a folder, as reported in ``transport``. Returns
    ``message_id``, ``n_received``, and an ``outcome`` of ``delivered``, ``duplicated``,
    ``altered``, ``lost`` or ``unexpected``.
    """
    probe_topic = Outputs(spark, out_dir, "broker_round_trip").topic(
        "probe", MESSAGE_RECORD_SCHEMA
    )
    sent_df = messages.encode_messages(Inputs(spark, data_dir).read("outbox"))
    probe_topic.replace(sent_df)
    transport = "broker" if isinstance(probe_topic, BrokerTopic) else "folder"
    return messages.reconcile(sent_df, probe_topic.read()).withColumn(
        "transport", lit(transport)
    )


def export_records(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Write the outbox as raw records with an 8-byte key and a UTF-8 value.

    Order is not preserved, which avoids a shuffle. Overwrites the topic ``records``, and returns
    each record's ``message_id``, ``key_hex``, ``value_hex`` and ``sent_at``.
    """
    encoded_df = messages.encode_messages(Inputs(spark, data_dir).read("outbox"))
    published_df = Outputs(spark, out_dir, "export_records").publish(
        "records", encoded_df, MESSAGE_RECORD_SCHEMA
    )
    return as_hex(published_df).select("message_id", "key_hex", "value_hex", "sent_at")


def ingest_records(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Deduplicate the message log and load it into a typed table, quarantining invalid records.

    Fails fast if ``message_log`` is missing a raw column. Overwrites ``quarantine`` and
    ``messages``, and returns the latter: the position, ``sent_at``, ``long_key``, ``body``, and a
    ``repaired`` flag for bodies that contained malformed UTF-8.
    """
    outputs = Outputs(spark, out_dir, "ingest_records")
    log_df = Inputs(spark, data_dir).read("message_log")
    valid_df, rejected_df = messages.split_messages(deduplicate_by_position(log_df))
    outputs.store("quarantine", rejected_df)
    columns = [
        "topic",
        "partition_no",
        "log_offset",
        "sent_at",
        "long_key",
        "body",
        "repaired",
    ]
    return outputs.store("messages", valid_df.select(columns))


def swap_key_value(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Publish a copy of a topic with each record's key and value swapped.

    All rows of ``left_records`` are kept and assigned new positions. Overwrites the topic
    ``swapped``, and returns its ``out_key``, ``out_value`` and ``sent_at``.
    """
    swapped_df = encode(swap(Inputs(spark, data_dir).text("left_records")))
    published_df = decode(
        Outputs(spark, out_dir, "swap_key_value").publish("swapped", swapped_df)
    )
    return published_df.select("key", "value", "sent_at").toDF(
        "out_key", "out_value", "sent_at"
    )


def count_by_key(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Count all records per key, excluding those with a null key or value.

    Returns ``key_text`` and ``n`` for ``left_records``, including redelivered rows.
    """
    return counts.count_by_key(Inputs(spark, data_dir).text("left_records")).toDF(
        "key_text", "n"
    )


def raw_record_quality(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Count null, empty and malformed keys and values in the inputs to the count and join jobs.

    Those jobs silently skip or repair such records, so run this check first. Returns, per
    ``source_table`` and ``field_name``, ``n_rows``, ``n_null``, ``n_empty``, ``n_ill_formed`` and
    ``max_bytes``.
    """
    inputs = Inputs(spark, data_dir)
    reports = (
        field_quality(inputs.read(name)).select(lit(name).alias("source_table"), "*")
        for name in CHECKED_TOPICS
    )
    return reduce(DataFrame.unionByName, reports)


def numbered_records(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Publish one numbered record with a null key per ``message_log`` row, to test delivery.

    Consumers can use the sequence numbers to detect missing records. Overwrites the topic
    ``records``, and returns its zero-based ``record_no``, ``long_key`` and ``body``.
    """
    base_df = synthetic.generate_base_records(
        spark, Inputs(spark, data_dir).read("message_log").count()
    )
    encoded_df = encode(synthetic.numbered(base_df), key=LONG)
    outputs = Outputs(spark, out_dir, "numbered_records")
    published_df = decode(
        outputs.publish("records", encoded_df, synthetic.GENERATED_RECORD_SCHEMA),
        key=LONG,
    )
    return published_df.select("record_no", "key", "value").toDF(
        "record_no", "long_key", "body"
    )


def random_word_records(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Publish one reproducible random word per ``left_records`` row, for load testing.

    The low key cardinality (26 keys) makes this a stress test for joins. Overwrites the topic
    ``records``, and returns its ``record_no``, one-letter ``key_text`` and five-letter
    ``value_text``.
    """
    base_df = synthetic.generate_base_records(
        spark, Inputs(spark, data_dir).read("left_records").count()
    )
    encoded_df = encode(synthetic.with_random_words(base_df))
    outputs = Outputs(spark, out_dir, "random_word_records")
    published_df = decode(
        outputs.publish("records", encoded_df, synthetic.GENERATED_RECORD_SCHEMA)
    )
    return published_df.select("record_no", "key", "value").toDF(
        "record_no", "key_text", "value_text"
    )
