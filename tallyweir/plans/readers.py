"""Jobs for inspecting ``message_log`` and tracking consumer group offsets in ``group_commits``.

A group resumes from its latest committed offset. If that offset is missing or out of range,
``reset`` selects the start of the log (``earliest``) or its end (``latest``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from tallyweir.operators import commits, offsets
from tallyweir.operators.commits import OffsetReset
from tallyweir.operators.quality import find_resent_records
from tallyweir.operators.records import as_hex
from tallyweir.plans.places import Inputs, Outputs, LocationLike
from tallyweir.plans.records import consume_messages_job
from tallyweir.session import freeze
from tallyweir.sources.schemas import (
    GROUP_COMMIT_SCHEMA,
    MULTI_TOPIC_RECORD_SCHEMA,
    build_schema,
)
from tallyweir.sources.tables import BatchLog, VersionedTable
from tallyweir.streaming.consumers import NEXT_OFFSET_SCHEMA
from tallyweir.streaming.runner import run_jobs

MAIN_GROUP = "main_reader"
STAGE_REPORT_SCHEMA = build_schema(
    *NEXT_OFFSET_SCHEMA, end_offset=LongType(), pending=LongType()
)


def delivery_report(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Summarise the record counts, offset range and timestamp range of each partition.

    Returns, per ``topic`` and ``partition_no``: ``n_rows`` (including redeliveries), ``n_records``
    (deduplicated), ``first_offset``, ``last_offset``, ``earliest_at`` and ``latest_at``.
    """
    return offsets.partition_summary(Inputs(spark, data_dir).read("message_log"))


def offset_gaps(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Find offset gaps in each partition, to check a replicated topic for data loss.

    Returns one row per gap between two records: the partition, the first and last missing offsets
    as ``gap_start`` and ``gap_end``, and ``n_missing``.
    """
    return offsets.find_offset_gaps(Inputs(spark, data_dir).read("message_log"))


def resent_records(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Find duplicate records written at a later offset by producer retries.

    Unlike a redelivery, such a duplicate has its own offset, so every job treats it as a new
    record. Returns the position of each duplicate and the ``first_offset`` of the original.
    """
    return find_resent_records(Inputs(spark, data_dir).read("message_log"))


def replay_offsets_by_day(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Find each partition's starting offset for replaying all records sent since a given day.

    Returns, per partition and ``replay_day``, the ``start_offset`` to rewind a group to and the
    ``n_records`` that it would then read.
    """
    return offsets.find_replay_offsets(Inputs(spark, data_dir).read("message_log"))


def consumer_lag(
    spark: SparkSession, data_dir: LocationLike, *, reset: OffsetReset = "earliest"
) -> DataFrame:
    """Count unread records per consumer group and partition.

    Returns, per ``group_name`` and partition, ``start_offset``, ``was_reset``, ``end_offset`` and
    ``pending``. Unlike an offset difference, the ``pending`` count excludes gaps.
    """
    return commits.lag(*_read_log_and_commits(spark, data_dir), reset)


def commit_rewinds(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Find commits that rewound a group's offset, and count the records each one replays.

    Returns ``commit_no``, ``group_name``, the partition, ``previous_offset``, ``next_offset``, and
    the ``n_replayed`` records between them.
    """
    return commits.find_offset_rewinds(*_read_log_and_commits(spark, data_dir))


def commit_delay(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Compute daily commit latency for each consumer group.

    Latency runs from a record's send time to the group's first commit past its offset. Returns, per
    ``group_name``, ``topic`` and ``sent_day``, the committed ``n_records``, ``mean_delay_ms`` and
    ``max_delay_ms``.
    """
    return commits.daily_commit_latency(*_read_log_and_commits(spark, data_dir))


def resume_from_commits(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    group: str = MAIN_GROUP,
    reset: OffsetReset = "earliest",
) -> DataFrame:
    """Resume a consumer group: store its unread records, then commit the new offsets.

    The first run starts from the group's commits, and later runs from ``positions/GROUP``, which
    has the same schema. Offsets are derived from ``delivered/GROUP``, so a failure between the two
    writes loses no data. Returns this run's deduplicated records with hex-encoded keys and values.
    """
    outputs = Outputs(spark, out_dir, "resume_from_commits")
    log_df, initial_commits_df = _read_log_and_commits(spark, data_dir)
    offset_table = VersionedTable(
        outputs.folder("positions") / group, GROUP_COMMIT_SCHEMA
    )
    delivery_log = BatchLog(outputs.folder("delivered") / group, log_df.schema)

    batch_no = offset_table.next_batch_no()
    start_offsets_df = freeze(
        commits.start_offsets(
            log_df,
            offset_table.read() if batch_no else initial_commits_df,
            group,
            reset,
        )
    )
    delivery_log.append(commits.get_unread_records(log_df, start_offsets_df), batch_no)
    delivered_df = delivery_log.read().filter(col("batch_no") == batch_no)
    previous_commits_df = initial_commits_df.unionByName(offset_table.read())
    offset_table.replace(
        commits.build_delivery_commits(
            start_offsets_df, delivered_df, group, previous_commits_df
        ),
        batch_no,
    )
    return as_hex(delivered_df).select(
        "topic", "partition_no", "log_offset", "key_hex", "value_hex"
    )


def reader_positions_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Report a consumer group's lag across a stop and restart, to exercise lag monitoring.

    Stage 1 publishes ``message_log`` to the topic ``log`` and consumes it with a new group. Stage 2
    appends ``later_messages`` while the group is stopped, and stage 3 restarts the group. Lag is
    measured externally, using only the log and the published ``commits``.
    Returns, per ``stage_no`` and partition, ``next_offset``, ``end_offset`` and ``pending``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "reader_positions_stream")
    log_topic = outputs.topic("log", MULTI_TOPIC_RECORD_SCHEMA)
    consumer = replace(
        consume_messages_job(inputs, outputs), messages=log_topic, console_rows=0
    )
    reports = BatchLog(outputs.folder("stages"), STAGE_REPORT_SCHEMA)

    def report_lag(stage_no: int) -> None:
        reports.append(
            commits.consumer_backlog(
                log_topic.read(), consumer.committed(), consumer.name
            ),
            stage_no,
        )

    log_topic.append(inputs.read("message_log"), 0)
    run_jobs([consumer])
    report_lag(1)
    log_topic.append(inputs.read("later_messages"), 1)
    report_lag(2)
    run_jobs([consumer])
    report_lag(3)
    stage_no = col("batch_no").cast("int").alias("stage_no")
    return reports.read().select(stage_no, *STAGE_REPORT_SCHEMA.names)


def _read_log_and_commits(
    spark: SparkSession, data_dir: LocationLike
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("message_log"), inputs.read("group_commits")
