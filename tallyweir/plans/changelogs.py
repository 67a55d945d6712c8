"""Jobs on the count changelogs ``left_counts`` and ``right_counts``, and on ``object_records``.

A key's latest record is the one with the highest offset, with ties broken by partition. A null
value is a tombstone. In a count changelog the key is a word and the value an 8-byte integer.
Records with a null key or an invalid value length are not applied. Sums wrap at 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType

from tallyweir.functions.wire import LONG
from tallyweir.operators import changelog
from tallyweir.operators.changelog import as_counts
from tallyweir.operators.counts import count_words
from tallyweir.operators.records import (
    as_hex,
    decode,
    deduplicate_by_position,
    split_rejected,
)
from tallyweir.plans.places import Inputs, Outputs, LocationLike
from tallyweir.sources.schemas import RAW_RECORD_SCHEMA, build_schema, with_reason_field
from tallyweir.streaming.counts import RestoredWordCount
from tallyweir.streaming.joins import CountTablesJoin
from tallyweir.streaming.runner import catch_up
from tallyweir.streaming.upserts import CountUpsert

CORRECTION_SCHEMA = build_schema(*RAW_RECORD_SCHEMA, stored_n=LongType())


def changelog_upsert_job(inputs: Inputs, outputs: Outputs) -> CountUpsert:
    """Build the streaming job for :func:`changelog_upsert_stream`."""
    return CountUpsert(
        **outputs.identity,
        changelog=inputs.topic("right_counts"),
        table=outputs.folder("table"),
        quarantine=outputs.topic("quarantine", with_reason_field(RAW_RECORD_SCHEMA)),
    )


def changelog_upsert_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Upsert a changelog stream into a stored count table.

    Each batch of ``right_counts`` is merged into ``table`` atomically, and invalid records go to
    ``quarantine``. Records may arrive out of order. Returns the table's ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "changelog_upsert_stream")
    return as_counts(catch_up(changelog_upsert_job(Inputs(spark, data_dir), outputs)))


def count_tables_join_job(inputs: Inputs, outputs: Outputs) -> CountTablesJoin:
    """Build the streaming job for :func:`count_tables_join_stream`."""
    return CountTablesJoin(
        **outputs.identity,
        left=inputs.topic("left_counts"),
        right=inputs.topic("right_counts"),
        changelog=outputs.topic("changelog"),
    )


def count_tables_join_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Incrementally join and sum two count tables, retracting a word when either side deletes it.

    Whenever ``left_counts`` or ``right_counts`` updates a word present in both, the new total or a
    tombstone is published to the ``changelog`` topic. Returns that changelog's ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "count_tables_join_stream")
    return catch_up(count_tables_join_job(Inputs(spark, data_dir), outputs))


def repair_count_changelog(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Reconcile a count changelog with a recount of its text topic and publish the corrections.

    Use this after redeliveries or state loss. ``text_lines`` is deduplicated before counting, and
    ``left_counts`` is not modified. Overwrites the ``corrections`` topic, whose positions continue
    from the changelog's. Returns each mismatched ``word`` with its ``stored_n`` and recounted
    ``n``, where null means the word is absent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, "repair_count_changelog")
    recount = count_words(
        deduplicate_by_position(inputs.text("text_lines").drop("key", "sent_at"))
    )
    corrections = changelog.reconcile_counts(inputs.read("left_counts"), recount)
    published = outputs.publish("corrections", corrections, CORRECTION_SCHEMA)
    return as_counts(decode(published, value=LONG)).select("word", "stored_n", "n")


def word_count_restore_job(inputs: Inputs, outputs: Outputs) -> RestoredWordCount:
    """Build the streaming job for :func:`word_count_restore`."""
    return RestoredWordCount(
        **outputs.identity,
        earlier=inputs.topic("left_counts"),
        lines=inputs.topic("text_lines"),
        table=outputs.folder("table"),
    )


def word_count_restore(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Restore a count table from its changelog and continue counting new lines.

    Use this to resume a count whose source text has expired. The first run bootstraps ``table``
    from ``left_counts``, and each batch of ``text_lines`` is then applied exactly once. Returns the
    table's ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "word_count_restore")
    return catch_up(word_count_restore_job(Inputs(spark, data_dir), outputs))


def consume_count_changelog(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Decode every update in a count changelog, with its position and decode status.

    Returns the deduplicated records of ``left_counts``, including superseded ones: position,
    ``word``, ``n``, and a ``status`` of ``count``, ``deleted`` or ``bad_length``.
    """
    return changelog.audit_count_updates(Inputs(spark, data_dir).read("left_counts"))


def changelog_snapshot(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Materialize the latest snapshot of a count changelog.

    Overwrites ``table`` with the non-deleted words in ``left_counts`` and returns it: ``word``,
    ``n`` and the ``log_offset`` of the latest update.
    """
    snapshot = as_counts(
        changelog.latest_snapshot(_load_updates(spark, data_dir, "left_counts"))
    )
    outputs = Outputs(spark, out_dir, "changelog_snapshot")
    return outputs.store("table", snapshot.select("word", "n", "log_offset"))


def changelog_daily_states(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Return each word's end-of-day count for every day it was updated, for point-in-time lookups.

    Returns ``word`` and its ``n`` in ``left_counts``, valid from ``state_day`` (inclusive) to
    ``until_day`` (exclusive). ``n`` is null while the word is deleted, and ``until_day`` is null on
    the word's latest row.
    """
    return as_counts(
        changelog.daily_states(_load_updates(spark, data_dir, "left_counts"))
    )


def changelog_regressions(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Find count decreases, which indicate lost or replayed state upstream.

    Returns the position of each such record in ``left_counts``, with ``word``, ``previous_n`` and
    ``n``. A count that restarts after a tombstone is not treated as a decrease.
    """
    decreases = as_counts(
        changelog.find_value_decreases(_load_updates(spark, data_dir, "left_counts"))
    )
    previous = col("previous").alias("previous_n")
    return decreases.select("partition_no", "log_offset", "word", previous, "n")


def compact_changelog(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Write a compacted copy of the object changelog with only the latest record per key.

    ``object_records`` is neither decoded nor modified, and positions are preserved, so consumers
    can switch to the ``compacted`` topic at their current offsets. Tombstones are retained, and
    null-key records go to ``quarantine``. Returns the new topic with hex-encoded keys and values.
    """
    outputs = Outputs(spark, out_dir, "compact_changelog")
    raw = Inputs(spark, data_dir).read("object_records")
    valid, rejected = split_rejected(raw, when(col("record_key").isNull(), "null_key"))
    outputs.store("quarantine", deduplicate_by_position(rejected))
    return as_hex(outputs.publish("compacted", changelog.compact(valid)))


def compaction_savings(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Report how much compacting the object changelog would save, to help schedule compaction.

    Only sizes are shuffled, not payloads. For each ``partition_no`` of ``object_records``, returns
    ``n_records`` and ``n_bytes`` for the keyed records, plus the ``kept_records``, ``kept_bytes``
    and ``kept_deletions`` (tombstones) that compaction would retain.
    """
    return changelog.compaction_savings(Inputs(spark, data_dir).read("object_records"))


def count_tables_join(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Inner join two count changelogs on word and sum their current counts.

    Returns ``word``, ``left_n`` from ``left_counts``, ``right_n`` from ``right_counts``, and their
    sum ``n``. Zero and negative counts are included.
    """
    left = _load_updates(spark, data_dir, "left_counts")
    right = _load_updates(spark, data_dir, "right_counts")
    return changelog.join_tables(left, right).toDF("word", "left_n", "right_n", "n")


def count_tables_join_history(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """List every update and retraction in the join of two count changelogs.

    This is what a consumer would see if ``left_counts`` and ``right_counts`` were joined record by
    record. Returns ``word``, a one-based ``update_no``, the ``side`` and ``log_offset`` of the
    triggering record, and the total ``n``, which is null for a retraction.
    """
    left = _load_updates(spark, data_dir, "left_counts")
    right = _load_updates(spark, data_dir, "right_counts")
    return as_counts(changelog.join_history(left, right))


def _load_updates(spark: SparkSession, data_dir: LocationLike, name: str) -> DataFrame:
    return changelog.read_updates(Inputs(spark, data_dir).read(name))
