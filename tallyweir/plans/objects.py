"""Jobs that read, write and route JSON objects with the string fields ``id`` and ``name``.

Objects are parsed strictly by :func:`tallyweir.functions.json_objects.decode_object` and serialized
in canonical form. Records are routed by integer key modulo the partition count (50 by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyweir.functions.json_objects import OBJECT, payload_outcome
from tallyweir.functions.wire import BYTES, LONG, TEXT
from tallyweir.operators import changelog, routing
from tallyweir.operators.counts import count_by_key
from tallyweir.operators.messages import encode_messages
from tallyweir.operators.quality import payload_outcomes_by_day
from tallyweir.operators.records import decode, deduplicate_by_position
from tallyweir.operators.routing import ROUTED_PARTITIONS
from tallyweir.plans.places import Inputs, Outputs, LocationLike
from tallyweir.sources.schemas import (
    MESSAGE_RECORD_SCHEMA,
    RAW_RECORD_SCHEMA,
    with_target_partition_field,
    with_reason_field,
)
from tallyweir.streaming.consumers import NormalizeJson
from tallyweir.streaming.runner import catch_up
from tallyweir.streaming.upserts import ObjectUpsert


def normalize_json_job(inputs: Inputs, outputs: Outputs) -> NormalizeJson:
    """Build the streaming job for :func:`normalize_json_stream`."""
    return NormalizeJson(
        **outputs.identity,
        records=inputs.topic("object_records"),
        clean=outputs.topic("clean"),
        dead_letters=outputs.topic(
            "dead_letters", with_reason_field(RAW_RECORD_SCHEMA)
        ),
    )


def normalize_json_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Normalize JSON records to canonical form and send invalid records to a dead-letter topic.

    Consumers of the ``clean`` topic can then compare objects as bytes. Keys and positions from
    ``object_records`` are preserved. All other rows are written unchanged to ``dead_letters`` with
    a rejection reason. Returns each clean record's position and ``json_text``.
    """
    outputs = Outputs(spark, out_dir, "normalize_json_stream")
    normalized = catch_up(normalize_json_job(Inputs(spark, data_dir), outputs))
    return normalized.select(
        "partition_no", "log_offset", col("value").alias("json_text")
    )


def object_upsert_job(inputs: Inputs, outputs: Outputs) -> ObjectUpsert:
    """Build the streaming job for :func:`object_table_upsert_stream`."""
    return ObjectUpsert(
        **outputs.identity,
        changelog=inputs.topic("object_records"),
        table=outputs.folder("table"),
        quarantine=outputs.topic("quarantine", with_reason_field(RAW_RECORD_SCHEMA)),
    )


def object_table_upsert_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Apply a stream of JSON upserts and deletes to a stored object table.

    Each micro-batch of ``object_records`` is merged into ``table`` atomically. Invalid payloads go
    to ``quarantine`` and leave the stored object unchanged. Returns the table's ``object_key``,
    ``object_id`` and ``object_name``.
    """
    outputs = Outputs(spark, out_dir, "object_table_upsert_stream")
    table = catch_up(object_upsert_job(Inputs(spark, data_dir), outputs))
    return table.select(col("key").alias("object_key"), *_object_columns())


def ingest_json(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Load JSON records into a typed table, keeping invalid records with null object fields.

    Overwrites ``objects`` with the deduplicated ``object_records``, and ``invalid`` with the
    position and rejection reason of each invalid record. Returns the position, ``is_valid``,
    ``object_id`` and ``object_name``.
    """
    outputs = Outputs(spark, out_dir, "ingest_json")
    position_cols = ["partition_no", "log_offset"]
    is_valid = col("value").isNotNull()
    raw = (
        Inputs(spark, data_dir)
        .read("object_records")
        .select(*position_cols, "record_value")
    )
    parsed = (
        deduplicate_by_position(raw)
        .withColumn("value", OBJECT.decode("record_value"))
        .select(
            *position_cols,
            is_valid.alias("is_valid"),
            *_object_columns(),
            when(~is_valid, payload_outcome("record_value")).alias("reason"),
        )
    )
    table = outputs.store("objects", parsed)
    outputs.store(
        "invalid", table.filter(~col("is_valid")).select(*position_cols, "reason")
    )
    return table.drop("reason")


def export_json(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Export outbox objects as canonical JSON records.

    Null fields are written explicitly and a null ``payload`` is serialized as ``null``, as JVM
    consumers expect. Overwrites the ``records`` topic and returns each record's ``message_id`` and
    ``json_text``.
    """
    raw = encode_messages(Inputs(spark, data_dir).read("outbox"), "payload", OBJECT)
    published = Outputs(spark, out_dir, "export_json").publish(
        "records", raw, MESSAGE_RECORD_SCHEMA
    )
    return published.select(
        "message_id", TEXT.decode("record_value").alias("json_text")
    )


def json_reject_report(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Count JSON validation outcomes by day to detect when a producer broke the schema.

    Returns one row per ``sent_day`` and ``outcome`` in ``object_records``, with the record count
    ``n`` and its ``share`` of the daily total. The outcomes are ``valid``, ``no_payload``,
    ``empty``, ``not_object``, ``malformed``, ``unknown_field`` and ``nested_value``.
    """
    return payload_outcomes_by_day(Inputs(spark, data_dir).read("object_records"))


def object_versions(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Build each object's version history, with the offset range in which each version was valid.

    No-op updates in ``object_records`` do not create a version, and a delete closes the current
    one. Returns ``object_key``, ``version_no``, ``object_id``, ``object_name``, ``from_offset``,
    and ``to_offset``, which is null for the current version.
    """
    updates = changelog.read_updates(
        Inputs(spark, data_dir).read("object_records"), OBJECT
    )
    key_col = col("key").alias("object_key")
    return changelog.build_version_history(updates).select(
        key_col, "version_no", *_object_columns(), "from_offset", "to_offset"
    )


def message_counts_by_object(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Count messages for each object in the latest snapshot and include its current name.

    The integer keys of ``message_log`` are cast to decimal strings and joined to the keys of
    ``object_records``. Returns ``long_key``, ``object_name`` and ``n``.
    """
    inputs = Inputs(spark, data_dir)
    message_counts = count_by_key(
        decode(inputs.read("message_log"), key=LONG, value=BYTES)
    )
    objects = changelog.latest_snapshot(
        changelog.read_updates(inputs.read("object_records"), OBJECT)
    )
    # Both sides already have one row per key, so the join cannot be skewed.
    return message_counts.join(
        objects, message_counts["key"].cast("string") == objects["key"]
    ).select(
        message_counts["key"].alias("long_key"),
        col("value.name").alias("object_name"),
        "n",
    )


def route_by_key(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    partitions: int = ROUTED_PARTITIONS,
) -> DataFrame:
    """Route records to 50 partitions by integer key and quarantine those with unroutable keys.

    Overwrites the ``routed`` topic (one directory per partition) and the ``quarantine`` table.
    Returns one row per distinct record in ``object_records``, with its position,
    ``target_partition`` and ``outcome``: ``routed``, ``null_key``, ``not_integer`` or ``negative``.
    """
    outputs = Outputs(spark, out_dir, "route_by_key")
    raw = Inputs(spark, data_dir).read("object_records")
    accepted, rejected = routing.split_routed(
        routing.route(raw, "record_key", partitions)
    )
    quarantined = outputs.store("quarantine", deduplicate_by_position(rejected))
    # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
    rebalanced = deduplicate_by_position(accepted).hint("rebalance", "target_partition")
    published = outputs.publish(
        "routed", rebalanced, with_target_partition_field(RAW_RECORD_SCHEMA)
    )
    return (
        published.withColumn("outcome", lit("routed"))
        .unionByName(quarantined, allowMissingColumns=True)
        .select("partition_no", "log_offset", "outcome", "target_partition")
    )


def publish_routed_objects(
    spark: SparkSession,
    data_dir: LocationLike,
    out_dir: LocationLike | None = None,
    *,
    partitions: int = ROUTED_PARTITIONS,
) -> DataFrame:
    """Publish outbox objects as JSON, partitioned by integer key.

    Offsets are assigned in ``message_id`` order, so a key's last record is its latest object.
    Overwrites the ``records`` topic, and the ``quarantine`` table with rows whose key is
    unroutable. Returns the topic's ``message_id``, ``long_key``, ``target_partition`` and
    ``json_text``.
    """
    outputs = Outputs(spark, out_dir, "publish_routed_objects")
    outbox = Inputs(spark, data_dir).read("outbox")
    accepted, rejected = routing.split_routed(
        routing.route(outbox, "long_key", partitions)
    )
    outputs.store("quarantine", rejected.withColumnRenamed("outcome", "reason"))
    raw = routing.assign_target_positions(
        encode_messages(accepted, "payload", OBJECT), ["message_id"]
    )
    return outputs.publish(
        "records", raw, with_target_partition_field(MESSAGE_RECORD_SCHEMA)
    ).select(
        "message_id",
        LONG.decode("record_key").alias("long_key"),
        "target_partition",
        TEXT.decode("record_value").alias("json_text"),
    )


def routing_balance(
    spark: SparkSession, data_dir: LocationLike, *, partitions: int = ROUTED_PARTITIONS
) -> DataFrame:
    """Report the load on each of the 50 partitions if ``object_records`` were routed by key.

    Returns one row per ``target_partition`` with ``n_records``, ``n_keys``, ``value_bytes`` and
    ``load_ratio``, the partition's record count divided by the mean.
    """
    return routing.compute_partition_loads(
        Inputs(spark, data_dir).read("object_records"), partitions
    )


def _object_columns() -> list[Column]:
    return [col("value.id").alias("object_id"), col("value.name").alias("object_name")]
