"""Explicit schemas for all inputs, which are never read with an inferred schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# A raw topic record. Rows that share a position (partition and offset) are redeliveries.
RAW_RECORD_SCHEMA = build_schema(
    partition_no=IntegerType(),
    log_offset=LongType(),
    sent_at=TimestampType(),
    record_key=BinaryType(),
    record_value=BinaryType(),
)

# Records from multiple topics, identified by topic, partition and offset.
MULTI_TOPIC_RECORD_SCHEMA = build_schema(
    StructField("topic", StringType()), *RAW_RECORD_SCHEMA
)

# A published record with the ID of its source row.
MESSAGE_RECORD_SCHEMA = build_schema(*RAW_RECORD_SCHEMA, message_id=LongType())

# Consumer group offset commits. The highest ``commit_no`` for a partition is the current commit.
GROUP_COMMIT_SCHEMA = build_schema(
    commit_no=LongType(),
    group_name=StringType(),
    topic=StringType(),
    partition_no=IntegerType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)

# The payload of a JSON record.
OBJECT_VALUE_SCHEMA = build_schema(id=StringType(), name=StringType())

# Typed outbox rows, to be published in ``message_id`` order.
OUTBOX_SCHEMA = build_schema(
    message_id=LongType(),
    long_key=LongType(),
    body=StringType(),
    payload=OBJECT_VALUE_SCHEMA,
    created_at=TimestampType(),
)

DOCUMENT_SCHEMA = build_schema(text=StringType())


def with_target_partition_field(schema: StructType) -> StructType:
    """Add a ``target_partition`` field for records routed to an explicit partition."""
    return build_schema(*schema, target_partition=IntegerType())


def with_reason_field(schema: StructType) -> StructType:
    """Add a ``reason`` field for quarantined or dead-letter records."""
    return build_schema(*schema, reason=StringType())


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "missing"
        )
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise ValueError(
            f"{source} does not hold the declared records: {'; '.join(mismatches)}"
        )
