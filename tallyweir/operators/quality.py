"""Data quality checks on raw records: invalid fields, rejected JSON payloads and producer retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
)

from tallyweir.functions.clock import utc_day
from tallyweir.functions.json_objects import payload_outcome
from tallyweir.functions.wire import digest, is_ill_formed
from tallyweir.operators.records import (
    deduplicate_by_position,
    partition_columns,
    position_columns,
)
from tallyweir.operators.skew import lookup_join


def field_quality(raw: DataFrame) -> DataFrame:
    """Return null, empty and malformed counts, with one row for keys and one for values."""

    def profile_field(field: str) -> Column:
        size = octet_length(field)
        return struct(
            lit(field).alias("field_name"),
            count("*").alias("n_rows"),
            count_if(size.isNull()).alias("n_null"),
            count_if(size == 0).alias("n_empty"),
            count_if(is_ill_formed(field)).alias("n_ill_formed"),
            F.max(size).cast("long").alias("max_bytes"),
        )

    profiles = array(profile_field("record_key"), profile_field("record_value")).alias(
        "fields"
    )
    return raw.agg(profiles).select(inline("fields"))


def payload_outcomes_by_day(raw: DataFrame) -> DataFrame:
    """Return the record count ``n`` and its daily ``share`` per ``sent_day`` and JSON ``outcome``."""
    classified = raw.select(
        *position_columns(raw),
        utc_day("sent_at").alias("sent_day"),
        payload_outcome("record_value").alias("outcome"),
    )
    counts = (
        deduplicate_by_position(classified)
        .groupBy("sent_day", "outcome")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("sent_day"))
    )


def find_resent_records(raw: DataFrame) -> DataFrame:
    """Return the position of each duplicate record and the ``first_offset`` of its original.

    Duplicates share a partition, timestamp, key and value. Content is compared by its SHA-256 hash,
    so payloads are never shuffled.
    """
    position_cols = position_columns(raw)
    offset = col("log_offset")
    first_offset = col("first_offset")
    dedup_keys = [*partition_columns(raw), "sent_at", "content"]
    content_hash = digest("record_key", "record_value").alias("content")
    records = raw.select(*position_cols, "sent_at", content_hash)
    duplicate_groups = (
        records.groupBy(*dedup_keys)
        .agg(F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"))
        .filter(first_offset < col("last_offset"))
    )
    duplicates = lookup_join(records, duplicate_groups, dedup_keys).filter(
        offset > first_offset
    )
    return deduplicate_by_position(duplicates.select(*position_cols, first_offset))
