"""Synthetic records for delivery and load tests, deterministic across runs and clusters."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_millis, unix_millis
from pyspark.sql.types import LongType

from tallyweir.functions.arithmetic import floor_div
from tallyweir.functions.clock import millis
from tallyweir.functions.words import random_word
from tallyweir.sources.schemas import RAW_RECORD_SCHEMA, build_schema

# Each generated record has a sequence number so that consumers can detect missing records.
GENERATED_RECORD_SCHEMA = build_schema(*RAW_RECORD_SCHEMA, record_no=LongType())

PARTITIONS = 4
FIRST_SENT_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
RECORDS_PER_TASK = 5_000_000

# The text that precedes the sequence number in a numbered record's value.
NUMBERED_PREFIX = "This is record "

VALUE_SEED = 42
KEY_SEED = 43


def generate_base_records(
    spark: SparkSession,
    count: int,
    num_partitions: int = PARTITIONS,
    start: datetime = FIRST_SENT_AT,
    interval: timedelta = timedelta(milliseconds=1),
) -> DataFrame:
    """Generate records 0 to ``count - 1``, partitioned round-robin and ``interval`` apart."""
    num_tasks = max(spark.sparkContext.defaultParallelism, count // RECORDS_PER_TASK)
    record_no = col("id")
    sent_at_ms = unix_millis(lit(start)) + record_no * millis(interval)
    return spark.range(0, count, numPartitions=num_tasks).select(
        record_no.alias("record_no"),
        (record_no % num_partitions).cast("int").alias("partition_no"),
        floor_div(record_no, num_partitions).alias("log_offset"),
        timestamp_millis(sent_at_ms).alias("sent_at"),
    )


def numbered(base_df: DataFrame) -> DataFrame:
    """Add a null key and a text value containing the record's sequence number."""
    value = concat(lit(NUMBERED_PREFIX), col("record_no").cast("string"))
    return base_df.withColumns({"key": lit(None).cast("long"), "value": value})


def with_random_words(
    base_df: DataFrame,
    length: int = 5,
    value_seed: int = VALUE_SEED,
    key_seed: int | None = KEY_SEED,
) -> DataFrame:
    """Add random word values and one-letter keys. Keys are null if ``key_seed`` is None."""
    key = (
        lit(None).cast("string")
        if key_seed is None
        else random_word("record_no", 1, key_seed)
    )
    value = random_word("record_no", length, value_seed)
    return base_df.withColumns({"key": key, "value": value})
