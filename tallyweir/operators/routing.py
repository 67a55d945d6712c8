"""Partition routing and offset assignment for records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.functions.routing import hashed_partition, parse_int
from tallyweir.functions.wire import decode_text
from tallyweir.operators.ordered import with_row_number
from tallyweir.operators.records import deduplicate_by_position, position_columns

ROUTED_PARTITIONS = 50


def route(
    df: DataFrame, key: ColumnOrName, num_partitions: int = ROUTED_PARTITIONS
) -> DataFrame:
    """Add ``target_partition`` (32-bit integer ``key`` modulo ``num_partitions``) and ``outcome``.

    The key may be a number or a numeric string. The outcome is ``routed``, ``null_key``,
    ``not_integer`` or ``negative``. The remainder keeps the key's sign, so -7 is rejected rather
    than silently routed to partition 43, where no other producer would put it.
    """
    key = as_column(key)
    remainder = parse_int(key.cast("string")) % num_partitions
    outcome = (
        when(key.isNull(), "null_key")
        .when(remainder >= 0, "routed")
        .when(remainder < 0, "negative")
        .otherwise("not_integer")
    )
    return df.withColumns(
        {"outcome": outcome, "target_partition": when(remainder >= 0, remainder)}
    )


def split_routed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`route` into routed rows and rejected rows with their outcome."""
    is_routed = col("outcome") == "routed"
    return df.filter(is_routed).drop("outcome"), df.filter(~is_routed).drop(
        "target_partition"
    )


def compute_partition_loads(
    raw: DataFrame, num_partitions: int = ROUTED_PARTITIONS
) -> DataFrame:
    """Compute record, key and byte counts per target partition when routing by a text key."""
    int_key = parse_int(decode_text("record_key")).alias("number")
    value_bytes = coalesce(octet_length("record_value"), lit(0)).alias("value_bytes")
    loads = (
        deduplicate_by_position(
            raw.select(*position_columns(raw), int_key, value_bytes)
        )
        .groupBy((col("number") % num_partitions).alias("target_partition"))
        .agg(
            count("*").alias("n_records"),
            count_distinct("number").alias("n_keys"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    targets = raw.sparkSession.range(0, num_partitions, numPartitions=1)
    targets = targets.select(col("id").cast("int").alias("target_partition"))
    # The unpartitioned window is safe: there is only one row per target partition.
    avg_records = avg("n_records").over(Window.partitionBy())
    all_loads = targets.join(loads, "target_partition", "left").fillna(0)
    return all_loads.withColumn("load_ratio", try_divide("n_records", avg_records))


def assign_positions(
    raw: DataFrame,
    order_by: Sequence[str],
    num_partitions: int,
    key: ColumnOrName = "record_key",
) -> DataFrame:
    """Assign new records a ``partition_no`` by ``key`` and zero-based offsets by ``order_by``.

    The ``order_by`` columns must uniquely identify a record. They are also used to distribute
    records with a null key across partitions.
    """
    partitioned = raw.withColumn(
        "partition_no", hashed_partition(key, struct(*order_by), num_partitions)
    )
    return with_row_number(partitioned, "log_offset", ["partition_no"], order_by)


def assign_target_positions(routed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Set ``partition_no`` to ``target_partition`` and assign offsets sorted by ``order_by``."""
    partitioned = routed.withColumn("partition_no", col("target_partition"))
    return with_row_number(partitioned, "log_offset", ["partition_no"], order_by)


def repartition_by_key(raw: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate records and reassign their partitions by text key, preserving offset order.

    The original position is kept as ``source_partition`` and ``source_offset``.
    """
    renames = {"log_offset": "source_offset", "partition_no": "source_partition"}
    records = deduplicate_by_position(raw).withColumnsRenamed(renames)
    return assign_positions(
        records, list(renames.values()), num_partitions, decode_text("record_key")
    )
