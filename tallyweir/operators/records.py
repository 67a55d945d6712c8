"""Record-level operators. All of them accept batch or streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.functions.wire import TEXT, Codec

LEFT = "left"
RIGHT = "right"
SIDES = (LEFT, RIGHT)

PARTITION_COLUMNS = ("side", "topic", "partition_no")


def partition_columns(records: DataFrame) -> list[str]:
    """Return the columns of ``records`` that identify a partition."""
    return [name for name in PARTITION_COLUMNS if name in records.columns]


def position_columns(records: DataFrame) -> list[str]:
    """Return the partition and offset columns of ``records``, which identify a record."""
    return [*partition_columns(records), "log_offset"]


def decode(raw: DataFrame, key: Codec = TEXT, value: Codec = TEXT) -> DataFrame:
    """Replace the raw bytes with a typed ``key`` and ``value``."""
    decoded_cols = {
        "key": key.decode("record_key"),
        "value": value.decode("record_value"),
    }
    return raw.withColumns(decoded_cols).drop("record_key", "record_value")


def encode(records: DataFrame, key: Codec = TEXT, value: Codec = TEXT) -> DataFrame:
    """Replace a typed ``key`` and ``value`` with raw bytes."""
    encoded_cols = {
        "record_key": key.encode("key"),
        "record_value": value.encode("value"),
    }
    return records.withColumns(encoded_cols).drop("key", "value")


def is_unreadable(raw: ColumnOrName, codec: Codec) -> Column:
    """Return a predicate that is true when ``raw`` is non-null and ``codec`` cannot decode it."""
    return as_column(raw).isNotNull() & codec.decode(raw).isNull()


def as_hex(raw: DataFrame) -> DataFrame:
    """Replace the raw bytes with upper-case ``key_hex`` and ``value_hex``, for display."""
    hex_cols = {"key_hex": F.hex("record_key"), "value_hex": F.hex("record_value")}
    return raw.withColumns(hex_cols).drop("record_key", "record_value")


def split_rejected(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reason``) and rejected rows with a ``reason`` column."""
    return df.filter(reason.isNull()), df.withColumn("reason", reason).filter(
        reason.isNotNull()
    )


def deduplicate_by_position(records: DataFrame) -> DataFrame:
    """Drop redelivered records. Rows that share a position are exact duplicates.

    Select the required columns first, including the position, to reduce shuffle size. Streams
    should use :func:`tallyweir.streaming.redelivery.write_deduplicated_stream`, which keeps far
    less state.
    """
    return records.distinct()


def drop_null_key_or_value(records: DataFrame) -> DataFrame:
    """Drop records with a null key or value, which are excluded from counts and joins.

    Empty keys and values are kept.
    """
    return records.filter(col("key").isNotNull() & col("value").isNotNull())


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two inputs, tagging each row with its source in a ``side`` column."""
    return left.withColumn("side", lit(LEFT)).unionByName(
        right.withColumn("side", lit(RIGHT))
    )


def filter_side(records: DataFrame, side: str) -> DataFrame:
    """Filter the output of :func:`union_sides` to one side and drop the ``side`` column."""
    return records.filter(col("side") == side).drop("side")


def union_state_and_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a stream's state with a micro-batch, flagging state rows with ``is_old``."""
    return batch.withColumn("is_old", lit(False)).unionByName(
        state.withColumn("is_old", lit(True))
    )


def flat_map_values(
    records: DataFrame, values: Column, index_col: str | None = None
) -> DataFrame:
    """Explode each record into one record per element of the array ``values``.

    Key, timestamp and position are preserved. ``index_col`` names an optional column for the
    zero-based element index.
    """
    other_cols = [name for name in records.columns if name != "value"]
    if index_col is None:
        return records.select(*other_cols, explode(values).alias("value"))
    return records.select(*other_cols, posexplode(values).alias(index_col, "value"))


def map_records(
    records: DataFrame, key: ColumnOrName, value: ColumnOrName = "value"
) -> DataFrame:
    """Rekey each record and optionally replace its value, computing both from the input record.

    The position columns are dropped because they refer to where the original key was stored.
    """
    mapped = records.withColumns({"key": as_column(key), "value": as_column(value)})
    return mapped.drop("topic", "partition_no", "log_offset")


def swap(records: DataFrame) -> DataFrame:
    """Swap each record's key and value."""
    return map_records(records, key="value", value="key")
