"""Data skew handling: hot key detection and salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyweir.functions.columns import ColumnOrName
from tallyweir.session import Setting, freeze, shuffle_partitions

HOT_KEY_ROWS = Setting("spark.tallyweir.largeKeyRows", 20_000)
SAMPLES_PER_HOT_KEY = 200

MAX_BROADCAST_BYTES = Setting("spark.tallyweir.maxBroadcastBytes", 64 * 2**20)
BYTES_PER_FIELD = 16

# Caps the rows of a table keyed by hash bucket, so one with two numeric columns is always small
# enough to broadcast.
NUM_HASH_BUCKETS = 2**20


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none.

    A hot key has more than one task's share of the rows, so there are fewer hot keys than tasks.
    Only key hashes are collected to the driver. Row counts are estimated from a sample, so the
    predicate may be used to distribute work but must never affect results.
    """
    spark = df.sparkSession
    num_tasks = shuffle_partitions(spark)
    min_rows = HOT_KEY_ROWS.get(spark)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    hashes = df.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    # The rollup adds a grand total row with a null hash.
    key_counts = dict(
        hashes.rollup("key_hash").count().orderBy(desc("count")).take(num_tasks + 1)
    )
    threshold = max(key_counts.pop(None, 0) / num_tasks, min_rows * fraction)
    hot_hashes = [
        key_hash for key_hash, count in key_counts.items() if count > threshold
    ]
    return xxhash64(*keys).isin(hot_hashes) if hot_hashes else None


def with_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add ``salt_col``, a deterministic salt that is unique even across duplicate rows.

    A random salt would drop or duplicate rows when a task is retried with its input in a different
    order. Sorting each partition by row hash before assigning IDs keeps salts stable on retry.
    """
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    return sorted_df.withColumn(salt_col, monotonically_increasing_id())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is usually, but not always, small.

    Spark would shuffle all of ``df`` before learning the size of a computed table, so ``lookup_df``
    is measured here and broadcast if it fits. Otherwise this uses a sort-merge join, with hot keys
    salted across all tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    spark = df.sparkSession
    lookup_df = freeze(lookup_df)
    if _size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES.get(spark):
        return df.join(broadcast(lookup_df), list(on), how)
    is_hot_key = build_hot_key_predicate(df, on)
    if is_hot_key is None:
        return df.join(lookup_df.hint("merge"), list(on), how)
    num_salts = when(is_hot_key, shuffle_partitions(spark)).otherwise(1)
    salted = with_salt(df, "_salt").withColumn("_salt", col("_salt") % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def hash_bucket(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` into one of ``NUM_HASH_BUCKETS`` buckets."""
    return pmod(xxhash64(*keys), lit(NUM_HASH_BUCKETS))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, allowing false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size, Bloom-style bitmap, which is broadcast. The false
    positive rate climbs beyond a few million keys. Callers must follow this with an exact join.
    """
    bucket = hash_bucket(*on).alias("_slot")
    bit_index = pmod(F.hash(*on), lit(64))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(bucket).agg(bit_or(bit_mask).alias("_bits"))
    with_bitmap = df.select("*", bucket).join(broadcast(bitmap), "_slot")
    return with_bitmap.filter(getbit("_bits", bit_index) == 1).select(df.columns)


def _size_in_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on the bytes that ``value`` occupies in a row."""
    overhead = lit(BYTES_PER_FIELD).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return overhead + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            overhead,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, overhead)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return overhead
