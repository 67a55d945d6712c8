"""Integer key parsing and partition assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

from tallyweir.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept whitespace around the digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def hashed_partition(
    key: ColumnOrName, fallback: ColumnOrName, num_partitions: int
) -> Column:
    """Assign a partition by hashing ``key``, or ``fallback`` if the key is null."""
    key = as_column(key)
    hash_value = when(key.isNull(), xxhash64(fallback)).otherwise(xxhash64(key))
    return pmod(hash_value, lit(num_partitions)).cast("int")
