"""Vectorised Python UDFs that run on size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB unless the session already sets a limit.

    Text processing allocates arrays of about 20 times the input size, so Spark's 64 MiB default is
    too large. The setting is read at execution time, so it must remain set on the session.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * 2**20))


def batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as an Arrow UDF.

    The UDF is marked nondeterministic so that the optimiser does not duplicate it in filters.
    """
    limit_arrow_batch_size(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        # Arrow's allocator would otherwise retain the peak memory used by earlier batches.
        pa.default_memory_pool().release_unused()
        return function(*columns)

    return arrow_udf(process_batch, return_type).asNondeterministic()
