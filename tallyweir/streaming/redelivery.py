"""Streaming deduplication of redelivered records, with no limit on how late a duplicate arrives.

``dropDuplicates`` would keep one state row per record indefinitely and shuffle every duplicate.
Offsets are sequential, so one bit per offset is enough: state is a table of 64-bit bitmaps, which
Parquet compresses to almost nothing for a dense log. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.operators.offsets import build_offset_bitmaps, exclude_seen_offsets
from tallyweir.operators.records import deduplicate_by_position, partition_columns
from tallyweir.sources.tables import MergedTable
from tallyweir.streaming.job import BatchWriter, StreamJob


def write_deduplicated_stream(
    job: StreamJob, stream_df: DataFrame, write_batch: BatchWriter
) -> DataStreamWriter:
    """Pass only the first row per partition and offset to ``write_batch``, even across restarts."""
    bitmap_keys = [*partition_columns(stream_df), "mask_no"]

    def merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
        return (
            bitmaps_df.groupBy(*bitmap_keys)
            .agg(bit_or("mask").alias("mask"))
            .sortWithinPartitions(bitmap_keys)
        )

    def build_bitmaps(df: DataFrame) -> DataFrame:
        return build_offset_bitmaps(df).select(*bitmap_keys, "mask")

    seen_offsets = MergedTable(
        job.home / "seen", build_bitmaps(stream_df).schema, merge_bitmaps
    )

    def write_new_records(batch_df: DataFrame, batch_no: int) -> DataFrame:
        bitmaps_df = build_bitmaps(batch_df)
        new_df = (
            batch_df
            if seen_offsets.is_new()
            else exclude_seen_offsets(
                batch_df, merge_bitmaps(seen_offsets.near(bitmaps_df, bitmap_keys))
            )
        )
        write_batch(deduplicate_by_position(new_df), batch_no)
        return bitmaps_df

    return job.with_table(stream_df, seen_offsets, write_new_records)
