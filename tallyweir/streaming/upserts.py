"""Streaming jobs that upsert a changelog into a table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from tallyweir.functions.json_objects import OBJECT
from tallyweir.functions.wire import LONG, Codec
from tallyweir.operators.changelog import UPDATE_COLUMNS, validate_updates, newest
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.schemas import OBJECT_VALUE_SCHEMA, build_schema
from tallyweir.sources.tables import MergedTable
from tallyweir.sources.topics import Topic
from tallyweir.streaming.job import (
    StreamJob,
    fan_out,
    make_topic_writer,
    sink_field,
    source_field,
)


@dataclass(frozen=True, kw_only=True)
class Upsert(StreamJob):
    """Upserts a ``changelog`` into a ``table`` and routes invalid records to ``quarantine``.

    The table retains tombstones and each row's partition and offset, so a stale out-of-order record
    can neither overwrite a newer value nor restore a deleted key.
    """

    codec: ClassVar[Codec]
    value_type: ClassVar[DataType]

    changelog: Topic = source_field()
    table: ClusterPath = sink_field()
    quarantine: Topic = sink_field()

    def writer(self) -> DataStreamWriter:
        table = self._table()
        is_valid = col("reason").isNull()

        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            table.merge(batch_df.filter(is_valid).select(*UPDATE_COLUMNS), batch_no)

        def get_invalid_records(batch_df: DataFrame) -> DataFrame:
            return batch_df.filter(~is_valid).drop("key", "value")

        validated_df = validate_updates(self.read(self.changelog), self.codec)
        return validated_df.writeStream.foreachBatch(
            fan_out(
                make_topic_writer(self.quarantine, get_invalid_records), upsert_batch
            )
        )

    def result(self) -> DataFrame:
        """Return the table's ``key`` and ``value`` columns, excluding deleted keys."""
        return (
            self._table().read().filter(col("value").isNotNull()).select("key", "value")
        )

    def _table(self) -> MergedTable:
        schema = build_schema(
            key=StringType(),
            value=self.value_type,
            log_offset=LongType(),
            partition_no=IntegerType(),
        )
        return MergedTable(self.table, schema, newest)


class CountUpsert(Upsert):
    """Upserts counts into a table."""

    codec = LONG
    value_type = LongType()


class ObjectUpsert(Upsert):
    """Upserts JSON-encoded objects into a table."""

    codec = OBJECT
    value_type = OBJECT_VALUE_SCHEMA
