"""Topics: partitioned logs of raw records, backed by a Parquet directory or by Kafka.

Both backends read and write the same columns, so jobs can use them interchangeably.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyweir.functions.wire import encode_long
from tallyweir.session import ROWS_PER_TASK, freeze
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.schemas import RAW_RECORD_SCHEMA, require_columns, build_schema
from tallyweir.sources.tables import BatchLog, VersionedTable, current_parts

BROKER_SCHEME = "kafka://"
BROKER_FORMAT = "kafka"

# Maps record columns to their names in Spark's Kafka connector.
CONNECTOR_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "target_partition": "partition",
    "log_offset": "offset",
    "sent_at": "timestamp",
    "record_key": "key",
    "record_value": "value",
}
ASSIGNED_BY_BROKER = ("topic", "partition_no", "log_offset")

# Starting offset and trigger options that apply to streaming reads but not to batch reads.
STREAM_ONLY_OPTION = re.compile(
    r"(?i)startingOffsets=latest|(\w+PerTrigger|maxTriggerDelay)=.*"
)


@dataclass(frozen=True)
class FetchLimit:
    """Maximum micro-batch size: in bytes for file sources, in records for Kafka."""

    max_bytes: int = 256 * 2**30
    max_records: int = 1_000_000_000


class Topic(ABC):
    """A log of records that conform to ``schema``.

    Writes require ``record_key``, ``record_value`` and ``sent_at``. An optional
    ``target_partition`` column routes each record to that partition. Any extra columns are written
    with the record.
    """

    name: str
    schema: StructType

    @property
    @abstractmethod
    def address(self) -> str:
        """The topic's URI, without options or credentials."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read a snapshot of the topic. Records written later never appear in the result."""

    @abstractmethod
    def read_stream(self, limit: FetchLimit | None = None) -> DataFrame:
        """Read the topic as an unbounded stream, starting from the earliest record."""

    @abstractmethod
    def append(self, records: DataFrame, batch_no: int | None = None) -> None:
        """Append records to the topic."""

    @abstractmethod
    def replace(self, records: DataFrame) -> None:
        """Write the complete output of a batch job."""

    @abstractmethod
    def check_schema(self) -> None:
        """Raise if a declared column is missing from the stored records or has the wrong type."""

    def version(self) -> str | None:
        """Return a version ID that changes on each replace, or None for an append-only topic."""
        return None


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic: a single file, a directory of files, or this class's own output.

    Appends are idempotent per ``batch_no``, and ``replace`` is atomic. Existing partitions and
    offsets are preserved; otherwise the writing task assigns them.
    """

    folder: ClusterPath
    name: str
    schema: StructType = field(default_factory=lambda: RAW_RECORD_SCHEMA)

    @property
    def address(self) -> str:
        return self.folder.uri

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self._content().path).select(self.schema.names)

    def read_stream(self, limit: FetchLimit | None = None) -> DataFrame:
        data_path = self._content()
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = (
            data_path.parent / f"{{{data_path.name}}}"
            if data_path.is_file()
            else data_path
        )
        # Declaring ``batch_no`` lets a stream start on a directory that has no batches yet.
        reader = self.folder.spark.readStream.schema(
            build_schema(*self.schema, batch_no=LongType())
        )
        # By default Spark ignores a new file whose modification time is over a week old.
        reader = reader.option("maxFileAge", "36500d")
        if limit:
            reader = reader.option("maxBytesPerTrigger", limit.max_bytes)
        return reader.parquet(path.path).select(self.schema.names)

    def append(self, records: DataFrame, batch_no: int | None = None) -> None:
        log = BatchLog(self.folder, self.schema)
        batch_no = log.next_batch_no() if batch_no is None else batch_no
        log.append(
            _ensure_positions(records, batch_no), batch_no, _routing_columns(records)
        )

    def replace(self, records: DataFrame) -> None:
        table = VersionedTable(self.folder, self.schema)
        table.replace(
            _ensure_positions(records, 0), partition_by=_routing_columns(records)
        )

    def check_schema(self) -> None:
        try:
            stored_df = self.folder.spark.read.parquet(self._content().path)
        except AnalysisException as error:
            # Without files there is nothing to validate. The first read reports a missing path.
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
        else:
            require_columns(stored_df.schema, self.schema, self.address)

    def version(self) -> str | None:
        versions = current_parts(self.folder)
        return versions[-1].name if versions else None

    def _content(self) -> ClusterPath:
        version = self.version()
        return self.folder / version if version else self.folder


def _routing_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name == "target_partition"]


def _ensure_positions(records: DataFrame, batch_no: int) -> DataFrame:
    """Assign partitions and offsets unless the records already have offsets."""
    if "log_offset" in records.columns:
        return records
    if _routing_columns(records):
        raise ValueError(
            "routed records need positions, as only their sender knows their order"
        )
    row_no = monotonically_increasing_id() % ROWS_PER_TASK
    return records.withColumns(
        {
            "partition_no": spark_partition_id(),
            "log_offset": row_no + batch_no * ROWS_PER_TASK,
        }
    )


@dataclass(frozen=True)
class BrokerTopic(Topic):
    """One or more Kafka topics, accessed through Spark's Kafka connector package.

    The broker assigns partitions and offsets. Delivery is at-least-once and writes cannot be
    undone, so ``replace`` also appends. Columns outside the raw record schema are sent as record
    headers.
    """

    spark: SparkSession = field(repr=False, compare=False)
    servers: str
    topics: str
    name: str
    schema: StructType = field(default_factory=lambda: RAW_RECORD_SCHEMA)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def address(self) -> str:
        return f"{BROKER_SCHEME}{self.servers}/{self.topics}"

    def read(self) -> DataFrame:
        # The connector resolves end offsets again on every evaluation. Checkpoint the result so
        # that records are fetched once and every action sees the same snapshot.
        options = {
            key: value
            for key, value in self._read_options().items()
            if not STREAM_ONLY_OPTION.fullmatch(f"{key}={value}")
        }
        reader = self.spark.read.format(BROKER_FORMAT).options(**options)
        return freeze(self._as_records(reader.load()))

    def read_stream(self, limit: FetchLimit | None = None) -> DataFrame:
        reader = self.spark.readStream.format(BROKER_FORMAT).options(
            **self._read_options()
        )
        if limit:
            reader = reader.option("maxOffsetsPerTrigger", limit.max_records)
        return self._as_records(reader.load())

    def append(self, records: DataFrame, batch_no: int | None = None) -> None:
        # Drop the source topic and partition so that they do not affect routing.
        df = _preserve_key_order(records).drop(*ASSIGNED_BY_BROKER)
        mapped_names = [name for name in df.columns if name in CONNECTOR_COLUMNS]
        columns = [col(name).alias(CONNECTOR_COLUMNS[name]) for name in mapped_names]
        headers = [_as_header(name) for name in df.columns if name not in mapped_names]
        if headers:
            columns.append(array(*headers).alias("headers"))
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topics,
        }
        df.select(columns).write.format(BROKER_FORMAT).options(**options).mode(
            "append"
        ).save()

    def replace(self, records: DataFrame) -> None:
        self.append(records)

    def check_schema(self) -> None:
        """Skip validation, since the Kafka connector has a fixed schema."""

    def _read_options(self) -> dict[str, str]:
        return {
            "startingOffsets": "earliest",
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics,
            "includeHeaders": "true",
        }

    def _as_records(self, kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            [_from_connector_column(column) for column in self.schema]
        )


def _preserve_key_order(records: DataFrame) -> DataFrame:
    """Repartition by key and sort each partition by offset, if the records have offsets.

    Kafka appends records in arrival order, so per-key ordering holds only if a single task sends
    all records for that key.
    """
    if "log_offset" not in records.columns:
        return records
    partition_key = coalesce("record_key", encode_long("log_offset"))
    return records.repartition(partition_key).sortWithinPartitions("log_offset")


def _as_header(name: str) -> Column:
    value = col(name).cast("string").cast("binary")
    return struct(lit(name).alias("key"), value.alias("value"))


def _from_connector_column(column: StructField) -> Column:
    if column.name in CONNECTOR_COLUMNS:
        return col(CONNECTOR_COLUMNS[column.name]).alias(column.name)
    headers = F.filter("headers", lambda header: header["key"] == column.name)
    value = try_element_at(headers, lit(-1))["value"]
    return value.cast("string").try_cast(column.dataType).alias(column.name)


def open_topic(
    spark: SparkSession,
    address: str,
    schema: StructType = RAW_RECORD_SCHEMA,
    name: str | None = None,
) -> Topic:
    """Open a topic at a path or at ``kafka://host:port[,host:port]/topic[,topic][?option=value]``.

    Query parameters such as ``?startingOffsets=latest`` are passed to the Kafka connector as
    options. ``name`` is the display name in reports and defaults to the last path segment.
    """
    if address.startswith(BROKER_SCHEME):
        url = urlsplit(address)
        topics = url.path.strip("/")
        if not url.netloc or not topics:
            raise ValueError(
                f"a broker address looks like {BROKER_SCHEME}host:port/topic"
            )
        options = dict(parse_qsl(url.query))
        return BrokerTopic(spark, url.netloc, topics, name or topics, schema, options)
    path = ClusterPath(spark, address)
    return FolderTopic(path, name or path.name, schema)
