"""Resolve a job's input and output locations by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from os import PathLike, fspath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweir.operators.records import decode
from tallyweir.session import new_shared_dir
from tallyweir.sources import schemas
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.tables import VersionedTable
from tallyweir.sources.topics import FolderTopic, Topic, open_topic

INPUT_SCHEMAS = {
    "text_lines": schemas.RAW_RECORD_SCHEMA,
    "reply_lines": schemas.RAW_RECORD_SCHEMA,
    "left_records": schemas.RAW_RECORD_SCHEMA,
    "right_records": schemas.RAW_RECORD_SCHEMA,
    "left_counts": schemas.RAW_RECORD_SCHEMA,
    "right_counts": schemas.RAW_RECORD_SCHEMA,
    "object_records": schemas.RAW_RECORD_SCHEMA,
    "message_log": schemas.MULTI_TOPIC_RECORD_SCHEMA,
    "later_messages": schemas.MULTI_TOPIC_RECORD_SCHEMA,
    "group_commits": schemas.GROUP_COMMIT_SCHEMA,
    "outbox": schemas.OUTBOX_SCHEMA,
    "documents": schemas.DOCUMENT_SCHEMA,
}


@dataclass(frozen=True)
class Locations:
    """A folder, and the paths or broker addresses of those names that are ``elsewhere``."""

    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def address(self, name: str, suffix: str = "") -> str:
        return self.elsewhere.get(name, f"{self.folder.rstrip('/')}/{name}{suffix}")


LocationLike = str | PathLike | Locations


def as_locations(spark: SparkSession, location: LocationLike | None) -> Locations:
    """``place`` in full; None stands for a new folder under ``spark.checkpoint.dir``."""
    if isinstance(location, Locations):
        return location
    return Locations(new_shared_dir(spark) if location is None else fspath(location))


class Inputs:
    """Resolves input ``NAME`` to the file or directory ``NAME.parquet`` in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: LocationLike) -> None:
        self.spark = spark
        self._locations = as_locations(spark, data_dir)

    def topic(self, name: str) -> Topic:
        """Open an input and validate its schema, so a mismatch fails instead of producing nulls."""
        address = self._locations.address(name, ".parquet")
        topic = open_topic(self.spark, address, INPUT_SCHEMAS[name], name)
        topic.check_schema()
        return topic

    def read(self, name: str) -> DataFrame:
        """Read all rows of an input using its declared schema."""
        return self.topic(name).read()

    def read_spread(self, name: str) -> DataFrame:
        """Like :meth:`read`, but repartition a single-file input across all cores.

        A single file may contain only one row group, which would limit processing to one task.
        """
        topic = self.topic(name)
        if isinstance(topic, FolderTopic) and topic.folder.is_file():
            return topic.read().repartition(self.spark.sparkContext.defaultParallelism)
        return topic.read()

    def text(self, name: str) -> DataFrame:
        """Read all records of a topic, decoding keys and values as text."""
        return decode(self.read(name))


class Outputs:
    """Resolves a job's output ``NAME`` to ``JOB/NAME`` in ``out_dir``, with state in ``state``."""

    def __init__(
        self, spark: SparkSession, out_dir: LocationLike | None, job: str
    ) -> None:
        self.spark = spark
        self.job = job
        self._locations = as_locations(spark, out_dir)
        self.state_dir = ClusterPath(spark, self._locations.address("state"))

    @property
    def identity(self) -> dict[str, Any]:
        """The ``name`` and ``state_dir`` of the streaming job that writes these outputs."""
        return {"name": self.job, "state_dir": self.state_dir}

    def folder(self, name: str) -> ClusterPath:
        return ClusterPath(self.spark, self._locations.address(f"{self.job}/{name}"))

    def topic(self, name: str, schema: StructType = schemas.RAW_RECORD_SCHEMA) -> Topic:
        return open_topic(
            self.spark, self._locations.address(f"{self.job}/{name}"), schema, name
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = VersionedTable(self.folder(name), df.schema)
        table.replace(df)
        return table.read()

    def publish(
        self, name: str, raw: DataFrame, schema: StructType = schemas.RAW_RECORD_SCHEMA
    ) -> DataFrame:
        """Overwrite the topic ``name`` with the ``raw`` records and read it back."""
        topic = self.topic(name, schema)
        topic.replace(raw)
        return topic.read()
