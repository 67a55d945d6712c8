"""Base class and helpers for streaming jobs: naming, persistent state and output ownership."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass, field, fields
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tallyweir.functions.wire import Codec
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.tables import MergedTable
from tallyweir.sources.topics import FetchLimit, FolderTopic, Topic
from tallyweir.streaming.console import preview_rows, print_rows

JOB_NAME = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)

BatchWriter = Callable[[DataFrame, int], None]


class JobConflict(RuntimeError):
    """Raised when a job would use a name, state or output that belongs to another job."""


def source_field() -> Any:
    """Declare a job field as an input topic."""
    return field(metadata={"role": "source"})


def sink_field() -> Any:
    """Declare a job field as an output topic or directory that only this job writes to."""
    return field(metadata={"role": "sink"})


def immutable_field(**options: Any) -> Any:
    """Declare a job field as a parameter that cannot change once state has been saved."""
    return field(metadata={"role": "fixed"}, **options)


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """A streaming query that can be restarted without losing or duplicating data.

    ``fetch_limit`` caps the batch size. Jobs with console output print every row in full, unless
    ``console_rows`` limits them to a preview of that many rows; 0 disables printing. ``fed_by`` is
    an upstream job whose output this job reads, and which the runner runs along with it.
    """

    takes_whole_backlog: ClassVar[bool] = False

    name: str
    state_dir: ClusterPath
    fetch_limit: FetchLimit | None = FetchLimit()
    console_rows: int | None = None
    fed_by: StreamJob | None = None

    def __post_init__(self) -> None:
        if not JOB_NAME.fullmatch(self.name):
            raise ValueError(
                f"a job name takes letters, digits, '_', '.' and '-': {self.name!r}"
            )

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with its output mode and sink. The runner configures the rest."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far, whether or not the job is running."""

    @property
    def spark(self) -> SparkSession:
        return self.state_dir.spark

    @property
    def home(self) -> ClusterPath:
        """The directory that holds this job's checkpoint, state and metadata."""
        return self.state_dir / self.name

    @property
    def query_name(self) -> str:
        """The Spark query name. Same-named jobs with separate state can share a session."""
        return f"{self.name}-{zlib.crc32(self.home.uri.encode()):08x}"

    @property
    def sources(self) -> list[Topic]:
        return list(self._fields_with("source").values())

    def read(self, topic: Topic) -> DataFrame:
        """Stream a topic, reporting its row count as an observed metric under the topic name."""
        limit = None if self.takes_whole_backlog else self.fetch_limit
        return topic.read_stream(limit).observe(topic.name, count("*").alias("rows"))

    def show(self, batch_df: DataFrame, batch_no: int) -> None:
        """Print a batch."""
        title = f"{self.name}, batch {batch_no}"
        if self.console_rows is None:
            print_rows(batch_df, title)
        elif self.console_rows:
            preview_rows(batch_df, title, self.console_rows)

    def store_and_show(self, sink_writer: BatchWriter) -> BatchWriter:
        """Add console output to ``sink_writer``. If printing is disabled, no caching is needed."""
        return (
            sink_writer if self.console_rows == 0 else fan_out(sink_writer, self.show)
        )

    def with_table(
        self,
        stream_df: DataFrame,
        state_table: MergedTable,
        process_batch: Callable[[DataFrame, int], DataFrame],
        *,
        preload: bool = True,
    ) -> DataStreamWriter:
        """Build a stream writer that keeps its state in ``state_table``.

        ``process_batch`` writes a batch's outputs and returns the state updates. These are merged
        last, so a replayed batch either sees the state unchanged or is known to be complete.

        Spark counts every scan of a batch as input, so the batch is cached before processing. If
        ``preload`` is false, ``process_batch`` must start with one full scan that caches the batch
        or materializes the data it needs. The batch is unpersisted here in either case.
        """

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            try:
                if state_table.has_batch(batch_no):
                    # Run an action so that Spark reports the batch's input, even on a replay.
                    batch_df.count()
                else:
                    if preload:
                        batch_df.persist().count()
                    state_table.merge(process_batch(batch_df, batch_no), batch_no)
                self.note(batch_no, kind="size", state_bytes=state_table.size())
            finally:
                batch_df.unpersist()

        return stream_df.writeStream.foreachBatch(write_batch)

    def note(self, batch_no: int, kind: str = "rows", **metrics: int | None) -> None:
        """Save batch metrics that Spark cannot measure. The first write for each ``kind`` wins."""
        (self.home / "figures" / f"{batch_no}-{kind}.json").publish_text(
            json.dumps(metrics)
        )

    def figures(self, batch_no: int) -> dict[str, int | None]:
        """Return the custom metrics saved for a batch."""
        paths = (
            self.home / "figures" / f"{batch_no}-{kind}.json"
            for kind in ("rows", "size")
        )
        return dict(
            ChainMap(*(json.loads(path.read_text()) for path in paths if path.exists()))
        )

    def claim(self) -> None:
        """Bind the job name to this definition and its output directories to this state, or raise.

        Output is stored by batch number. Another job, or this job with fresh state, would find its
        batch numbers already present in a reused directory and skip those batches as replays.
        """
        if not self.home.exists():
            # Fail on a mistyped source before the definition is registered under this name.
            for topic in self.sources:
                topic.read_stream()
        parameters = self._fields_with("source", "sink", "fixed")
        definition = json.dumps(
            {"job": type(self).__name__, **parameters}, default=_describe
        )
        saved_definition = (self.home / "definition.json").publish_text(definition)
        if saved_definition != definition:
            raise JobConflict(
                f"the name {self.name!r} belongs to a different job: {saved_definition}"
            )
        self.check_sources()
        state_id = (self.home / "state_id").publish_text(uuid.uuid4().hex)
        for sink in self._fields_with("sink").values():
            output_dir = sink.folder if isinstance(sink, FolderTopic) else sink
            if isinstance(output_dir, ClusterPath):
                _claim_folder(output_dir, f"{self.name} {state_id}")

    def check_sources(self) -> None:
        """Raise if a batch job has overwritten a source since this job first started."""
        versions_path = self.home / "source_versions.json"
        if not versions_path.exists():
            versions_path.publish_text(
                json.dumps([topic.version() for topic in self.sources])
            )
        for topic, version in zip(self.sources, json.loads(versions_path.read_text())):
            if version and topic.version() != version:
                raise JobConflict(
                    f"{topic.address} has been replaced, so the state of {self.name!r} describes "
                    "records that are gone; start the job under a new name"
                )

    def _fields_with(self, *roles: str) -> dict[str, Any]:
        field_names = (
            job_field.name
            for job_field in fields(self)
            if job_field.metadata.get("role") in roles
        )
        return {name: getattr(self, name) for name in field_names}


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """Cache each batch and pass it to all ``writers`` in order. Empty batches are skipped.

    Spark commits a batch only after the last writer returns. A failure before then causes a replay,
    which is ignored by any writer that has already stored the batch.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            # count() also evaluates every partition, which stateful operators need even on a replay.
            if batch_df.count():
                for writer in writers:
                    writer(batch_df, batch_no)
        finally:
            batch_df.unpersist()

    return write_batch


def make_topic_writer(
    topic: Topic, to_records: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Return a writer that converts each batch to raw records and appends them to ``topic``."""
    return lambda batch_df, batch_no: topic.append(to_records(batch_df), batch_no)


def _describe(value: Any) -> str:
    if isinstance(value, Topic):
        return value.address
    if isinstance(value, Codec):
        return _normalize_expression(value.encode("value"))
    if callable(value):
        return _normalize_expression(value(col("left"), col("right")))
    return value.uri if isinstance(value, ClusterPath) else str(value)


def _normalize_expression(column: Column) -> str:
    """Return the expression as a string, without the process-specific lambda variable suffixes."""
    return re.sub(r"\b([xyz])_\d+", r"\1", str(column))


def _claim_folder(output_dir: ClusterPath, owner: str) -> None:
    marker = output_dir / "_owner"
    has_unowned_data = not marker.exists() and output_dir.visible_names()
    if has_unowned_data or marker.publish_text(owner) != owner:
        raise JobConflict(
            f"{output_dir} holds the output of another job, or of earlier state"
        )
