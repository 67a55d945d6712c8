"""Tables stored as immutable, atomically written Parquet directories.

Writes are keyed by batch number and are idempotent: writing the same batch twice is a no-op, so
streaming micro-batches are safe to replay.

A table instance deletes its own parts ``RETAINED_BATCHES`` batches after they are superseded, so a
running job does not accumulate directories. It never deletes parts written by another run.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from tallyweir.operators.skew import prefilter_by_keys
from tallyweir.session import Setting
from tallyweir.sources.files import ClusterPath, FolderPublisher
from tallyweir.sources.schemas import build_schema

RETAINED_BATCHES = Setting("spark.tallyweir.keptBatches", 60)

BATCH_FOLDER = re.compile(r"batch_no=(\d+)")
PART_FOLDER = re.compile(r"batches-(\d+)-(\d+)")


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``batch_no=N`` partition per batch."""

    folder: ClusterPath
    schema: StructType

    def append(
        self, rows: DataFrame, batch_no: int, partition_by: Sequence[str] = ()
    ) -> None:
        (self.folder / f"batch_no={batch_no}").publish_rows(rows, partition_by)

    def next_batch_no(self) -> int:
        return max(
            (
                int(match[1]) + 1
                for match in _validate_folder_entries(self.folder, BATCH_FOLDER)
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_no`` partition column."""
        schema = build_schema(*self.schema, batch_no=LongType())
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)


class Part(NamedTuple):
    """A directory covering batches ``first`` through ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010d}-{self.last:010d}"


def current_parts(path: ClusterPath) -> list[Part]:
    """Return the parts that have not been superseded, oldest first."""
    return _split_current_and_superseded(path)[0]


def superseded_parts(path: ClusterPath, as_of: float = math.inf) -> list[Part]:
    """Return the parts that new readers no longer use as of batch ``as_of`` (default: latest)."""
    return _split_current_and_superseded(path, as_of)[1]


def _split_current_and_superseded(
    path: ClusterPath, as_of: float = math.inf
) -> tuple[list[Part], list[Part]]:
    matches = map(PART_FOLDER.fullmatch, path.visible_names())
    parts = [Part(int(match[1]), int(match[2])) for match in matches if match]
    parts = [part for part in parts if part.last <= as_of]
    current: list[Part] = []
    superseded: list[Part] = []
    for part in sorted(parts, key=lambda part: part.last, reverse=True):
        is_superseded = current and part.last >= current[-1].first
        (superseded if is_superseded else current).append(part)
    return current[::-1], superseded[::-1]


def _validate_folder_entries(path: ClusterPath, pattern: re.Pattern) -> list[re.Match]:
    """Validate directory entries against ``pattern`` before a write, and return the matches.

    Data in any other layout is rejected because the write would hide it from readers.
    """
    matches = [pattern.fullmatch(name) for name in path.visible_names()]
    if not all(matches):
        raise ValueError(f"{path} holds data that was written in another way")
    return matches


def _read_parts(
    path: ClusterPath, parts: Sequence[Part], schema: StructType | str
) -> DataFrame:
    reader = path.spark.read.schema(schema)
    return reader.parquet(*((path / part.name).path for part in parts))


@dataclass(frozen=True)
class _MultiPartTable:
    folder: ClusterPath
    schema: StructType | str
    _written: FolderPublisher = field(
        default_factory=FolderPublisher, init=False, repr=False, compare=False
    )

    def _publish(
        self, part: Part, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._written.publish(self.folder / part.name, rows, partition_by)
        retained_batches = RETAINED_BATCHES.get(self.folder.spark)
        if len(self._written) > retained_batches:
            for expired_part in superseded_parts(
                self.folder, part.last - retained_batches
            ):
                self._written.withdraw(expired_part.name)


@dataclass(frozen=True)
class VersionedTable(_MultiPartTable):
    """A table written as full snapshots. Readers see the latest complete version."""

    def replace(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` as the snapshot for ``batch_no`` (default: the next batch number)."""
        version = Part(0, self.next_batch_no() if batch_no is None else batch_no)
        self._publish(version, rows, partition_by)

    def next_batch_no(self) -> int:
        return max(
            (
                int(match[2]) + 1
                for match in _validate_folder_entries(self.folder, PART_FOLDER)
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read the latest version. The result is empty before the first write."""
        return _read_parts(self.folder, current_parts(self.folder), self.schema)


@dataclass(frozen=True)
class MergedTable(_MultiPartTable):
    """A merge-on-read table updated by batches of changes.

    ``combine`` reduces any union of change rows to one row per key, and must be associative. Each
    batch is written as a separate part, so merge cost scales with batch size rather than table
    size. Once there are ``max_parts`` parts, the small recent ones are compacted. A large part is
    rewritten only when the total size of the later parts reaches its own.

    Set ``precombined`` if the caller has already applied ``combine`` to each batch. Writes then
    reapply it only during compaction.
    """

    combine: Callable[[DataFrame], DataFrame]
    max_parts: int = 16
    precombined: bool = False

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been merged."""
        return any(part.last >= batch_no for part in current_parts(self.folder))

    def merge(self, changes_df: DataFrame, batch_no: int) -> None:
        """Atomically merge one batch of changes."""
        if self.has_batch(batch_no):
            return
        to_compact = self._parts_to_fold(current_parts(self.folder))
        if to_compact:
            changes_df = _read_parts(self.folder, to_compact, self.schema).unionByName(
                changes_df
            )
        if to_compact or not self.precombined:
            changes_df = self.combine(changes_df)
        part = Part(to_compact[0].first if to_compact else batch_no, batch_no)
        self._publish(part, changes_df)

    def read(self) -> DataFrame:
        """Return one row per key, with all committed batches applied."""
        parts = current_parts(self.folder)
        df = _read_parts(self.folder, parts, self.schema)
        return self.combine(df) if len(parts) > 1 else df

    def changes(self) -> DataFrame:
        """Read the stored change rows without applying ``combine``, avoiding its shuffle."""
        return _read_parts(self.folder, current_parts(self.folder), self.schema)

    def near(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter :meth:`changes` to the keys in ``keys_df``. May include false positives."""
        return (
            self.changes()
            if self.is_new()
            else prefilter_by_keys(self.changes(), keys_df, keys)
        )

    def is_new(self) -> bool:
        """Return True if no batch has been merged yet."""
        return not current_parts(self.folder)

    def size(self) -> int:
        """Return the total size in bytes of the current parts."""
        return sum(
            (self.folder / part.name).size() for part in current_parts(self.folder)
        )

    def _parts_to_fold(self, parts: list[Part]) -> list[Part]:
        if len(parts) < self.max_parts:
            return []
        sizes = [(self.folder / part.name).size() for part in parts]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[next(eligible_indices, len(parts) - 1) :]
