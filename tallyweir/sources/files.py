"""Hadoop file system paths and atomic writes.

Output is never overwritten. It is written to a hidden staging path and renamed into place, so
readers never see a partial write. Like Spark's own checkpoints, this requires a file system with
atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ClusterPath:
    """A file or directory on any file system supported by the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, normalized so that equivalent paths compare equal."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> ClusterPath:
        return ClusterPath(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def visible_names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> str:
        """Atomically write a small file if it does not exist, then return the stored contents."""
        if not self.exists():
            staging_path = self._draft()
            stream = self._file_system.create(staging_path._hadoop_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self._adopt(staging_path)
        return self.read_text()

    def publish_rows(self, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Atomically write ``df`` as Parquet unless the path exists. Return True if written."""
        if self.exists():
            return False
        staging_path = self._draft()
        df.write.partitionBy(*partition_by).parquet(staging_path.path)
        self._adopt(staging_path)
        return True

    def move_to(self, target: ClusterPath) -> None:
        """Atomically move this fully written directory to ``target``, which must not exist."""
        self._file_system.mkdirs(target.parent._hadoop_path)
        target._adopt(self)

    def _draft(self) -> ClusterPath:
        return self.parent / f"_draft-{uuid.uuid4().hex}"

    def _adopt(self, source: ClusterPath) -> None:
        # Renaming onto an existing directory moves the source inside it instead of failing.
        renamed = self._file_system.rename(source._hadoop_path, self._hadoop_path)
        if not renamed or (not self.is_file() and (self / source.name).exists()):
            raise OSError(f"could not publish {self}; is another job writing to it?")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class FolderPublisher:
    """Writes and tracks Parquet directories, so that it only ever deletes its own output."""

    def __init__(self) -> None:
        self._made: dict[str, ClusterPath] = {}

    def __len__(self) -> int:
        return len(self._made)

    def publish(
        self, path: ClusterPath, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        if path.publish_rows(df, partition_by):
            self._made[path.name] = path

    def withdraw(self, name: str) -> None:
        if path := self._made.pop(name, None):
            path._file_system.delete(path._hadoop_path, True)
