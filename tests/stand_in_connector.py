"""A fake of Spark's Kafka connector that mirrors its columns and options without a broker.

Produced records are stored in the directory set by the ``folder`` option, one file per task.
"""

import json
import pickle
import time
import zlib
from collections import Counter
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

NUM_PARTITIONS = 3
WRITABLE_COLUMNS = {"key", "value", "partition", "timestamp", "headers"}


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "stand_in_broker"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        Path(self.options["folder"], "options.json").write_text(
            json.dumps(dict(self.options))
        )
        return FakeKafkaReader(self.options)

    def streamReader(self, schema):
        Path(self.options["folder"], "options.json").write_text(
            json.dumps(dict(self.options))
        )
        return FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        assert set(schema.names) <= WRITABLE_COLUMNS and not overwrite
        return FakeKafkaWriter(self.options)


class FakeKafkaClient:
    def __init__(self, options):
        self.folder = Path(options["folder"])
        self.topics = (options.get("subscribe") or options["topic"]).split(",")

    def log(self) -> list[tuple]:
        records, end_offsets = [], Counter()
        for path in sorted(self.folder.glob("*.sent")):
            topic, rows = pickle.loads(path.read_bytes())
            for row in rows if topic in self.topics else ():
                partition = row.get(
                    "partition", zlib.crc32(row["key"] or b"") % NUM_PARTITIONS
                )
                position = topic, partition, end_offsets[topic, partition]
                end_offsets[topic, partition] += 1
                metadata = row["timestamp"], row.get("headers")
                records.append((row["key"], row["value"], *position, *metadata))
        return records


class FakeKafkaWriter(FakeKafkaClient, DataSourceWriter):
    def write(self, iterator):
        batch = self.topics[0], [row.asDict(recursive=True) for row in iterator]
        (self.folder / f"{time.time_ns()}.sent").write_bytes(pickle.dumps(batch))
        return WriterCommitMessage()


class FakeKafkaReader(FakeKafkaClient, DataSourceReader):
    def read(self, partition):
        return iter(self.log())


class FakeKafkaStreamReader(FakeKafkaClient, DataSourceStreamReader):
    def initialOffset(self):
        return {"read": 0}

    def latestOffset(self):
        return {"read": len(self.log())}

    def partitions(self, start, end):
        return [InputPartition(slice(start["read"], end["read"]))]

    def read(self, partition):
        return iter(self.log()[partition.value])
