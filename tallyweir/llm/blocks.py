"""Partition a corpus into blocks of a few megabytes that can look up corpus-wide values by key.

Deduplication needs a value for every word or window of every text, such as its frequency. A table
of those values is as large as the corpus, so it cannot be broadcast, and a join would shuffle one
Spark row per word. Instead, the key space is range-partitioned into as many shards as there are
blocks. Each block sends each shard one request row of packed keys and receives one response row.
A block requests each key once, however often it contains it, so hot keys do not skew the shards.
When there are so many blocks that each request would hold only a few keys, requests are routed
through relays, each of which batches the keys from a group of blocks for a group of shards.

The texts are shuffled once, and every pass reuses that shuffle. Blocks and responses depend only on
the content of the rows, so Spark can recompute any of them after losing an executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyweir.llm.arrays import TextBuffer, run_starts
from tallyweir.session import SHUFFLE_PARTITIONS, Setting

BLOCK_BYTES = Setting("spark.tallyweir.llm.blockBytes", 4 * 2**20)
MAX_DIRECT_BLOCKS = Setting("spark.tallyweir.llm.maxDirectBlocks", 2**15)
BYTES_PER_ROW = 32
BLOCKS_PER_CORE = 3
MAX_CELLS = 2**32
MAX_BLOCKS_PER_TASK = 16

MESSAGE_SCHEMA = "block int, shard int, size int, payload binary"


class Block(NamedTuple):
    """The rows of one block, sorted by id and text with null ids last."""

    number: int
    rows: pa.Table

    @property
    def texts(self) -> TextBuffer:
        return TextBuffer.of(self.rows["text"])

    @property
    def ids(self) -> np.ndarray:
        """Each row's ``doc_id``, with nulls replaced by 0."""
        return self.rows["doc_id"].fill_null(0).to_numpy()

    @property
    def has_id(self) -> np.ndarray:
        return self.rows["doc_id"].is_valid().to_numpy()


class ShardLookup(NamedTuple):
    """Specification of a lookup that blocks run against shards.

    A query is a 64-bit hash plus one value for each of ``value_types``. A shard buckets each hash
    into one of its ``cells`` cells and calls ``answer(cell, *values)`` on all its queries at once,
    where ``cell`` is a dense, zero-based index of the occupied cells.
    """

    cells: int
    value_types: tuple[type, ...]
    answer: Callable[..., np.ndarray]
    answer_type: type


class LookupResponses(NamedTuple):
    """The shards' responses to a :class:`ShardLookup`, partitioned by requesting block."""

    parcels: DataFrame
    answer_type: type


class DocumentBlocks:
    """``doc_id`` and ``text`` partitioned into blocks, with ``carry`` columns in ``carried``."""

    def __init__(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> None:
        spark = docs.sparkSession
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + BYTES_PER_ROW
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        self.block_bytes = BLOCK_BYTES.get(spark)
        self.count = max(
            math.ceil(total_bytes / self.block_bytes),
            BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        self.tasks = max(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), self.count // MAX_BLOCKS_PER_TASK
        )
        doc_id = col("doc_id").cast("long")
        row_hash = xxhash64(coalesce(doc_id, xxhash64("text")))
        self.rows = docs.select(
            pmod(row_hash, lit(self.count)).cast("int").alias("block"),
            doc_id.alias("doc_id"),
            col("text").cast("binary").alias("text"),
            struct(*(docs[f"`{name.replace('`', '``')}`"] for name in carry)).alias(
                "carried"
            ),
        ).repartition(self.tasks, "block")
        self._as_block = partial(
            _as_block, to_arrow_type(self.rows.schema["carried"].dataType)
        )

    def cells(self, cells_per_byte: float) -> int:
        """Return the number of cells per shard, given ``cells_per_byte`` for the whole corpus."""
        return min(math.ceil(cells_per_byte * self.block_bytes), MAX_CELLS)

    def carrying(self, fields: str) -> StructType:
        """Return a schema with the ``carried`` column followed by ``fields``."""
        return StructType([self.rows.schema["carried"], *StructType.fromDDL(fields)])

    def look_up(
        self,
        lookup: ShardLookup,
        query_func: Callable[..., tuple],
        *responses: LookupResponses,
    ) -> LookupResponses:
        """Query the shards with the hashes and values from ``query_func(block, *responses)``.

        The hashes must be in ascending order.
        """
        is_direct = self.count <= MAX_DIRECT_BLOCKS.get(self.rows.sparkSession)
        group_size = 1 if is_direct else math.isqrt(self.count) + 1
        packer = _MessagePacker(
            group_size * lookup.cells, lookup.value_types, lookup.answer_type
        )
        hashes_per_cell = np.uint64(2**64 // (self.count * lookup.cells) + 1)

        def build_requests(block: Block, *results: np.ndarray) -> pa.Table:
            hashes, *values = query_func(block, *results)
            return packer.ask(
                block.number, (hashes // hashes_per_cell).view(np.int64), values
            )

        requests = self.map(build_requests, MESSAGE_SCHEMA, *responses)
        replies = (
            self._answer(requests, lookup)
            if is_direct
            else self._relay(requests, lookup, packer)
        )
        return LookupResponses(
            replies.repartition(self.tasks, "block"), lookup.answer_type
        )

    def map(
        self, func: Callable, schema: StructType | str, *responses: LookupResponses
    ) -> DataFrame:
        """Apply ``func(block, *responses)`` to each block, unpacking responses in query order."""
        if not responses:
            as_block = self._as_block
            groups = self.rows.groupBy("block")
            return groups.applyInArrow(lambda rows: func(as_block(rows)), schema)
        dtypes = [response.answer_type for response in responses]
        tagged = [
            response.parcels.withColumn("tag", lit(i))
            for i, response in enumerate(responses)
        ]

        def apply_with_responses(block: Block, messages: pa.Table) -> pa.Table:
            by_tag = (
                messages.filter(pc.equal(messages["tag"], tag))
                for tag in range(len(dtypes))
            )
            return func(block, *map(_unpack_responses, by_tag, dtypes))

        return self.map_with(
            reduce(DataFrame.union, tagged), apply_with_responses, schema
        )

    def map_with(
        self, other: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func(block, other_rows)`` per group."""
        as_block = self._as_block
        cogrouped = self.rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(as_block(rows), other_rows), schema
        )

    def _answer(self, requests: DataFrame, lookup: ShardLookup) -> DataFrame:
        packer = _MessagePacker(lookup.cells, lookup.value_types, lookup.answer_type)

        def handle_requests(messages: pa.Table) -> pa.Table:
            cells, *values = packer.open(messages)
            cell_indices = np.unique(cells, return_inverse=True)[1]
            return packer.reply(messages, lookup.answer(cell_indices, *values))

        return (
            requests.repartition(self.tasks, "shard")
            .groupBy("shard")
            .applyInArrow(handle_requests, MESSAGE_SCHEMA)
        )

    def _relay(
        self, requests: DataFrame, lookup: ShardLookup, packer: _MessagePacker
    ) -> DataFrame:
        """Resolve requests to shard groups via relays, which query the shards as blocks do."""
        group_size = packer.cells // lookup.cells
        shard_packer = packer._replace(cells=lookup.cells)

        def forward_requests(messages: pa.Table) -> pa.Table:
            cells, *values = packer.open(messages.sort_by("block"))
            order = np.argsort(cells, kind="stable")
            cells = (
                cells[order].astype(np.int64)
                + messages["shard"][0].as_py() * packer.cells
            )
            return shard_packer.ask(
                messages["relay"][0].as_py(),
                cells,
                [column[order] for column in values],
            )

        def route_responses(messages: pa.Table, replies: pa.Table) -> pa.Table:
            messages = messages.sort_by("block")
            order = np.argsort(packer.open(messages)[0], kind="stable")
            results = np.empty(len(order), lookup.answer_type)
            results[order] = _unpack_responses(replies, lookup.answer_type)
            return packer.reply(messages.drop_columns("relay"), results)

        relay_id = col("block") - col("block") % group_size + col("shard")
        relays = (
            requests.withColumn("relay", relay_id)
            .repartition(self.tasks, "relay")
            .groupBy("relay")
        )
        replies = self._answer(
            relays.applyInArrow(forward_requests, MESSAGE_SCHEMA), lookup
        )
        return relays.cogroup(replies.groupBy("block")).applyInArrow(
            route_responses, MESSAGE_SCHEMA
        )


def _as_block(carried_type: pa.DataType, rows: pa.Table) -> Block:
    # Spark passes timestamps in the session time zone but requires UTC in the returned data.
    rows = rows.drop_columns("carried").append_column(
        "carried", rows["carried"].cast(carried_type)
    )
    sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return Block(rows["block"][0].as_py(), sorted_rows)


class _MessagePacker(NamedTuple):
    """Packs messages for receivers that each own ``cells`` cells. Cell ids are delta-encoded."""

    cells: int
    value_types: tuple[type, ...]
    answer_type: type

    @property
    def _types(self) -> tuple[type, ...]:
        return np.min_scalar_type(self.cells - 1).type, *self.value_types

    def ask(
        self, sender: int, cells: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build one request per receiver that owns any of ``cells``, which must be ascending."""
        receivers = cells // self.cells
        starts = run_starts(receivers)
        deltas = np.diff(cells, prepend=0)
        sizes = np.diff(starts, append=len(cells))
        deltas[starts] = cells[starts] % self.cells
        columns = [
            column.astype(dtype)
            for column, dtype in zip([deltas, *values], self._types)
        ]
        return pa.table(
            {
                "block": np.full(len(sizes), sender, np.int32),
                "shard": receivers[starts].astype(np.int32),
                "size": sizes.astype(np.int32),
                "payload": _pack_payloads(columns, sizes),
            }
        )

    def open(self, messages: pa.Table) -> list[np.ndarray]:
        """Unpack requests into cell ids, relative to the receiver's first cell, and values."""
        deltas, *values = _unpack_payloads(messages["payload"], self._types)
        sizes = messages["size"].to_numpy()
        # The cumulative sum may overflow, but the subtraction wraps back to the correct value.
        totals = np.cumsum(deltas, dtype=deltas.dtype)
        starts = np.cumsum(sizes) - sizes
        return [totals - np.repeat(totals[starts] - deltas[starts], sizes), *values]

    def reply(self, messages: pa.Table, results: np.ndarray) -> pa.Table:
        """Build responses by replacing the request payloads with ``results``."""
        payload = _pack_payloads(
            [results.astype(self.answer_type)], messages["size"].to_numpy()
        )
        return messages.drop_columns("payload").append_column("payload", payload)


def _unpack_responses(replies: pa.Table, answer_type: type) -> np.ndarray:
    return _unpack_payloads(replies.sort_by("shard")["payload"], [answer_type])[0]


def _pack_payloads(columns: Sequence[np.ndarray], sizes: np.ndarray) -> pa.Array:
    """Split columns into payloads, stored as byte planes so zeros compress well in the shuffle."""
    by_column = (
        column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns
    )
    planes = np.array([plane for column_planes in by_column for plane in column_planes])
    ends = np.cumsum(sizes)
    payloads = [
        planes[:, start:end].ravel().tobytes() for start, end in zip(ends - sizes, ends)
    ]
    return pa.array(payloads, pa.binary())


def _unpack_payloads(
    payloads: pa.ChunkedArray, dtypes: Sequence[type]
) -> list[np.ndarray]:
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    parts = [
        np.frombuffer(payload, np.uint8).reshape(ends[-1], -1)
        for payload in payloads.to_pylist()
    ]
    planes = np.hstack([np.empty((ends[-1], 0), np.uint8), *parts])
    return [
        np.column_stack(list(column_planes)).view(dtype).ravel()
        for column_planes, dtype in zip(np.split(planes, ends[:-1]), dtypes)
    ]
