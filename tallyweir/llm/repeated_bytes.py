"""Remove byte substrings that also occur in an earlier document, using sharded suffix arrays.

A corpus-wide suffix array does not fit in memory, so the corpus is split into fragments such that
identical windows of the minimum length are always assigned to the same small shard:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of about half its length.
   Identical windows share an anchor, so a window whose anchor is in only one document is unique.
2. All other anchors are sharded by the set of locations where they occur. That set is constant along
   a duplicated passage, so the passage is shuffled as one fragment rather than window by window.
   Windows with a hot anchor, too frequent for one shard, are distributed by their own hashes.
3. Each shard builds the Burrows-Wheeler transform of its distinct fragments and expands intervals
   up to the minimum length to find the earliest document containing each window.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyweir.llm import arrays
from tallyweir.llm.arrays import SPANS_TYPE, TextBuffer
from tallyweir.llm.blocks import Block, DocumentBlocks, ShardLookup
from tallyweir.llm.burrows_wheeler import substring_class_ids

MIN_BYTES = 50
HOT_ANCHOR_DOCS = 50_000
SHARDS_PER_BLOCK = 4
CELLS_PER_BYTE = 256

# Long texts are hashed, and their duplicates assigned to shards, in segments of this many bytes.
SEGMENT_BYTES = 2**15

# Sentinel shard ids for single-document anchors and hot anchors. Real shard ids start at 2.
UNIQUE, CROWDED = 0, 1

FRAGMENT_SCHEMA = (
    "shard bigint, block int, start bigint, end bigint, doc_id bigint, piece binary"
)
REMOVAL_SPAN_SCHEMA = "block int, start bigint, end bigint"
RESULT_SCHEMA = (
    f"kept binary, n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, crowded_docs: int = HOT_ANCHOR_DOCS
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs in a document with a smaller ``doc_id``.

    Texts are treated as UTF-8. Substrings never cross documents, may overlap, and are matched against
    the original input. Bytes are compared, not hashes, so the result is exact. ``crowded_docs`` is
    the hot-anchor threshold and only affects how the work is partitioned.

    Each row is returned once with its other columns. ``text`` is replaced by ``kept`` (binary,
    since a removal may split a character), ``n_bytes`` (before removal), ``n_removed`` and
    ``removed_spans`` (maximal, zero-based, end-exclusive byte ranges), which overwrite existing columns
    of those names. A null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and a row with a null id neither loses bytes nor causes removals elsewhere.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    result_cols = ("kept", "n_bytes", "n_removed", "removed_spans")
    blocks = DocumentBlocks(docs, carry=docs.drop("text", *result_cols).columns)
    shards = SHARDS_PER_BLOCK * blocks.count
    choose_shard = partial(_choose_shard, shards, crowded_docs)
    anchor_stats_dtypes = np.uint32, np.uint32, np.uint16
    anchor_shards = blocks.look_up(
        ShardLookup(
            blocks.cells(CELLS_PER_BYTE), anchor_stats_dtypes, choose_shard, np.uint32
        ),
        lambda block: _AnchorRuns(block, min_bytes).census(),
    )
    removal_spans = (
        blocks.map(
            lambda block, shard_ids: _AnchorRuns(block, min_bytes).pieces(
                shard_ids, shards
            ),
            FRAGMENT_SCHEMA,
            anchor_shards,
        )
        .repartition(blocks.tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda fragments: _find_removal_spans(fragments, min_bytes),
            REMOVAL_SPAN_SCHEMA,
        )
    )
    return blocks.map_with(
        removal_spans, _remove_spans, blocks.carrying(RESULT_SCHEMA)
    ).select("carried.*", *result_cols)


def _choose_shard(
    shards: int,
    crowded_docs: int,
    cell: np.ndarray,
    block: np.ndarray,
    docs: np.ndarray,
    stretch: np.ndarray,
) -> np.ndarray:
    doc_counts = np.bincount(cell, docs)
    location_hashes = np.zeros(len(doc_counts), np.uint64)
    np.add.at(location_hashes, cell, arrays.mix_hash64(block) * docs + stretch)
    shard_ids = 2 + arrays.mix_hash64(location_hashes) % np.uint64(shards)
    shard_ids[doc_counts > crowded_docs] = CROWDED
    shard_ids[doc_counts == 1] = UNIQUE
    return shard_ids[cell]


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of every window of ``width`` bytes."""
    ngram_size = (width + 1) // 2
    if ngram_size < 8:
        hashes = arrays.rolling_reduce(arrays.mix_hash64(data), ngram_size)
    else:
        eight_grams = np.ndarray(len(data) - 7, np.uint64, data, strides=1).copy()
        hashes = arrays.rolling_reduce(eight_grams, ngram_size, span=8)
    return arrays.rolling_reduce(hashes, width - ngram_size + 1, np.minimum)


class _AnchorRuns:
    """The windows of one block, grouped into consecutive runs with the same text and anchor."""

    def __init__(self, block: Block, width: int) -> None:
        self.block = block
        self.width = width
        self.texts = block.texts
        data, bounds = self.texts
        run_offsets = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(data) - width + 1, SEGMENT_BYTES):
            segment_anchors = _compute_anchors(
                data[offset : offset + SEGMENT_BYTES + width - 1], width
            )
            run_starts = arrays.run_starts(segment_anchors)
            run_offsets.append(offset + run_starts)
            anchors.append(segment_anchors[run_starts])
        run_offsets = np.concatenate(run_offsets)
        anchors = np.concatenate(anchors)

        window_ends = (
            bounds[:-1] + np.maximum(np.diff(bounds) - width + 1, 0) * block.has_id
        )
        run_bounds = arrays.sorted_unique(
            np.concatenate([run_offsets, bounds, window_ends])
        )
        rows = arrays.segment_ids(np.diff(np.searchsorted(run_bounds, bounds)))
        is_valid = run_bounds[:-1] < window_ends[rows]
        self.starts = run_bounds[:-1][is_valid]
        self.ends = run_bounds[1:][is_valid]
        self.rows = rows[is_valid]
        self.stretches = (self.starts - bounds[self.rows]) // SEGMENT_BYTES
        anchors = arrays.mix_hash64(
            anchors[np.searchsorted(run_offsets, self.starts, "right") - 1]
        )
        self.anchors, self.anchor_of = np.unique(anchors, return_inverse=True)

    def census(self) -> tuple[np.ndarray, ...]:
        """Return each anchor with the block number, and its document count and first segment in the block."""
        anchor_ids, _ = arrays.distinct_pairs(self.anchor_of, self.rows)
        first_segments = arrays.min_by_group(self.anchor_of, self.stretches)
        block_ids = np.full(len(self.anchors), self.block.number)
        return self.anchors, block_ids, np.bincount(anchor_ids), first_segments

    def pieces(self, anchor_shards: np.ndarray, shards: int) -> pa.Table:
        """Return the fragments that may contain a duplicate, each with its target shard.

        Duplicates of a fragment within the block are emitted as spans with no payload and spread
        across all shards, so that heavy duplication does not cause skew.
        """
        starts, ends, rows, shard_ids = self._spans(
            anchor_shards[self.anchor_of].astype(np.int64)
        )
        block_bytes = self.texts.data.tobytes()
        slices = map(slice, starts.tolist(), ends.tolist())
        encoded = pa.array(
            map(block_bytes.__getitem__, slices), pa.binary()
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_ids = self.block.ids[rows]
        is_first = doc_ids == arrays.min_by_group(codes, doc_ids)[codes]
        for index in np.flatnonzero(is_first & (shard_ids == CROWDED)):
            shard_ids[index] = (
                2
                + xxhash.xxh3_64_intdigest(block_bytes[starts[index] : ends[index]])
                % shards
            )

        def build_table(shard_ids, starts, ends, doc_ids, fragments) -> pa.Table:
            block_ids = np.full(len(starts), self.block.number, np.int32)
            column_names = ["shard", "block", "start", "end", "doc_id", "piece"]
            return pa.table(
                [shard_ids, block_ids, starts, ends, doc_ids, fragments], column_names
            )

        first_occurrences = [
            column[is_first] for column in (shard_ids, starts, ends, doc_ids)
        ]
        dup_starts, dup_ends = arrays.merge_spans(
            starts[~is_first], ends[~is_first], self.texts.bounds
        )
        null_columns = pa.nulls(len(dup_starts), pa.int64()), pa.nulls(
            len(dup_starts), pa.binary()
        )
        return pa.concat_tables(
            [
                build_table(
                    *first_occurrences, encoded.dictionary.take(codes[is_first])
                ),
                build_table(
                    2 + (dup_starts + self.block.number) % shards,
                    dup_starts,
                    dup_ends,
                    *null_columns,
                ),
            ]
        ).combine_chunks()

    def _spans(self, shard_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge adjacent runs with the same shard, and split hot-anchor runs into single windows."""
        part_counts = np.select(
            [shard_ids == UNIQUE, shard_ids == CROWDED], [0, self.ends - self.starts], 1
        )
        run_ids = arrays.segment_ids(part_counts)
        starts = arrays.concat_ranges(self.starts, part_counts)
        shard_ids = shard_ids[run_ids]
        rows = self.rows[run_ids]
        ends = np.where(shard_ids == CROWDED, starts + 1, self.ends[run_ids])
        is_start = shard_ids == CROWDED
        is_start[1:] |= starts[1:] != ends[:-1]
        for column in (shard_ids, rows, self.stretches[run_ids]):
            is_start[arrays.run_starts(column)] = True
        return (
            starts[is_start],
            ends[np.roll(is_start, -1)] + self.width - 1,
            rows[is_start],
            shard_ids[is_start],
        )


def _find_removal_spans(fragments: pa.Table, width: int) -> pa.Table:
    """Return the spans of one shard's fragments whose windows also occur in an earlier document."""
    span_cols = ["block", "start", "end"]
    known_duplicates = fragments.filter(fragments["piece"].is_null()).select(span_cols)
    fragments = fragments.filter(fragments["piece"].is_valid())
    if not len(fragments):
        return known_duplicates
    encoded = fragments["piece"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = fragments["doc_id"].to_numpy()
    first_doc_ids = arrays.min_by_group(codes, doc_ids)
    starts, ends, span_offsets = _find_repeated_spans(
        TextBuffer.of(encoded.dictionary), first_doc_ids, width
    )

    is_duplicate = doc_ids > first_doc_ids[codes]
    span_counts = np.where(is_duplicate, 0, np.diff(span_offsets)[codes])
    fragment_ids = arrays.segment_ids(span_counts)
    span_ids = arrays.concat_ranges(span_offsets[codes], span_counts)
    base_offsets = fragments["start"].to_numpy()[fragment_ids]
    spans = [
        fragments["block"].to_numpy()[fragment_ids],
        base_offsets + starts[span_ids],
        base_offsets + ends[span_ids],
    ]
    tables = [
        known_duplicates,
        fragments.filter(is_duplicate).select(span_cols),
        pa.table(spans, schema=known_duplicates.schema),
    ]
    return pa.concat_tables(tables).combine_chunks()


def _find_repeated_spans(
    fragments: TextBuffer, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return fragment-relative starts and ends of duplicate spans, and each fragment's first span index."""
    window_counts = np.diff(fragments.bounds) - width + 1
    window_starts = arrays.concat_ranges(fragments.bounds[:-1], window_counts)
    window_doc_ids = np.repeat(doc_ids, window_counts)
    class_ids = substring_class_ids(fragments.data, width)[window_starts]
    dup_starts = window_starts[
        arrays.min_by_group(class_ids, window_doc_ids)[class_ids] < window_doc_ids
    ]
    starts, ends = arrays.merge_spans(dup_starts, dup_starts + width, fragments.bounds)
    span_offsets = np.searchsorted(starts, fragments.bounds)
    base_offsets = np.repeat(fragments.bounds[:-1], np.diff(span_offsets))
    return starts - base_offsets, ends - base_offsets, span_offsets


def _remove_spans(block: Block, cuts: pa.Table) -> pa.Table:
    texts = block.texts
    spans = arrays.merge_spans(
        cuts["start"].to_numpy(), cuts["end"].to_numpy(), texts.bounds
    )
    deduplicated = texts.without(*spans)
    return pa.table(
        {
            "carried": block.rows["carried"],
            "kept": deduplicated.column().cast(pa.binary()),
            "n_bytes": np.diff(texts.bounds),
            "n_removed": np.diff(texts.bounds - deduplicated.bounds),
            "removed_spans": arrays.split_spans_by_text(*spans, texts.bounds),
        }
    )
