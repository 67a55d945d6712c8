"""Remove word sequences that also occur in an earlier document, using a count-min prefilter.

1. Each block of the corpus counts its word windows in a count-min sketch. The sketch width grows
   with the corpus, so a block stores only its nonzero counters, and the per-block sketches are
   merged by hash range, never on a single node.
2. A window's estimated count is the minimum of its merged counters. The sketch never undercounts,
   so windows with an estimate of one are guaranteed unique. Only the remaining candidates are
   grouped exactly, by a fingerprint of at least 96 bits, to find the first document of each.
3. Each block removes the windows that first occur in an earlier document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.llm import arrays
from tallyweir.llm.arrays import SPANS_TYPE, Words
from tallyweir.llm.blocks import MAX_CELLS, Block, DocumentBlocks, ShardLookup

WINDOW_WORDS = 50
SKETCH_DEPTH = 2
COUNTERS_PER_BYTE = 4

# Counters saturate at this value, since they only need to distinguish unique from repeated.
MIN_REPEAT_COUNT = 2


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    sketch_depth: int = SKETCH_DEPTH,
    counters_per_byte: float = COUNTERS_PER_BYTE,
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. A window is
    ``window_words`` consecutive words. Windows are matched against the original input. A removed
    span includes its trailing whitespace, and all other bytes are preserved. The sketch dimensions
    affect only performance.

    Returns one row per input row, with its other columns plus ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive), which overwrite
    existing columns of those names. A null text has no words and stays null. Rows with equal ids
    are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if min(window_words, sketch_depth, counters_per_byte) <= 0:
        raise ValueError("the window and the sketch's depth and width must be positive")
    output_columns = ("text", "n_words", "n_removed", "removed_spans")
    blocks = DocumentBlocks(docs, carry=docs.drop(*output_columns).columns)

    def build_windows(block: Block) -> _BlockWindows:
        return _BlockWindows(block, window_words, sketch_depth)

    counters = blocks.look_up(
        ShardLookup(
            blocks.cells(counters_per_byte), (np.uint8,), _merge_counters, np.uint8
        ),
        lambda block: build_windows(block).sketch(),
    )
    duplicate_flags = blocks.look_up(
        ShardLookup(MAX_CELLS, (np.uint64, np.int64), _has_earlier_document, np.bool_),
        lambda block, merged_counts: build_windows(block).suspects(merged_counts),
        counters,
    )
    deduplicated = blocks.map(
        lambda block, *lookup_results: build_windows(block).cut(*lookup_results),
        blocks.carrying(
            f"text binary, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
        ),
        counters,
        duplicate_flags,
    )
    return deduplicated.select("carried.*", *output_columns).withColumn(
        "text", col("text").cast("string")
    )


def _merge_counters(cell: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount(cell, counts), MIN_REPEAT_COUNT)[cell]


def _has_earlier_document(
    cell: np.ndarray, check: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    group_ids = _dense_rank_pairs(cell, check)
    return arrays.min_by_group(group_ids, doc_id)[group_ids] < doc_id


def _dense_rank_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each pair, in ascending order."""
    major, minor = (np.unique(part, return_inverse=True)[1] for part in (major, minor))
    return np.unique(major << 32 | minor, return_inverse=True)[1]


class _BlockWindows:
    """The word windows of one block, with the per-block step of each of the three passes."""

    def __init__(self, block: Block, width: int, depth: int) -> None:
        self.block, self.width = block, width
        self.words = Words(block.texts)
        window_counts = np.maximum(self.words.counts - width + 1, 0) * block.has_id
        self.starts = arrays.concat_ranges(self.words.bounds[:-1], window_counts)
        self.doc_ids = np.repeat(block.ids, window_counts)
        self.hashes = arrays.rolling_reduce(self.words.hashes(), width)[self.starts]
        # Each sketch row uses its own hash function and a disjoint slice of the hash range.
        row_width = (2**64 - 1) // depth
        self.sketch_rows = [
            arrays.mix_hash64(self.hashes + np.uint64(row)) // depth
            + np.uint64(row * row_width)
            for row in range(depth)
        ]

    def sketch(self) -> tuple[np.ndarray, np.ndarray]:
        """Return this block's sparse sketch: counter positions and their capped window counts."""
        positions = np.concatenate([np.sort(row) for row in self.sketch_rows])
        first_indices = arrays.run_starts(positions)
        return positions[first_indices], np.minimum(
            np.diff(first_indices, append=len(positions)), MIN_REPEAT_COUNT
        )

    def suspects(self, merged_counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each candidate duplicate's fingerprint and its first ``doc_id`` in this block."""
        candidates, check_hashes, _, first_indices = self._group_suspects(merged_counts)
        return (
            self.hashes[candidates[first_indices]],
            check_hashes[first_indices],
            self.doc_ids[candidates[first_indices]],
        )

    def cut(
        self, merged_counts: np.ndarray, is_cross_block_duplicate: np.ndarray
    ) -> pa.Table:
        """Return the block's rows, removing windows found in an earlier document of any block."""
        candidates, _, group_ids, first_indices = self._group_suspects(merged_counts)
        doc_ids = self.doc_ids[candidates]
        is_duplicate = is_cross_block_duplicate[group_ids] | (
            doc_ids > doc_ids[first_indices][group_ids]
        )
        words = self.words
        texts = self.block.texts
        rows = self.block.rows
        starts = self.starts[candidates[is_duplicate]]
        starts, ends = arrays.merge_spans(starts, starts + self.width, words.bounds)
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        next_word_starts = np.append(words.starts, len(texts.data))[ends]
        cleaned = texts.without(
            words.starts[starts],
            np.minimum(next_word_starts, texts.bounds[row_indices + 1]),
        )
        return pa.table(
            {
                "carried": rows["carried"],
                "text": pc.if_else(
                    rows["text"].is_valid(), cleaned.column().cast(pa.binary()), None
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(row_indices, ends - starts, len(rows)).astype(
                    np.int64
                ),
                "removed_spans": arrays.split_spans_by_text(starts, ends, words.bounds),
            }
        )

    def _group_suspects(self, merged_counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return candidate windows, their check hashes and group ids, and each group's first index."""
        candidates = np.arange(len(self.starts))
        for row in self.sketch_rows:
            positions = arrays.sorted_unique(row)
            repeated = positions[merged_counts[: len(positions)] == MIN_REPEAT_COUNT]
            merged_counts = merged_counts[len(positions) :]
            candidates = candidates[
                np.asarray(pc.is_in(row[candidates], pa.array(repeated)))
            ]
        check_hashes = arrays.rolling_reduce(self.words.hashes(seed=1), self.width)[
            self.starts[candidates]
        ]
        group_ids = _dense_rank_pairs(self.hashes[candidates], check_hashes)
        return (
            candidates,
            check_hashes,
            group_ids,
            arrays.min_by_group(group_ids, np.arange(len(group_ids))),
        )
