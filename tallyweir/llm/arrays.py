"""Vectorized helpers for executor-side code: hashing, ranges, byte buffers and tokenization."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Run chains of cheap operations on chunks of this many elements so they stay in the CPU cache.
CACHE_CHUNK_SIZE = 2**13

# Longer words are rare enough to be hashed individually.
SHORT_WORD_BYTES = 48
BYTE_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes."""
    return _combine_hashes(values.astype(np.uint64), GOLDEN_RATIO_64)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable = _combine_hashes,
    span: int = 1,
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` positions to one value, by default a hash.

    Each window combines two shorter, possibly overlapping windows, so the cost is logarithmic in
    the window size. ``span`` is the number of positions each input value already covers.
    """
    result = np.empty(max(len(values) - window_size + span, 0), values.dtype)
    for start in range(0, len(result), CACHE_CHUNK_SIZE):
        chunk = values[start : start + CACHE_CHUNK_SIZE + window_size - span]
        current_span = span
        while current_span < window_size:
            step = min(current_span, window_size - current_span)
            chunk = combine(chunk[:-step], chunk[step:])
            current_span = current_span + step
        result[start : start + CACHE_CHUNK_SIZE] = chunk
    return result


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values; much faster than ``np.unique`` when most are distinct."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of integers between 0 and 2**31."""
    packed = sorted_unique(first.astype(np.int64) << 32 | second)
    return packed >> 32, packed & 0xFFFFFFFF


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value in each group, given zero-based group ids."""
    minimums = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans, except across a boundary in ``bounds``."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    is_new_span[run_starts(np.searchsorted(bounds, starts, "right"))] = True
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into an Arrow list array with the given list sizes."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(*matrix.shape), matrix.ravel())


def split_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Group sorted spans by the texts that ``bounds`` delimits, using text-relative offsets."""
    span_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(np.diff(span_offsets), spans)


class TextBuffer(NamedTuple):
    """A contiguous buffer of byte strings: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def column(self) -> pa.Array:
        """Return the strings as an Arrow binary array, without copying."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a copy with sorted, disjoint spans removed. Each must lie within one string."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        bytes_removed = offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        return TextBuffer(self.data[keep_mask], self.bounds - bytes_removed)


class Words:
    """The words in a text buffer, split on ASCII whitespace.

    Text ``i`` has ``counts[i]`` words, starting at word index ``bounds[i]``. Word ``j`` is
    ``sizes[j]`` bytes long and starts at byte offset ``starts[j]``.
    """

    def __init__(self, texts: TextBuffer) -> None:
        self._data = data = texts.data
        self._in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(self._in_word > continues_word[:-1])
        self.sizes = (
            np.flatnonzero(self._in_word > continues_word[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = (
            TextBuffer(self._data[self._in_word], offsets(self.sizes))
            .column()
            .dictionary_encode()
        )
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds produce independent hashes."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=1)
        hashes = np.empty(len(self.starts), np.uint64)
        for start in range(0, len(hashes), CACHE_CHUNK_SIZE):
            chunk = slice(start, start + CACHE_CHUNK_SIZE)
            hashes[chunk] = _hash_word_prefixes(
                uint64_view, self.starts[chunk], self.sizes[chunk], seed
            )
        for word_index in np.flatnonzero(self.sizes > SHORT_WORD_BYTES):
            word_bytes = self._data[self.starts[word_index] :][: self.sizes[word_index]]
            hashes[word_index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes


def _hash_word_prefixes(
    uint64_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Hash the first ``SHORT_WORD_BYTES`` bytes of each word, in 8-byte blocks."""
    first_block = uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
    hashes = _combine_hashes(mix_hash64(sizes + (seed << 32)), first_block)
    for offset in range(8, min(sizes.max(), SHORT_WORD_BYTES), 8):
        active_indices = np.flatnonzero(sizes > offset)
        next_block = (
            uint64_view[starts[active_indices] + offset]
            & BYTE_PREFIX_MASKS[np.minimum(sizes[active_indices] - offset, 8)]
        )
        hashes[active_indices] = _combine_hashes(hashes[active_indices], next_block)
    return mix_hash64(hashes)
