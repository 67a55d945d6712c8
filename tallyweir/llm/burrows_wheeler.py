"""Longest common prefix (LCP) lengths from a Burrows-Wheeler transform (BWT), up to a threshold.

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013). The text is treated as cyclic, so no byte value has
to be reserved as a sentinel.
"""

from __future__ import annotations

import numpy as np

from tallyweir.llm.arrays import concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of the cyclic ``text``, sorted by at least their next ``depth`` bytes.

    Backward search is exact for strings up to that length, regardless of how ties are broken.
    """
    rank = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        # Pack as many ranks as fit into one key, so each sort multiplies the sorted depth.
        ranks_per_key, key = 64 // rank_bits, rank.copy()
        for i in range(1, ranks_per_key):
            key <<= np.uint64(rank_bits)
            key |= np.roll(rank, -i * sorted_depth)
        order = np.argsort(key)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order
        key = key[order]
        rank[order[0]] = 0
        rank[order[1:]] = np.cumsum(key[1:] != key[:-1], dtype=np.uint64)
        rank_bits = max(8, int(rank[order[-1]]).bit_length())


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, capped at ``threshold``.

    Level ``n`` holds suffix intervals of strings of length ``n``. Each is extended backwards by
    every byte that precedes it. If an extension ends at a boundary whose LCP is still unset, the
    suffixes on either side share exactly ``n`` bytes. Only those extensions advance to the next
    level. Boundaries not reached below the threshold lie inside a repeat of at least that length.
    """
    size = len(bwt)
    backward_search = _BackwardSearch(bwt)
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        starts, ends = backward_search(starts, ends)
        is_unset = lcp[ends] == threshold
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(starts):
            break
        lcp[ends] = length
    return lcp[:size]


def substring_class_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Return an id per position. Ids match if and only if the next ``length`` bytes match."""
    suffix_array = build_suffix_array(text, length)
    class_ids = np.empty(len(text), np.int32)
    class_ids[suffix_array] = (
        np.cumsum(build_lcp_array(text[suffix_array - 1], length) < length) - 1
    )
    return class_ids


class _BackwardSearch:
    """Extends disjoint suffix intervals by each byte that occurs in their range of the BWT."""

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        order = np.argsort(bwt, kind="stable").astype(np.int32)
        is_same_byte = np.diff(bwt[order]) == 0
        self.last_to_first, self.previous, self.following = np.empty(
            (3, size), np.int32
        )
        self.last_to_first[order] = np.arange(size)
        self.previous[order] = np.append(-1, np.where(is_same_byte, order[:-1], -1))
        self.following[order] = np.append(np.where(is_same_byte, order[1:], size), size)

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # LF-mapping a byte's first and last occurrence in an interval gives the extension's bounds.
        sizes = ends - starts
        positions = concat_ranges(starts, sizes)
        first_positions = positions[self.previous[positions] < np.repeat(starts, sizes)]
        last_positions = positions[self.following[positions] >= np.repeat(ends, sizes)]
        return (
            np.sort(self.last_to_first[first_positions]),
            np.sort(self.last_to_first[last_positions]) + 1,
        )
