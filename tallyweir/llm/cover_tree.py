"""Cover tree construction and dual-tree similarity search for bounded sets of unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyweir.llm.arrays import offsets, concat_ranges

# Much larger than distance rounding error, so pairs at the threshold are never decided by a bound.
DISTANCE_TOLERANCE = 1e-6
MAX_LEVELS = 10
PAIRS_PER_STEP = 2**18


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


class Level(NamedTuple):
    """One tree level: each node's centre, covering radius and child offsets into the next level."""

    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class CoverTree(NamedTuple):
    """A cover tree stored by level, from a root covering all ``points`` to single-point leaves."""

    points: np.ndarray
    levels: list[Level]

    @classmethod
    def build(cls, points: np.ndarray, threshold: float) -> CoverTree:
        """Build a tree, halving the radius at each level down to a minimum set by ``threshold``.

        A node shares its centre with its first child. Trees built with the same threshold have
        the same number of levels.
        """
        radii = [
            2.0**-n
            for n in range(MAX_LEVELS)
            if 2.0**-n >= cosine_to_distance(threshold) / 2
        ]
        nodes, levels = [np.arange(len(points))], []
        for radius in [*radii, None, None]:
            children_by_node = [_split_node(points, node, radius) for node in nodes]
            covering_radii = [
                _distances_to_centre(points, node).max() if len(node) > 1 else 0.0
                for node in nodes
            ]
            centres = np.array([node[0] for node in nodes])
            levels.append(
                Level(
                    centres,
                    np.array(covering_radii),
                    offsets(list(map(len, children_by_node))),
                )
            )
            nodes = [child for children in children_by_node for child in children]
        return cls(points, levels)


def _distances_to_centre(points: np.ndarray, node: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points[node] @ points[node[0]]), 0))


def _split_node(
    points: np.ndarray, node: np.ndarray, radius: float | None
) -> list[np.ndarray]:
    """Greedily split a node into balls with centres over ``radius`` apart (singletons if None)."""
    if radius is None or len(node) == 1:
        return list(node[:, None])
    members = points[node]
    is_unassigned = np.ones(len(node), bool)
    children = []
    for centre in range(len(node)):
        if is_unassigned[centre]:
            in_ball = is_unassigned & (members @ members[centre] >= 1 - radius**2 / 2)
            is_unassigned &= ~in_ball
            children.append(node[in_ball])
    return children


def find_similar_pairs(
    one: CoverTree, other: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indexes into ``one`` and ``other`` of all pairs with cosine similarity >= ``threshold``.

    Both trees are traversed together, in bounded batches of node pairs. A pair is pruned when the
    distance between its centres exceeds the sum of both covering radii and the threshold distance.
    """
    max_distance = cosine_to_distance(threshold) + DISTANCE_TOLERANCE
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, left, right = stack.pop()
        left_level = one.levels[depth]
        right_level = other.levels[depth]
        centres = left_level.centres[left], right_level.centres[right]
        cosines = _cosines(one.points, other.points, *centres)
        if depth == len(one.levels) - 1:
            yield centres[0][cosines >= threshold], centres[1][cosines >= threshold]
            continue
        is_candidate = (
            2 - 2 * cosines
            <= (left_level.radii[left] + right_level.radii[right] + max_distance) ** 2
        )
        left, right = _expand_children(
            left_level, left[is_candidate], right[is_candidate]
        )
        batch_ids = np.cumsum(np.diff(right_level.children)[right]) // PAIRS_PER_STEP
        batch_starts = np.flatnonzero(np.diff(batch_ids)) + 1
        for left_batch, right_batch in zip(
            np.split(left, batch_starts), np.split(right, batch_starts)
        ):
            if len(left_batch):
                stack.append(
                    (
                        depth + 1,
                        *_expand_children(right_level, right_batch, left_batch)[::-1],
                    )
                )


def _expand_children(
    level: Level, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each node with its children, repeating its paired node once per child."""
    child_counts = np.diff(level.children)[nodes]
    return concat_ranges(level.children[nodes], child_counts), np.repeat(
        paired_nodes, child_counts
    )


def _cosines(
    one: np.ndarray, other: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each ``(left, right)`` index pair.

    One matrix product over only the referenced points is much faster than per-pair dot products.
    """
    row_mask = np.zeros(len(one), bool)
    column_mask = np.zeros(len(other), bool)
    row_mask[left] = column_mask[right] = True
    products = one[row_mask] @ other[column_mask].T
    return products[
        (np.cumsum(row_mask) - 1)[left], (np.cumsum(column_mask) - 1)[right]
    ]
