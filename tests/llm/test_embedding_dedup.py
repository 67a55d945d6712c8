"""Test the cover-tree traversal against the full cosine similarity matrix."""

import numpy as np
import pytest

from tallyweir.llm import cover_tree, embedding_dedup
from tallyweir.llm.cover_tree import CoverTree, find_similar_pairs
from tallyweir.llm.embedding_dedup import cluster_embeddings
from tests.llm.graphs import find_component_ids

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
NAN, INF = float("nan"), float("inf")


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def collect_duplicate_groups(spark, rows, schema=VECTOR_SCHEMA, **options):
    actual = cluster_embeddings(
        spark.createDataFrame(rows, schema), **options
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    return sorted((row.vec_id, row.n_links, row.component_id) for row in actual)


@pytest.mark.parametrize("dimensions", [2, 4, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.93, 0.9999])
def test_similar_pairs_match_brute_force(dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    left, right = (
        l2_normalize(rng.normal(size=(size, dimensions))) for size in (700, 450)
    )
    trees = CoverTree.build(left, threshold), CoverTree.build(right, threshold)
    pair_counts = np.zeros((len(left), len(right)), int)
    for pairs in find_similar_pairs(*trees, threshold):
        np.add.at(pair_counts, pairs, 1)
    assert (pair_counts == (left @ right.T >= threshold)).all()


def test_levels_nest_with_halving_radii_and_prune_most_pairs(monkeypatch):
    tree = CoverTree.build(
        l2_normalize(np.random.default_rng(0).normal(size=(1500, 3))), 0.99
    )
    for depth, (level, child_level) in enumerate(zip(tree.levels, tree.levels[1:])):
        assert level.radii.max() <= 2 / 2**depth + 1e-9
        assert (child_level.centres[level.children[:-1]] == level.centres).all()
    comparison_counts = []
    original_cosines = cover_tree._cosines
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: comparison_counts.append(len(args[2])) or original_cosines(*args),
    )
    list(find_similar_pairs(tree, tree, 0.99))
    assert sum(comparison_counts) < 0.1 * 1500**2


@pytest.mark.parametrize("cell_size", [40, 2048])
def test_clusters_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(1)
    base_points = rng.normal(size=(400, 6))
    clusters = [
        rng.normal(centre, noise, (70, 6))
        for centre, noise in zip(base_points, [0.01, 0.4])
    ]
    points = np.vstack([base_points, *clusters, base_points[:30], 2 * base_points[:10]])
    labels = rng.integers(2, size=len(points))
    ids = rng.permutation(len(points)).tolist()
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = find_component_ids(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = sorted(
        (vec_id, n - 1, component_ids[vec_id])
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    )
    rows = list(zip(ids, points.tolist(), labels.tolist()))
    assert collect_duplicate_groups(spark, rows, cell_size=cell_size) == expected


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    unresolved_pair_counts = []
    original_traverse = embedding_dedup._traverse

    def counting_traverse(points, pairs, threshold):
        unresolved_pair_counts.append(pairs.count())
        return original_traverse(points, pairs, threshold)

    monkeypatch.setattr(embedding_dedup, "_traverse", counting_traverse)
    points = 1 + np.random.default_rng(2).normal(size=(600, 16)) * 0.01
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    assert collect_duplicate_groups(spark, rows, cell_size=250) == [
        (n, 599, 0) for n in range(600)
    ]
    assert unresolved_pair_counts == [0]


def test_edge_case_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 0.0],
        [1.0, -INF],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    rows += [(14, [1.0, 0.0], None), (15, [1.0, 0.0], None), (16, [1.0, 0.0, 0.0], 1)]
    rows += [(17, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    rows += 2 * [(20, [1e300, 0.0], 1), (21, [1e-300, -0.0], 1), (22, [1.0, 0.1], 1)]
    actual = collect_duplicate_groups(
        spark,
        [(*row, "x", 0) for row in rows],
        f"{VECTOR_SCHEMA}, unit string, n_links int",
    )
    assert actual == [(n, 0, n) for n in range(18)] + [(n, 2, 20) for n in (20, 21, 22)]


def test_empty_input(spark):
    assert collect_duplicate_groups(spark, []) == []
