"""Test the Jaccard join and its connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyweir.llm import jaccard_join
from tallyweir.llm.components import connected_components
from tallyweir.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard,
    find_jaccard_links,
)
from tallyweir.operators.skew import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    configured,
    create_documents_df,
    apply_random_edits,
    overlapping_corpus,
    generate_words,
)
from tests.llm.graphs import find_component_ids


def shingle_sets(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.setdefault(doc_id, set()).update(
            tuple(words[start : start + width]) for start in starts
        )
    shingles.pop(None, None)
    return shingles


def similar_pairs(shingles, threshold_percent):
    return {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    }


def check_groups(spark, rows, width=5, threshold_percent=80):
    shingles = shingle_sets(rows, width)
    component_ids = find_component_ids(
        shingles, similar_pairs(shingles, threshold_percent)
    )
    actual = cluster_by_jaccard(
        create_documents_df(spark, rows), width, threshold_percent / 100
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )
    return component_ids


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 45)])
def test_clusters_match_brute_force(spark, width, percent):
    check_groups(spark, overlapping_corpus(percent, 300), width, percent)


def test_handles_null_ids_and_duplicates_with_broadcast_disabled(spark):
    rows = overlapping_corpus(6, 60)
    with configured(spark, MAX_BROADCAST_BYTES.key, -1):
        check_groups(
            spark, rows + rows[:9] + [(rows[0][0], rows[30][1]), (None, rows[1][1])]
        )


def test_finds_all_links_between_distinct_sets_when_join_is_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_LANE", 4)
    rows = overlapping_corpus(7, 300)
    shingles = shingle_sets(rows, 5)
    representative_ids = {
        a: min(
            b for b in shingles if b == a or shingles[a] and shingles[b] == shingles[a]
        )
        for a in shingles
    }
    members, links = find_jaccard_links(create_documents_df(spark, rows))
    assert {
        row.doc_id: row.representative_id for row in members.collect()
    } == representative_ids
    pairs = similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in representative_ids.values()}, 80
    )
    assert pairs
    assert sorted(map(tuple, links.collect())) == sorted(
        (*pair, pairs[pair]) for pair in pairs
    )


def test_link_counts_include_exact_duplicates_and_their_neighbours(spark):
    rows = overlapping_corpus(7, 300)
    rows += [(10**9 + n, text) for n, (_, text) in enumerate(2 * rows[:100])]
    shingles = shingle_sets(rows, 5)
    degrees = Counter(doc_id for pair in similar_pairs(shingles, 80) for doc_id in pair)
    actual = find_jaccard_links(create_documents_df(spark, rows)).counts().collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, degrees[doc_id]) for doc_id in shingles
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (1, make_text("a", 104)),
        (2, make_text("a", 84)),
        (3, make_text("b", 104)),
        (4, make_text("b", 83)),
    ]
    rows += [
        (5, make_text("c", 30_000)),
        (6, make_text("c", 29_000)),
        (7, make_text("c", 50_000)),
    ]
    assert check_groups(spark, rows) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    pair_counts = []
    original_links = jaccard_join._JaccardSelfJoin.links

    def counting_links(join, pairs):
        pair_counts.append(pairs.select("doc_id", "other_id").distinct().count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardSelfJoin, "links", counting_links)
    base_words = generate_words(rng, 300)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, 2)))
        for doc_id in range(1000)
    ]
    assert {
        row.component_id
        for row in cluster_by_jaccard(create_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 40 * len(rows)


def test_drop_near_duplicates_preserves_columns_with_conflicting_names(spark):
    schema = "size string, doc_id bigint, text string, component_id int, row int"
    rows = [("s", 2, "A b", 9, 1), ("m", 1, "a B", 8, None), ("l", None, "a b", 7, 3)]
    assert set(
        map(
            tuple,
            drop_near_duplicates(create_documents_df(spark, rows, schema)).collect(),
        )
    ) == set(rows[1:])


def test_empty_input(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).collect() == []


def test_connected_components_of_chains_stars_and_self_loops(spark):
    rng = random.Random(9)
    shuffled_nodes = rng.sample(range(200, 300), 100)
    edges = [(n, n + 1) for n in range(100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, n) for n in range(400, 450)] + [(7, 7), (500, 500), (1, 0)]
    component_ids = find_component_ids({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )
