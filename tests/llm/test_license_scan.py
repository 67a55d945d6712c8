"""Test the license scan against brute-force shingle containment. All texts are synthetic."""

import random

import pytest

from tallyweir.llm.license_scan import (
    RUN_SHINGLES,
    choose_banding,
    find_licenses,
    min_jaccard_similarity,
)
from tallyweir.llm.license_templates import NOTICES
from tallyweir.operators.skew import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    configured,
    create_documents_df,
    apply_random_edits,
    generate_words,
)

TEMPLATE_SCHEMA = "license string, text string, key_phrase string"


def collect_license_matches(docs, templates=None):
    return sorted(map(tuple, find_licenses(docs, templates).collect()))


def test_each_notice_matches_only_its_own_license_at_any_offset(spark):
    rng, rows, expected = random.Random(0), [], []
    for license_id, notice, _ in NOTICES:
        for padding in range(8):
            notice_text = rng.choice([notice, notice.upper()])
            words = [
                *generate_words(rng, 5 * padding),
                notice_text,
                *generate_words(rng, padding),
            ]
            expected.append((len(rows), license_id, 1.0))
            rows.append((len(rows), " ".join(words).replace(" ", "\n * ", padding)))
    assert collect_license_matches(create_documents_df(spark, rows)) == expected


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_edited_notice_containment_matches_brute_force(spark, broadcast_bytes):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(1)
    notices = {
        f"L{size}": generate_words(rng, size) for size in (3, 4, 7, 12, 20, 45, 150)
    }
    texts = [
        generate_words(rng, rng.randrange(60))
        + apply_random_edits(rng, notice, num_edits)
        + generate_words(rng, rng.randrange(60))
        for notice in notices.values()
        for num_edits in 6 * list(range(2 + len(notice) // 10))
    ]
    containment_rows = [
        (
            doc_id,
            name,
            len(get_shingles(notice) & get_shingles(text)) / len(get_shingles(notice)),
        )
        for doc_id, text in enumerate(texts)
        for name, notice in notices.items()
    ]
    templates = [(name, " ".join(words), None) for name, words in notices.items()]
    templates += [
        *templates,
        (None, "a b c", None),
        ("L", None, None),
        ("L", "w1 w2", ""),
    ]
    with configured(spark, MAX_BROADCAST_BYTES.key, broadcast_bytes):
        docs = create_documents_df(
            spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
        )
        actual = collect_license_matches(
            docs, spark.createDataFrame(templates, TEMPLATE_SCHEMA)
        )
    assert actual == sorted(row for row in containment_rows if row[2] >= 0.8)
    assert any(containment < 1 for *_, containment in actual)


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    split_notice = (
        "under the Apache License " + "w " * 500 + "Apache License Version 2.0"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "All rights reserved"),
        (50, split_notice),
    ]
    rows += 2 * [(51, "word " * 200_000 + "All rights reserved"), (51, "CC BY-SA 4.0")]
    docs = create_documents_df(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{DOCUMENT_SCHEMA}, license string, at int",
    )
    assert collect_license_matches(docs) == [
        (51, "CC-BY-SA-4.0", 1.0),
        (51, "LicenseRef-All-Rights-Reserved", 1.0),
    ]


def test_empty_corpus_or_templates(spark):
    assert collect_license_matches(create_documents_df(spark, [])) == []
    assert (
        collect_license_matches(
            create_documents_df(spark, [(1, "a b c")]),
            spark.createDataFrame([], TEMPLATE_SCHEMA),
        )
        == []
    )


@pytest.mark.parametrize("containment", [0.5, 0.8, 1])
@pytest.mark.parametrize("shortest", range(1, RUN_SHINGLES + 1))
def test_lsh_banding_bounds_false_negative_rate_for_all_run_lengths(
    shortest, containment
):
    num_bands, min_length_for_two_rows = choose_banding(shortest, containment, 1e-4)
    for run_length in range(shortest, RUN_SHINGLES + 1):
        rows_per_band = 2 if run_length >= min_length_for_two_rows else 1
        assert (
            1 - min_jaccard_similarity(run_length, containment) ** rows_per_band
        ) ** num_bands <= 1e-4
