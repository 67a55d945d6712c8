"""Test word- and byte-level substring deduplication against a brute-force index of all windows."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.blocks import BLOCK_BYTES, MAX_DIRECT_BLOCKS
from tallyweir.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from tallyweir.llm.repeated_bytes import remove_repeated_bytes
from tallyweir.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    configured,
    create_documents_df,
    overlapping_corpus,
    generate_words,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
OPERATORS = [remove_repeated_passages, remove_repeated_bytes]


def words_of(text):
    return tuple(WORD.findall(text or ""))


def bytes_of(text):
    return (text or "").encode()


def compute_expected_removals(rows, tokenize, width):
    """Return a multiset of each row's (ID, length, removed count, removed spans, retained tokens)."""
    rows = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, tokens in sorted(row for row in rows if row[0] is not None):
        for start in range(len(tokens) - width + 1):
            min_id_by_window.setdefault(tokens[start : start + width], doc_id)
    results = Counter()
    for doc_id, tokens in rows:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[tokens[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        retained = tuple(
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        )
        results[doc_id, len(tokens), sum(removal_mask), spans, retained] += 1
    return results


def check_passages(spark, rows, width, **options):
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), width, **options
    ).collect()
    assert compute_expected_removals(rows, words_of, width) == Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            words_of(r.text),
        )
        for r in actual
    )
    return actual


def check_bytes(spark, rows, width, **options):
    actual = remove_repeated_bytes(
        create_documents_df(spark, rows), width, **options
    ).collect()
    assert compute_expected_removals(rows, bytes_of, width) == Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed_spans)),
            tuple(r.kept),
        )
        for r in actual
    )
    return actual


@pytest.mark.parametrize("check", [check_passages, check_bytes])
@pytest.mark.parametrize("width", [1, 7, 50])
def test_removals_match_brute_force(spark, check, width):
    actual = check(spark, overlapping_corpus(width), width)
    assert any(row.n_removed for row in actual)


def test_saturated_sketch_gives_exact_results(spark):
    check_passages(
        spark, overlapping_corpus(1), 20, sketch_depth=3, counters_per_byte=2**-18
    )


def test_splitting_skewed_anchors_preserves_results(spark):
    check_bytes(spark, overlapping_corpus(2), 50, crowded_docs=3)


@pytest.mark.parametrize("check", [check_passages, check_bytes])
@pytest.mark.parametrize("most", [1, 1000], ids=["relayed", "direct"])
def test_small_blocks_preserve_results_with_direct_or_relayed_routing(
    spark, check, most
):
    with configured(spark, BLOCK_BYTES.key, 1000), configured(
        spark, MAX_DIRECT_BLOCKS.key, most
    ):
        check(spark, overlapping_corpus(3), 30)


@pytest.mark.parametrize("check", [check_passages, check_bytes])
def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark, check):
    rows = overlapping_corpus(4, 40)
    duplicate_id_rows = [
        (doc_id, text) for (doc_id, _), (_, text) in zip(rows, rows[5:25])
    ]
    check(
        spark,
        rows + rows[:10] + duplicate_id_rows + [(None, text) for _, text in rows[:10]],
        20,
    )


@pytest.mark.parametrize("check", [check_passages, check_bytes])
def test_handles_very_long_texts_and_many_duplicates(spark, check):
    words = generate_words(random.Random(5), 40_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[9_000:] + words[:300])),
        (3, "ab" * 50_000),
    ]
    duplicates = [(doc_id, " ".join(words[:60])) for doc_id in range(10, 400)]
    check(spark, [*rows, (4, "ba" * 40_000), *duplicates], 50)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\t\ty a\nb  c \n z\n"), (3, "a  b\n"), (4, None)]
    actual = remove_repeated_passages(create_documents_df(spark, rows), 3).collect()
    assert {row.doc_id: row.text for row in actual} == {**dict(rows), 2: " x\t\ty z\n"}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(spark, operator):
    schema = "doc_id int, text string, block string, carried int, `a.b` int, n_removed string"
    rows = [(1, "a b", "first", 7, None, "old"), (2, "a b", None, 8, 9, "old")]
    actual = (
        operator(create_documents_df(spark, rows, schema), 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[:4] for row in actual] == [
        (1, "first", 7, None),
        (2, None, 8, 9),
    ]
    assert [row.n_removed > 0 for row in actual] == [False, True]


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_passthrough_columns_of_any_type(spark, operator):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id",
        "'some text' AS text",
        "timestamp_seconds(id) AS seen_at",
        "map('price', id / 3.0BD) AS facts",
        "array(named_struct('day', date'2024-02-29', 'raw', x'ff')) AS nested",
        "NULL AS nothing",
    )
    passthrough_df = docs_df.drop("text")
    assert (
        operator(docs_df).select(passthrough_df.columns).orderBy("doc_id").collect()
        == passthrough_df.collect()
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 80)
)
def test_interval_expansion_computes_bounded_lcp_array(values, threshold):
    cyclic_text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(cyclic_text, threshold)
    prefixes = [
        (values * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    expected_lcp = [
        next((i for i in range(threshold) if previous[i] != current[i]), threshold)
        for previous, current in zip(prefixes, prefixes[1:])
    ]
    assert prefixes == sorted(prefixes)
    assert build_lcp_array(cyclic_text[suffix_array - 1], threshold).tolist() == [
        0,
        *expected_lcp,
    ]
