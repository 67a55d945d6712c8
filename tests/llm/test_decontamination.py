"""Test detection of verbatim and re-parameterised benchmark items. All questions are synthetic."""

import random

import pytest

from tallyweir.llm.decontamination import drop_contaminated, find_contamination
from tallyweir.operators.skew import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    configured,
    create_documents_df,
    generate_alphabetic_words,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the old market and buys {} ripe pears for {}. If {} eats none of the {}"
    " pears on the way, how many pears does {} get?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", 3, "miles", 12, "Tom", "Mara", 12, "Tom"
)
SHORT_QUESTION = "which small river runs past both of these towns"
RACE_QUESTION_TEMPLATE = (
    "{} runs {} {} in {} minutes and {} runs {} {} in {} minutes. Who is faster?"
)

CASES = {
    "verbatim": (f"Homework. {ORIGINAL_QUESTION} Answer below.", True, 0),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", " | "), True, 0),
    "title case": (ORIGINAL_QUESTION.title(), True, 0),
    "new values": (
        QUESTION_TEMPLATE.format("Zoë", "2.5", "km", "nine", "Li", "Zoë", "nine", "Li"),
        True,
        8,
    ),
    "names exchanged": (
        QUESTION_TEMPLATE.format("Tom", 3, "miles", 12, "Mara", "Tom", 12, "Mara"),
        True,
        4,
    ),
    "one number becomes two": (
        QUESTION_TEMPLATE.format("Al", 5, "km", 7, "Li", "Al", 8, "Li"),
        False,
        8,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Al", 5, "km", 7, "Al", "Al", 7, "Al"),
        False,
        8,
    ),
    "short item": (f"Guess: {SHORT_QUESTION}?", True, 0),
}


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (2, None),
        (3, ""),
        (4, "one two"),
    ]
    return spark.createDataFrame(
        [*items, (5, " ".join(map(str, range(20))))], ITEM_SCHEMA
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_leak_requires_consistent_slot_values(spark, benchmark, broadcast_bytes):
    rows = [(n, text) for n, (text, *_) in enumerate(CASES.values())]
    rows += [
        (50, " ".join(ORIGINAL_QUESTION.split()[:12])),
        (51, " ".join(map(str, range(100, 140)))),
    ]
    with configured(spark, MAX_BROADCAST_BYTES.key, broadcast_bytes):
        actual = find_contamination(
            create_documents_df(spark, rows), benchmark
        ).collect()
    expected = [(n, *outcome) for n, (_, *outcome) in enumerate(CASES.values())]
    assert (
        sorted((row.doc_id, row.is_leak, row.n_changed_slots) for row in actual)
        == expected
    )


def collect_matches(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    matches_df = find_contamination(
        create_documents_df(spark, list(enumerate(texts))), benchmark
    )
    return sorted(map(tuple, matches_df.collect()))


def test_matches_questions_that_are_mostly_slots(spark):
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 14))) for start in (0, 50)
    )
    items = [
        RACE_QUESTION_TEMPLATE.format("Tom", 5, "miles", 40, "Mary", 7, "miles", 63),
        f"Calculate {numbers}",
    ]
    texts = [
        RACE_QUESTION_TEMPLATE.format("Ali", 3, "km", 25, "Zoe", 9, "km", 70),
        RACE_QUESTION_TEMPLATE.format("Ali", 3, "km", 25, "Ali", 9, "km", 70),
        f"Calculate {other_numbers}",
        other_numbers,
        numbers,
    ]
    assert collect_matches(spark, items, texts) == [
        (0, 0, 0, 18, 8, True),
        (1, 0, 0, 18, 8, False),
        (2, 1, 0, 15, 14, True),
        (4, 1, 0, 14, 0, True),
    ]


def test_slot_values_may_differ_in_token_count(spark):
    farmer_template = (
        "A farmer picks ripe apples in the morning and sells {} of them at the market."
        " How many are left?"
    )
    race_question = RACE_QUESTION_TEMPLATE.format(
        "Mary Ann", "twenty-one", "km", "two hundred", "Tom", 7, "km", 63
    )
    multi_token_template = QUESTION_TEMPLATE.format(
        "Mary Ann", 5, "km", "forty-two", "Li", "Mary Ann", "{}", "Li"
    )
    texts = [
        farmer_template.format("twenty-five"),
        RACE_QUESTION_TEMPLATE.format(
            "Al", 3, "miles", 25, "Jo Lee", "sixty-four", "miles", 70
        ),
        "Homework. " + multi_token_template.format("forty-two"),
        multi_token_template.format("forty-three"),
        QUESTION_TEMPLATE.format("Al", "twenty-five", "km", 7, "Li", "Al", 7, "Li"),
    ]
    assert collect_matches(
        spark, [farmer_template.format(12), race_question, ORIGINAL_QUESTION], texts
    ) == [
        (0, 0, 0, 21, 1, True),
        (1, 1, 0, 20, 8, True),
        (2, 2, 0, 37, 8, True),
        (3, 2, 0, 36, 8, False),
        (4, 2, 0, 33, 8, True),
    ]


def test_items_shorter_than_ngram_size_require_full_match(spark):
    items = [
        "What is 12 times 7?",
        "Photosynthesis",
        "name the longest river in South America",
    ]
    texts = [
        "Quiz: WHAT IS 12 TIMES 7",
        "What is 12 times 8?",
        "What is 12 times",
        "photosynthesis",
        "First name the longest river in South America, and then its source.",
    ]
    expected = [(0, 0, 1, 5, 0, True), (3, 1, 0, 1, 0, True), (4, 2, 1, 7, 0, True)]
    assert collect_matches(spark, items, texts) == expected


def test_verbatim_overlaps_match_brute_force(spark):
    def find_match_positions(text, item):
        ngrams = [item[start : start + 13] for start in range(len(item) - 12)]
        return [
            start for start in range(len(text)) if text[start : start + 13] in ngrams
        ]

    rng = random.Random(0)
    items = [generate_alphabetic_words(rng, rng.randrange(15, 50)) for _ in range(20)]
    texts = [
        generate_alphabetic_words(rng, n % 9)
        + rng.choice(items)[n % 7 :][: n % 23]
        + generate_alphabetic_words(rng, n % 5)
        for n in range(300)
    ]
    docs = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    benchmark = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    actual = find_contamination(docs, benchmark).filter("is_leak").collect()
    assert sorted((row.doc_id, row.item_id, row.first_token) for row in actual) == [
        (doc_id, item_id, positions[0])
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := find_match_positions(text, item))
    ]


def test_drop_contaminated_keeps_edge_case_rows_and_scans_full_text(spark, benchmark):
    clean_rows = 2 * [
        (n, text, "x", 1) for n, text in [*enumerate(EDGE_CASE_TEXTS), (None, "fine")]
    ]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION, None, None),
        (99, "word " * 200_000 + ORIGINAL_QUESTION, "x", 1),
    ]
    docs = create_documents_df(
        spark,
        clean_rows + 2 * contaminated_rows,
        f"{DOCUMENT_SCHEMA}, item_id string, row int",
    )
    actual = drop_contaminated(
        docs, benchmark.filter("item_id is distinct from 4")
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(clean_rows, key=repr)
    # One of the edge-case texts matches item 4 in full.
    clean_rows = [row for row in clean_rows if row[1] != " one  two\n"]
    actual = drop_contaminated(docs, benchmark).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(clean_rows, key=repr)


def test_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
