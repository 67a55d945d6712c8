"""Test the accuracy of the toxicity and language ID classifiers on held-out texts.

All texts, insults and languages are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm.boosting import fit_isotonic, fit_trees
from tallyweir.llm.language_id import (
    LanguageModel,
    build_output_codes,
    fit_language_model,
    identify_language,
)
from tallyweir.llm.toxicity import (
    Lexicon,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_text_features,
)
from tallyweir.llm.training import sample_texts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_alphabetic_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_PHRASES = [
    "you stupid fool",
    "what an 1d!ot m0r0n",
    "zorblax",
    "grumfle",
    "GET LOST!! NOW!!",
]


def generate_posts(seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_alphabetic_words(rng, rng.randrange(80))
        toxic = int(rng.random() < 0.25)
        words.insert(
            rng.randrange(40), rng.choice(TOXIC_PHRASES) if toxic else "you know"
        )
        rows.append((doc_id, " ".join(words), toxic))
    return rows


def generate_language_text(rng, language, num_words=30):
    """Generate text from twelve language-specific syllables drawn from a shared alphabet."""
    language_rng = random.Random(language)
    syllables = [
        language_rng.choice("bdfgklmnprstñß") + language_rng.choice("aeiouéü")
        for _ in range(12)
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    train_df = create_documents_df(
        spark, generate_posts(0, 600), f"{DOCUMENT_SCHEMA}, toxic int"
    )
    return fit_toxicity(train_df, train_df)


def test_detects_toxicity_in_held_out_texts(spark, toxicity_model):
    rows = generate_posts(1, 400)
    actual = drop_toxic(
        create_documents_df(spark, rows, f"{DOCUMENT_SCHEMA}, toxicity int"),
        toxicity_model,
    ).collect()
    assert len(set(map(tuple, actual)) ^ {row for row in rows if not row[2]}) <= 4


def test_edge_case_texts_are_scored_independently_of_batch(spark, toxicity_model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "wae wio " * 100_000 + "you stupid fool zorblax",
    ]
    docs = create_documents_df(spark, [(None, text) for text in texts])
    scores = [row.toxicity for row in score_toxicity(docs, toxicity_model).collect()]
    assert scores == [
        toxicity_model.scores(pa.array([text or ""]))[0] for text in texts
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] < 0.3 <= scores[-1]
    assert score_toxicity(docs.limit(0), toxicity_model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0),
        ([(1, 0), (2, None), (None, 1), (3, 7), (99, 1)], 0),
        ([(1, 1), (1, 1), (2, 1)], 1),
    ],
)
def test_toxicity_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(spark, [(1, "a b"), (1, "a b"), (2, None), (3, "idiot")])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.toxicity for row in score_toxicity(docs, model).collect()] == 4 * [
        score
    ]


def test_lexicon_excludes_spurious_terms_from_long_toxic_texts(spark):
    rng = random.Random(0)
    filler = " ".join(generate_alphabetic_words(rng, 30))
    rows = [(n, f"{filler} {n}", 0) for n in range(40)]
    rows += [(n, f"{filler} zorblax {n}", 1) for n in range(40, 44)]
    rows += [(n, f"{filler} " * 200 + f"quillwort {n}", 1) for n in range(44, 48)]
    train_df = create_documents_df(spark, rows, f"{DOCUMENT_SCHEMA}, toxic int")
    terms = fit_toxicity(train_df, train_df).lexicon.terms.to_pylist()
    assert "zorblax" in terms and "quillwort" not in terms


def test_targeted_insult_features_require_nearby_pronoun_in_same_text():
    lexicon = Lexicon(pa.array(["idiot"]), pa.array([], pa.string()), np.empty(0))
    texts = ["you a b c d e idiot", "you a b c d e idiot", "a b c d you e idiot"]
    far, far_repeated, near = extract_text_features(pa.array(texts), lexicon)
    assert (
        (far == far_repeated).all() and (near >= far).all() and (near > far).sum() == 2
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (
        (features[:, 0] > 0.3) & (features[:, 2] > 0.4) | (features[:, 1] > 0.9)
    ).astype(int)
    model = fit_trees(features[:2000], labels[:2000])
    assert ((model.log_odds(features[2000:]) > 0) == labels[2000:]).mean() > 0.96


def test_calibration_pools_violators_and_ties():
    scores = np.array([1.0, 2, 3, 4, 5, 5, 6])
    calibration = fit_isotonic(scores, np.array([0, 1, 0, 0, 1, 0, 1]))
    assert calibration(scores) == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 0.5, 0.5, 1])
    assert calibration(np.array([-9, 9])).tolist() == [0, 1]


def test_stratified_sampling_respects_limit_and_keeps_rare_labels(spark):
    rows = [(n, f"text {n}", "rare" if n < 3 else "common") for n in range(500)]
    docs = create_documents_df(spark, rows, f"{DOCUMENT_SCHEMA}, label string")
    label_counts = (
        sample_texts(docs, docs.drop("text"), 20, per_label=True)
        .groupBy("label")
        .count()
    )
    assert dict(label_counts.collect()) == {"rare": 3, "common": 20}
    unique_labels_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'' AS text", "id AS label"
    )
    with pytest.raises(ValueError, match="different labels"):
        sample_texts(unique_labels_df, unique_labels_df, 20, per_label=True)


@pytest.mark.parametrize("count", [2, 4, 12])
def test_identifies_languages_in_held_out_texts(spark, count):
    rng = random.Random(count)
    languages = [f"l{n}" for n in range(count)]
    rows = [
        (n, generate_language_text(rng, languages[n % count]), languages[n % count])
        for n in range(60 * count)
    ]
    docs = create_documents_df(
        spark,
        rows + [(-1, None, "l0"), (-2, "x", None)],
        f"{DOCUMENT_SCHEMA}, lang string",
    )
    model = fit_language_model(docs.filter(f"doc_id < {40 * count}"))
    predictions = identify_language(
        docs.filter(f"doc_id >= {40 * count}"), model
    ).collect()
    assert model.languages == sorted(languages)
    assert all(row.lang_pred == row.lang and not row.ambiguous for row in predictions)

    # As the text shifts from one language to another, some mix must be flagged as ambiguous.
    l0_words = generate_language_text(rng, "l0", 300).split()
    l1_words = generate_language_text(rng, "l1", 300).split()
    mixed_predictions = model.predict(
        pa.array(" ".join(l0_words[n:] + l1_words[:n]) for n in range(301))
    )
    ambiguous_pairs = [
        {row["lang_pred"], row["runner_up"]}
        for row in mixed_predictions.to_pylist()
        if row["ambiguous"]
    ]
    assert {"l0", "l1"} in ambiguous_pairs


@pytest.mark.parametrize("count", [4, 6, 30])
def test_output_codes_correct_single_bit_errors(count):
    codes = build_output_codes(count)
    model = LanguageModel([], codes, None, None, np.ones(codes.shape))
    for language, code in enumerate(codes):
        assert (
            model.decode(code * (3 - 6 * np.eye(len(code)))).argmax(axis=1) == language
        ).all()


@pytest.mark.parametrize("languages", [[], ["l0"], ["l0", "l1", "l2"]])
def test_language_id_handles_edge_case_texts_and_few_languages(spark, languages):
    rng = random.Random(0)
    train_rows = [
        (n, generate_language_text(rng, language), language)
        for n, language in enumerate(5 * languages)
    ]
    model = fit_language_model(
        create_documents_df(
            spark, train_rows + train_rows, f"{DOCUMENT_SCHEMA}, lang string"
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 😀",
        generate_language_text(rng, "l1", 50)
        + generate_language_text(rng, "l0", 50_000),
    ]
    rows = [(None, text, "old", 1) for text in texts]
    docs = create_documents_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, score string, found int"
    )
    predictions = identify_language(docs, model).collect()
    for row in predictions:
        is_identifiable = languages and any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (languages if is_identifiable else ["und"])
        assert 0 <= row.score <= 1 and row.found == 1
    assert predictions[-1].lang_pred == [*languages, "und"][0]
    assert identify_language(docs.limit(0), model).collect() == []
