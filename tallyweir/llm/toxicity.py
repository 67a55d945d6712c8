"""Toxicity scoring with gradient-boosted trees over a few dense, document-level features.

The features are the match densities of two lexicons, the proximity of matches to a second-person
pronoun, and the rates of capitals, punctuation and obfuscated words. One lexicon is a short list of
English insults. The other is learned from the labels, so it covers any language: it holds the words
and stems that occur almost exclusively in toxic texts. A text's vote for a term is weighted by term
frequency relative to text length, since a long text contains many rare words by chance.

Training features always use an out-of-fold lexicon, and the calibrator is fitted only on
out-of-fold scores. This limits label leakage, so both reflect the errors made on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, struct, xxhash64

from tallyweir.llm import arrays
from tallyweir.llm.arrays import TextBuffer, Words
from tallyweir.llm.boosting import (
    BoostedTrees,
    IsotonicCalibrator,
    fit_isotonic,
    fit_trees,
)
from tallyweir.llm.training import sanitised_text, sample_texts
from tallyweir.llm.udfs import batch_udf, limit_arrow_batch_size

TOXICITY_THRESHOLD = 0.3
MAX_TRAINING_DOCS = 20_000
MAX_LEXICON_TERMS = 50_000
NUM_FOLDS = 5
STEM_LENGTHS = (3, 4, 5)
PROXIMITY_WORDS = 4

# A text gives a term up to MAX_VOTES votes, and half that at one occurrence per HALF_VOTE_WORDS
# words. Votes are integers, so their sums do not depend on how the texts are partitioned.
MAX_VOTES = 3000
HALF_VOTE_WORDS = 100

# Term strength ranges from 0 (the corpus base rate) to 1. It is smoothed with this many
# pseudo-votes at the base rate, and features count the terms at or above each tier.
VOTE_SMOOTHING = 2000
STRENGTH_TIERS = (0.45, 0.6, 0.75, 0.9)

# Common English insults, and the second-person pronouns of English, German, French and Spanish.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron"
    " morons scum scumbag stupid"
).split()
SECOND_PERSON = (
    "you your you're yours yourself u ur du dich dir dein deine euch tu toi ton vous votre"
    " tú usted ustedes vosotros"
).split()

PUNCTUATION = "!\"#$%&'()*+,-./:;<>?[]_{|}~¡¿«»‘’“”„…"

# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL"


class Lexicon(NamedTuple):
    """Predefined insults, and learned terms with their strengths. Stems end in ``*``."""

    insults: pa.Array
    terms: pa.Array
    strengths: np.ndarray


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier. Its size is bounded by the training parameters."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: IsotonicCalibrator

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = extract_text_features(texts, self.lexicon)
        return self.calibration(
            np.mean([trees.log_odds(features) for trees in self.ensembles], axis=0)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_LEXICON_TERMS,
    insults: Iterable[str] = INSULTS,
) -> ToxicityModel:
    """Fit a model on at most ``max_docs`` documents, using the ``toxic`` column of ``labels``.

    Labels other than 0 and 1 are ignored. With a single class, every score equals that class, and
    with no labels every score is 0. Term counting and feature extraction run on the executors. The
    driver collects at most ``max_terms`` terms and one feature vector per sampled document.
    """
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = sample_texts(
        docs, int_labels.filter(col("label").isin(0, 1)), max_docs, per_label=False
    )
    sample = sample.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS)))
    lexicon, *oof_lexicons = _learn_lexicons(
        sample, max_terms, pa.array(insults, pa.string())
    )

    def extract_oof_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, oof_lexicon in enumerate(oof_lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                features = arrays.matrix_to_list_array(
                    extract_text_features(fold_batch["text"], oof_lexicon)
                )
                yield fold_batch.select(["label", "fold"]).append_column(
                    "features", features
                )

    features_df = sample.mapInArrow(
        extract_oof_features, "label int, fold long, features array<double>"
    )
    rows = sorted(features_df.collect())
    targets, folds, features = (
        np.array([row[field] for row in rows]) for field in range(3)
    )
    features = (
        features if rows else extract_text_features(pa.array([], pa.string()), lexicon)
    )
    ensembles = [
        fit_trees(features[folds != fold], targets[folds != fold])
        for fold in range(NUM_FOLDS)
    ]
    oof_log_odds = np.zeros(len(features))
    for fold, trees in enumerate(ensembles):
        oof_log_odds[folds == fold] = trees.log_odds(features[folds == fold])
    return ToxicityModel(lexicon, ensembles, fit_isotonic(oof_log_odds, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from the full ``text`` alone.

    A null text is scored as an empty string. All rows and columns are preserved, except that an
    existing ``toxicity`` column is overwritten. Requires no shuffle.
    """
    score_udf = batch_udf(
        docs.sparkSession, lambda texts: pa.array(model.scores(texts)), "double"
    )
    return docs.withColumn("toxicity", score_udf(sanitised_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature vector per text. Each distinct word in the batch is processed once."""
    words = Words(TextBuffer.of(texts))
    forms = _WordForms(words)
    text_ids = arrays.segment_ids(words.counts)
    text_lengths = np.maximum(words.counts, 1)

    def find_positions(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[forms.codes])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], minlength=len(texts))

    def match_rate(pattern: str) -> np.ndarray:
        return (
            count_per_text(
                find_positions(pc.match_substring_regex(forms.written, pattern))
            )
            / text_lengths
        )

    term_indices = (
        pc.index_in(forms.terms, lexicon.terms).fill_null(len(lexicon.terms)).to_numpy()
    )
    strength = (
        np.append(lexicon.strengths, 0)[term_indices]
        .reshape(1 + len(STEM_LENGTHS), -1)
        .max(axis=0)
    )
    max_strength = np.zeros(len(texts))
    match_positions = find_positions(strength > 0)
    np.maximum.at(
        max_strength, text_ids[match_positions], strength[forms.codes[match_positions]]
    )

    is_insult = np.asarray(pc.is_in(forms.plain, lexicon.insults))
    hit_counts = [
        count_per_text(find_positions(is_insult)),
        *(count_per_text(find_positions(strength >= tier)) for tier in STRENGTH_TIERS),
    ]

    # Pad the word positions between texts so that proximity matches cannot cross text boundaries.
    toxic_positions = find_positions(is_insult | (strength >= STRENGTH_TIERS[0]))
    pronoun_positions = find_positions(pc.is_in(forms.plain, pa.array(SECOND_PERSON)))
    padded_toxic, padded_pronouns = (
        pos + text_ids[pos] * PROXIMITY_WORDS
        for pos in (toxic_positions, pronoun_positions)
    )
    lower, upper = np.searchsorted(
        padded_pronouns,
        [padded_toxic - PROXIMITY_WORDS, padded_toxic + PROXIMITY_WORDS + 1],
    )
    near_pronoun_counts = count_per_text(toxic_positions[lower < upper])

    return np.column_stack(
        [
            max_strength,
            *hit_counts,
            *(counts / text_lengths for counts in hit_counts),
            near_pronoun_counts,
            near_pronoun_counts / text_lengths,
            count_per_text(pronoun_positions) / text_lengths,
            match_rate(r"\p{Lu}\p{Lu}"),
            match_rate(r"[!?]"),
            match_rate(r"[[:punct:]]{2}"),
            count_per_text(find_positions(forms.is_obfuscated)) / text_lengths,
        ]
    )


class _WordForms:
    """A batch's distinct words: raw (``written``), normalised (``plain``) and as lexicon ``terms``.

    ``terms`` lists all normalised words, then their stems of each length. A stem is null where the
    word is too short.
    """

    def __init__(self, words: Words) -> None:
        self.written, self.codes = words.coded()
        normalised = pc.utf8_trim(pc.utf8_lower(self.written), PUNCTUATION)
        self.is_obfuscated = pc.match_substring_regex(normalised, OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(LEETSPEAK_TABLE)
            for word in normalised.filter(self.is_obfuscated).to_pylist()
        ]
        deobfuscated = pa.array(deobfuscated, pa.string())
        self.plain = pc.replace_with_mask(normalised, self.is_obfuscated, deobfuscated)
        lengths = pc.utf8_length(self.plain)
        stems = [
            pc.if_else(
                pc.greater_equal(lengths, size),
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(self.plain, 0, size), "*", ""
                ),
                None,
            )
            for size in STEM_LENGTHS
        ]
        self.terms = pa.concat_arrays([self.plain, *stems])


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's vote totals per term, with one column per (label, fold) ``cell``."""
    for batch in batches:
        words = Words(TextBuffer.of(batch["text"]))
        forms = _WordForms(words)
        encoded = forms.terms.dictionary_encode(null_encoding="encode")
        term_ids = encoded.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)[
            :, forms.codes
        ]
        text_ids = np.tile(arrays.segment_ids(words.counts), len(term_ids))
        pair_keys, term_freqs = np.unique(
            term_ids.ravel().astype(np.int64) << 32 | text_ids, return_counts=True
        )
        pair_term_ids, pair_text_ids = np.divmod(pair_keys, 2**32)
        scaled_freqs = HALF_VOTE_WORDS * term_freqs
        votes = MAX_VOTES * scaled_freqs // (scaled_freqs + words.counts[pair_text_ids])
        num_terms = len(encoded.dictionary)
        bins = batch["cell"].to_numpy()[pair_text_ids] * num_terms + pair_term_ids
        counts = (
            np.bincount(bins, votes, 2 * NUM_FOLDS * num_terms)
            .reshape(2 * NUM_FOLDS, num_terms)
            .astype(int)
        )
        yield pa.record_batch(
            [encoded.dictionary, *counts], ["term", *_vote_column_names()]
        )


def _vote_column_names() -> list[str]:
    return [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]


def _learn_lexicons(
    sample: DataFrame, max_terms: int, insults: pa.Array
) -> list[Lexicon]:
    """Return the full-sample lexicon, followed by the out-of-fold lexicon for each fold."""
    limit_arrow_batch_size(sample.sparkSession)
    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    vote_columns = _vote_column_names()

    def compute_strength(clean, toxic):
        return (toxic - base_rate * (clean + toxic)) / (
            (1 - base_rate) * (clean + toxic) + VOTE_SMOOTHING
        )

    overall_strength = compute_strength(
        sum(map(col, vote_columns[:NUM_FOLDS])), sum(map(col, vote_columns[NUM_FOLDS:]))
    )
    top_rows = (
        sample.select("text", (col("label") * NUM_FOLDS + col("fold")).alias("cell"))
        .mapInArrow(
            _count_votes,
            ", ".join(["term string", *(f"{name} long" for name in vote_columns)]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in vote_columns))
        .filter(col("term").isNotNull() & (overall_strength > 0.75 * STRENGTH_TIERS[0]))
        .orderBy(overall_strength.desc(), "term")
        .take(max_terms)
    )
    terms = pa.array([row.term for row in top_rows], pa.string())
    fold_votes = np.array([row[1:] for row in top_rows]).reshape(-1, 2, NUM_FOLDS).T
    total_votes = fold_votes.sum(axis=0)
    return [
        Lexicon(insults, terms, compute_strength(*votes))
        for votes in (total_votes, *(total_votes - fold_votes))
    ]
