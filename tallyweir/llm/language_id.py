"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1. Each bit splits the languages into two groups and
has a binary classifier over hashed byte n-grams of the words: naive Bayes log-ratios, calibrated by
logistic regression. Decoding picks the codeword with the lowest loss, weighting each bit's loss by
its reliability for that language (Escalera, Pujol and Radeva, "On the decoding process in ternary
error-correcting output codes", 2010). This makes predictions robust to a few misclassified bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyweir.llm import arrays
from tallyweir.llm.arrays import TextBuffer, Words
from tallyweir.llm.training import sanitised_text, sample_texts
from tallyweir.llm.udfs import batch_udf, limit_arrow_batch_size

UNDETERMINED = "und"
MAX_DOCS_PER_LANGUAGE = 2_000
NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 17
SMOOTHING = 0.02
MAX_EXHAUSTIVE_LANGUAGES = 6
CODE_TRIALS = 200
L2_PENALTY = 0.1

# A prediction is ambiguous unless the top score exceeds the runner-up's by at least this margin.
AMBIGUITY_MARGIN = 0.5

# Non-letter ASCII characters carry little language signal, so they are mapped to spaces.
LETTER_FILTER_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)], "u1"
)
PADDING = " " * (max(NGRAM_SIZES) - 1)

PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


class LanguageModel(NamedTuple):
    """An ECOC model. ``codes`` and ``reliability`` have one row per language, other arrays one per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    reliability: np.ndarray

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Convert rows of per-bit log-odds to normalised per-language scores."""
        positive_loss = np.logaddexp(0, -log_odds)
        negative_loss = np.logaddexp(0, log_odds)
        losses = positive_loss @ (self.reliability * (self.codes > 0)).T
        losses += negative_loss @ (self.reliability * (self.codes < 0)).T
        raw_scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return raw_scores / raw_scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION_SCHEMA`` struct for each text."""
        features = _extract_features(texts, self.weights)
        log_odds = (
            features[:, :-1] * self.scales[:, 0] + features[:, -1:] * self.scales[:, 1]
        )
        scores = np.pad(self.decode(log_odds), [(0, 0), (0, 1)])
        top_two = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        top_score, second_score = (
            np.take_along_axis(scores, top_two, axis=1).T * has_letter
        )
        labels = pa.array([*self.languages, None], pa.string())
        predicted, runner_up = (
            labels.take(pa.array(indices, mask=~has_letter)) for indices in top_two.T
        )
        return pa.StructArray.from_arrays(
            [
                predicted.fill_null(UNDETERMINED),
                top_score,
                runner_up,
                top_score - second_score < AMBIGUITY_MARGIN,
            ],
            ["lang_pred", "score", "runner_up", "ambiguous"],
        )


def fit_language_model(
    docs: DataFrame, *, max_docs: int = MAX_DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` of at most ``max_docs`` documents per ``lang``.

    Rows with a null ``lang`` or ``doc_id`` are excluded. N-grams are counted on the executors. The
    driver collects only a fixed-size table per language and one value per bit for each sampled text.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_texts(docs, labels, max_docs, per_label=True)
    frequencies = _ngram_frequencies(sample)
    languages = sorted(frequencies)
    codes = build_output_codes(len(languages))
    log_probs = np.log([frequencies[language] for language in languages])
    # An n-gram's likelihood under each binary class is the maximum over that class's languages.
    weights = [
        log_probs[bit > 0].max(axis=0) - log_probs[bit < 0].max(axis=0)
        for bit in codes.T
    ]
    weights = np.array(weights, np.float32).reshape(-1, 2**BUCKET_BITS)
    weights[:, _BLANK_BUCKETS] = 0

    def compute_features(texts: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(_extract_features(texts, weights))

    features_col = batch_udf(docs.sparkSession, compute_features, "array<double>")(
        "text"
    )
    examples = sorted(
        sample.filter(col("label").isin(languages))
        .select("label", features_col)
        .collect()
    )
    label_ids = np.array([languages.index(label) for label, _ in examples], np.int64)
    features = np.array([row for _, row in examples])
    class_counts = np.bincount(label_ids, minlength=len(languages))
    scales = np.zeros((len(weights), 2))
    accuracy = np.zeros(codes.shape)
    for bit, targets in enumerate(codes[label_ids].T):
        signed_features = features[:, [bit, -1]] * targets[:, None]
        scales[bit] = _fit_logistic(
            signed_features, class_counts.mean() / class_counts[label_ids]
        )
        accuracy[:, bit] = (
            np.bincount(label_ids, signed_features @ scales[bit] > 0) + 1
        ) / (class_counts + 2)
    # Two codewords differ in about half their bits, so this scales a loss gap to one bit's log-odds.
    reliability = 2 * accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codes, weights, scales, reliability)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    Predictions depend only on the full ``text``. Null texts and texts without letters are labelled
    ``und``, scored 0 and marked ambiguous, as are all texts if the model has no languages. Ties are
    broken alphabetically. Each row is returned once with its other columns, without a shuffle.
    """
    if model.languages:
        prediction = batch_udf(docs.sparkSession, model.predict, PREDICTION_SCHEMA)(
            sanitised_text()
        )
    else:
        prediction = struct(*map(lit, (UNDETERMINED, 0.0, None, True))).cast(
            f"struct<{PREDICTION_SCHEMA}>"
        )
    base_df = docs.drop("lang_pred", "score", "runner_up", "ambiguous")
    nested_df = base_df.select(struct("*").alias("row"), prediction.alias("found"))
    return nested_df.select("row.*", "found.*")


def build_output_codes(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, else the random code with the best row separation."""
    if n_languages < 2:
        return np.zeros((n_languages, 0), np.int64)
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [(1, *rest) for rest in product((-1, 1), repeat=n_languages - 1)][:-1]
        ).T
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_codes = np.tile(np.resize([1, -1], n_languages)[:, None], n_bits)
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(CODE_TRIALS))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _ngram_buckets(data: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram at each byte offset, as one array per n-gram size."""
    padded = np.append(LETTER_FILTER_TABLE[data], np.full(4, 0x20, np.uint8))
    four_grams = np.ndarray(len(data), "<u4", padded, strides=1).astype(np.uint64)
    shift = np.uint64(64 - BUCKET_BITS)
    return [
        (
            (four_grams & np.uint64(256**size - 1)) * arrays.GOLDEN_RATIO_64 >> shift
        ).view(np.int64)
        for size in NGRAM_SIZES
    ]


_BLANK_BUCKETS = np.concatenate(_ngram_buckets(np.array([0x20])))


def _word_ngram_buckets(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram buckets of the padded, lowercased vocabulary and each word's offset."""
    lowercased = pc.utf8_lower(vocabulary)
    # Leading padding also terminates the previous word, so no n-gram has letters from both.
    data, bounds = TextBuffer.of(pc.binary_join_element_wise(PADDING, lowercased, ""))
    return _ngram_buckets(data), bounds


def _extract_features(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's per-bit weight sums followed by its length, all divided by sqrt(length)."""
    words = Words(TextBuffer.of(texts))
    vocabulary, word_ids = words.coded()
    buckets, bounds = _word_ngram_buckets(vocabulary)
    word_features = [
        np.add.reduceat(sum(bit_weights[ids] for ids in buckets), bounds[:-1])
        for bit_weights in weights
    ]
    word_features.append(np.add.reduceat(buckets[0] != _BLANK_BUCKETS[0], bounds[:-1]))
    text_ids = arrays.segment_ids(words.counts)
    sums = np.column_stack(
        [
            np.bincount(text_ids, feature[word_ids], len(texts))
            for feature in word_features
        ]
    )
    return sums / np.sqrt(np.maximum(sums[:, -1:], 1))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["label"].unique().to_pylist():
            words = Words(
                TextBuffer.of(batch["text"].filter(pc.equal(batch["label"], language)))
            )
            vocabulary, word_ids = words.coded()
            buckets, bounds = _word_ngram_buckets(vocabulary)
            occurrences = np.repeat(np.bincount(word_ids), np.diff(bounds))
            counts = sum(
                np.bincount(ids, occurrences, 2**BUCKET_BITS) for ids in buckets
            )
            totals[language] = totals.get(language, 0.0) + counts
    for language, counts in totals.items():
        counts[_BLANK_BUCKETS] = 0
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]
        yield pa.record_batch(columns, ["label", "bucket", "uses"])


def _ngram_frequencies(sample: DataFrame) -> dict[str, np.ndarray]:
    """Return smoothed relative bucket frequencies for each language with at least one sampled n-gram."""
    limit_arrow_batch_size(sample.sparkSession)
    bucket_counts = (
        sample.mapInArrow(_count_ngrams, "label string, bucket long, uses double")
        .groupBy("label", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    frequencies = {}
    for language in bucket_counts["label"].unique().to_pylist():
        language_rows = bucket_counts.filter(pc.equal(bucket_counts["label"], language))
        counts = np.bincount(
            language_rows["bucket"].to_numpy(),
            language_rows["uses"].to_numpy(),
            2**BUCKET_BITS,
        )
        frequencies[language] = counts / counts.sum() + SMOOTHING / len(counts)
    return frequencies


def _fit_logistic(
    signed_features: np.ndarray, sample_weights: np.ndarray, n_iter: int = 25
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, on rows multiplied by their +1 or -1 label."""
    coef = np.zeros(signed_features.shape[1])
    for _ in range(n_iter):
        error = np.exp(-np.logaddexp(0, signed_features @ coef))
        gradient = signed_features.T @ (sample_weights * error) - L2_PENALTY * coef
        hessian = signed_features.T * (
            sample_weights * error * (1 - error)
        ) @ signed_features + L2_PENALTY * np.eye(len(coef))
        coef += np.linalg.solve(hessian, gradient)
    return coef
