"""Finding licence notices anywhere in a text, with built-in functions only.

Texts are cut into overlapping windows of word shingles, and templates into runs short enough to
lie inside one window wherever they occur. Both get MinHash bands, and a shared band retrieves the
template for that spot. The share of the template's shingles near the spot is then counted exactly.

A run that a window holds has a known least similarity to it. The number of bands, and the rows in
a band, are derived from that, so that such a run fails to collide with a stated small probability.
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweir.llm.license_templates import build_notice_templates
from tallyweir.operators.skew import lookup_join
from tallyweir.session import freeze

MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
STRIDE = 4
RUN_SHINGLES = WINDOW_SHINGLES - STRIDE + 1

LOW_32_BITS_MASK = 2**32 - 1


class LshBanding(NamedTuple):
    """The number of bands, and the shortest run for which a band can afford a second row."""

    bands: int
    two_rows_from: int


def min_jaccard_similarity(run: int, min_containment: float) -> float:
    """The Jaccard similarity of a window to a run of which it holds the required share."""
    shared = math.ceil(run * min_containment - 1e-9)
    return shared / (WINDOW_SHINGLES + run - shared)


def choose_banding(
    shortest_run: int, min_containment: float, miss_probability: float
) -> LshBanding:
    """The fewest bands that keep the promise for every run, with two rows for the longest."""

    def bands_needed(run: int, rows: int) -> int:
        per_band = min_jaccard_similarity(run, min_containment) ** rows
        return math.ceil(math.log(miss_probability) / math.log1p(-per_band))

    runs = range(shortest_run, RUN_SHINGLES + 1)
    bands = max(bands_needed(RUN_SHINGLES, 2), *(bands_needed(run, 1) for run in runs))
    return LshBanding(
        bands, 1 + max((run for run in runs if bands_needed(run, 2) > bands), default=0)
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Each ``doc_id`` and ``license`` found in its whole ``text``, with the best ``containment``.

    ``templates`` has ``license``, ``text`` and ``key_phrase``, by default the common notices. One
    matches where a stretch of text of about its own length holds ``min_containment`` of its 3-word
    shingles and all those of its key phrase. Case and punctuation are ignored.

    Null and empty texts have no licence, and neither have rows with a null id. Rows with equal ids
    pool their findings. Templates without a licence or under three words are ignored, as are all
    other columns.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the containment must be in (0, 1], and the miss probability in (0, 1)"
        )
    templates = _shingle_templates(
        build_notice_templates(docs.sparkSession) if templates is None else templates
    )
    shortest = templates.agg(F.min("run")).first()[0] or RUN_SHINGLES
    banding = choose_banding(shortest, min_containment, miss_probability)
    texts = docs.select("doc_id", "text")

    # Spots are grouped per document, so that a long text is split into words only once more.
    spots = _find_candidate_spans(texts, templates, banding).groupBy("doc_id")
    spots = spots.agg(
        collect_list(struct("template", "start", "length")).alias("spots")
    )
    regions = (
        lookup_join(texts, spots, ["doc_id"])
        .select("doc_id", "spots", _extract_words("text").alias("words"))
        .select("doc_id", "words", inline("spots"))
        .select(
            "doc_id",
            "template",
            F.slice("words", col("start") + 1, "length").alias("words"),
        )
        .select("doc_id", "template", _build_shingles("words").alias("found"))
    )
    containment = F.size(array_intersect("wanted", "found")) / F.size("wanted")
    return (
        lookup_join(
            regions,
            templates.select("template", "license", "wanted", "key"),
            ["template"],
        )
        .filter(
            (containment >= min_containment)
            & (F.size(array_except("key", "found")) == 0)
        )
        .groupBy("doc_id", "license")
        .agg(F.max(containment).alias("containment"))
    )


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _shingle_count(words: str) -> Column:
    return greatest(F.size(words) - SHINGLE_WORDS + 1, lit(0))


def _build_shingles(words: str) -> Column:
    def shingle(_: Column, at: Column) -> Column:
        return array_join(F.slice(words, at + 1, SHINGLE_WORDS), " ")

    return transform(F.slice(words, 1, _shingle_count(words)), shingle)


def _shingle_templates(templates: DataFrame) -> DataFrame:
    key_words = _extract_words(coalesce("key_phrase", lit(""))).alias("key_words")
    return freeze(
        templates.select("license", _extract_words("text").alias("words"), key_words)
        .filter(col("license").isNotNull() & (_shingle_count("words") > 0))
        .distinct()
        .select(
            xxhash64("license", "words", "key_words").alias("template"),
            "license",
            "words",
            least(_shingle_count("words"), lit(RUN_SHINGLES)).alias("run"),
            array_distinct(_build_shingles("words")).alias("wanted"),
            _build_shingles("key_words").alias("key"),
        )
    )


def _find_candidate_spans(
    texts: DataFrame, templates: DataFrame, banding: LshBanding
) -> DataFrame:
    """The stretches of words, by ``start`` and ``length``, in which to look for each template."""
    starts = sequence(lit(0), _shingle_count("words") - col("run"))
    runs = templates.withColumns({"size": F.size("words"), "at": explode(starts)})
    index = _compute_lsh_bands(runs, banding, col("run")).select(
        "band",
        when(col("run") >= banding.two_rows_from, col("second_row")).alias(
            "wanted_row"
        ),
        "template",
        "size",
        col("at").alias("offset"),
    )
    starts = sequence(lit(0), _shingle_count("words"), lit(STRIDE))
    windows = texts.select("doc_id", _extract_words("text").alias("words"))
    windows = windows.withColumn("at", explode(starts))
    # Where the template would begin is rounded, and given room for the words put into it.
    room = ceil(col("size") / 4).cast("int") + WINDOW_SHINGLES
    origin = col("at") - col("offset")
    return (
        lookup_join(_compute_lsh_bands(windows, banding), index, ["band"])
        .filter(col("wanted_row").isNull() | (col("wanted_row") == col("second_row")))
        .select(
            "doc_id",
            "template",
            greatest(origin - pmod(origin, room) - room, lit(0)).alias("start"),
            (col("size") + 3 * room).alias("length"),
        )
        .distinct()
    )


def _minhash_multiplier(band: int, row: int) -> Column:
    """An odd 31-bit number. Multiplying by it modulo 2**32 permutes the shingles' hashes."""
    drawn = int.from_bytes(hashlib.sha256(f"{band} {row}".encode()).digest()[:4], "big")
    return lit(drawn >> 1 | 1).cast("long").alias(f"multiplier_{row}")


def _compute_lsh_bands(
    windows: DataFrame, banding: LshBanding, size: Column | None = None
) -> DataFrame:
    """A row per band of the ``size`` shingles, by default a window, from word ``at`` of ``words``.

    ``band`` holds the band's number and first row, and is the join key. ``second_row`` is compared
    afterwards, so generated code works it out only where the first row has collided.
    """
    hashes = {}
    for place in range(WINDOW_SHINGLES):
        first = col("at") + (place if size is None else least(lit(place), size - 1))
        words = (get("words", first + word) for word in range(SHINGLE_WORDS))
        hashes[f"hash_{place}"] = xxhash64(*words).bitwiseAND(LOW_32_BITS_MASK)

    def min_hash(row: int) -> Column:
        multiplier = col(f"multiplier_{row}")
        return least(
            *((col(name) * multiplier).bitwiseAND(LOW_32_BITS_MASK) for name in hashes)
        )

    def settings(band: int) -> Column:
        number = lit(band << 32).cast("long").alias("number")
        return struct(
            number, _minhash_multiplier(band, 0), _minhash_multiplier(band, 1)
        )

    kept = windows.drop("words").columns
    return (
        windows.withColumns(hashes)
        .select(*kept, *hashes, inline(array(*map(settings, range(banding.bands)))))
        .withColumns({"band": col("number") + min_hash(0), "second_row": min_hash(1)})
        .select(*kept, "band", "second_row")
    )
