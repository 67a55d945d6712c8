"""Holdout split and size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from tallyweir.session import freeze

SAMPLING_BUCKETS = 2**40
MAX_LABELS = 500


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% evaluation holdout, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def sample_texts(
    docs: DataFrame, labels: DataFrame, limit: int, *, per_label: bool
) -> DataFrame:
    """Sample the ``text`` and ``label`` of at most ``limit`` documents, in total or per label.

    ``labels`` has ``doc_id`` and ``label``. Sampling is deterministic by id. Rows with a null id or
    label are excluded, null texts become empty, and texts are deduplicated within each label. For
    duplicate ids, the maximum label and text are used. Sampling per label raises ``ValueError`` for
    more than ``MAX_LABELS`` distinct labels, which bounds the number of ids that are broadcast.
    """
    labelled = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            "stratum", xxhash64("label") if per_label else col("label").isNull()
        )
        .withColumn(
            "draw", pmod(xxhash64("doc_id"), lit(SAMPLING_BUCKETS)) / SAMPLING_BUCKETS
        )
    )
    # Downsample first, so the single task that ranks a stratum gets only about twice the limit.
    stratum_sizes = labelled.groupBy("stratum").count().take(MAX_LABELS + 1)
    if len(stratum_sizes) > MAX_LABELS:
        raise ValueError(
            f"a sample cannot be drawn for more than {MAX_LABELS} different labels"
        )
    stratum_size = create_map(
        *(lit(value) for pair in stratum_sizes for value in pair)
    )[col("stratum")]
    downsampled = (
        labelled.filter(col("draw") * stratum_size <= 2 * limit + 50)
        if stratum_sizes
        else labelled
    )
    rank = row_number().over(Window.partitionBy("stratum").orderBy("draw", "doc_id"))
    sampled = downsampled.withColumn("place", rank).filter(col("place") <= limit)
    return freeze(
        docs.select("doc_id", sanitised_text().alias("text"))
        .join(broadcast(sampled.select("doc_id", "label")), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
        .distinct()
    )


def sanitised_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))
