"""Sketch-based estimates whose memory use does not grow with key or word cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    nth_value,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyweir.functions.clock import utc_day
from tallyweir.operators.counts import explode_words
from tallyweir.operators.records import LEFT, RIGHT, union_sides

# 2**16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_BITS = 16
MERGE_TASKS = 64

# Number of Misra-Gries counters. A count is underestimated by at most 1/2,001 of all occurrences.
SUMMARY_SIZE = 2_000
FREQUENT_SHARE = 0.005


def distinct_keys_by_day(raw: DataFrame) -> DataFrame:
    """Estimate distinct keys per ``side`` and ``sent_day``.

    Returns the daily count as ``day_keys`` and the cumulative count as ``keys_to_date``.
    """
    with_day = raw.withColumn("sent_day", utc_day("sent_at"))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("side").orderBy("sent_day")
    )
    return _build_sketches(with_day, ["side", "sent_day"], "record_key").select(
        "side",
        "sent_day",
        hll_sketch_estimate("sketch").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def vocabulary_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate distinct words in each input, their union and their intersection, as one row."""

    def estimate_distinct_words(*sides: str) -> Column:
        sketch = when(col("side").isin(*sides), col("sketch"))
        return coalesce(hll_sketch_estimate(hll_union_agg(sketch)), lit(0))

    words = explode_words(union_sides(left.select("value"), right.select("value")))
    cardinalities = _build_sketches(words, ["side"], "word").agg(
        estimate_distinct_words(LEFT).alias("left_words"),
        estimate_distinct_words(RIGHT).alias("right_words"),
        estimate_distinct_words(LEFT, RIGHT).alias("all_words"),
    )
    overlap = col("left_words") + col("right_words") - col("all_words")
    return cardinalities.withColumn(
        "both_words", least(greatest(overlap, lit(0)), "left_words", "right_words")
    )


def merge_word_summary(
    summary: DataFrame, counts: DataFrame, capacity: int = SUMMARY_SIZE
) -> DataFrame:
    """Merge exact ``counts`` into a Misra-Gries summary of at most ``capacity`` words.

    Follows Agarwal et al., "Mergeable Summaries" (2012): sum the counters, then subtract the count
    at rank ``capacity + 1`` from all of them. A row with a null word holds the exact total.
    """
    word, n = col("word"), col("n")
    sort_order = [n.desc(), word]
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value(n, capacity + 1).over(global_window), lit(0))
    counters = (
        summary.filter(word.isNotNull())
        .unionByName(counts)
        .groupBy(word)
        .agg(F.sum(n).alias("n"))
        .orderBy(*sort_order)
        .limit(capacity + 1)
        .withColumn("n", n - decrement)
        .filter(n > 0)
    )
    total = summary.filter(word.isNull()).unionByName(counts).agg(F.sum(n).alias("n"))
    return counters.unionByName(total, allowMissingColumns=True)


def frequent_words(
    summary: DataFrame, min_share: float = FREQUENT_SHARE, capacity: int = SUMMARY_SIZE
) -> DataFrame:
    """Return heavy-hitter candidates: words that may make up at least ``min_share`` of the total.

    The output columns are ``word``, ``n_estimate`` and ``n_total``. Each decrement applies equally
    to ``capacity + 1`` counters, which bounds how far a count can be underestimated.
    """
    word, n = col("word"), col("n")
    global_window = Window.partitionBy()
    total = F.sum(when(word.isNull(), n)).over(global_window)
    counter_sum = F.sum(when(word.isNotNull(), n)).over(global_window)
    with_bounds = summary.withColumns(
        {"n_total": total, "at_most": n + (total - counter_sum) / (capacity + 1)}
    )
    return with_bounds.filter(
        word.isNotNull() & (col("at_most") / col("n_total") >= min_share)
    ).select(word, n.alias("n_estimate"), "n_total")


def _build_sketches(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the non-null ``item_col`` values per group.

    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    merge_bucket = spark_partition_id() % MERGE_TASKS
    # Items are hashed first because the sketch would ignore an empty string.
    item_hash = when(col(item_col).isNotNull(), xxhash64(item_col))
    return (
        df.select(*group_cols, item_hash.alias("item"), merge_bucket.alias("lane"))
        .groupBy(*group_cols, "lane")
        .agg(hll_sketch_agg("item", SKETCH_BITS).alias("sketch"))
        .groupBy(*group_cols)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
