"""Deterministically reconstruct the changelog of a running word count from stored lines.

A live stream merges updates depending on its micro-batch boundaries. These operators use an
explicit order instead: by ``sent_at``, then left before right, then by position.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyweir.functions.clock import interval_start
from tallyweir.operators.counts import explode_words
from tallyweir.operators.ordered import (
    running_sum,
    scan_whole,
    sort_partition_id,
    with_sort_index,
)
from tallyweir.operators.records import RIGHT, union_sides, position_columns
from tallyweir.session import shuffle_partitions

COMMIT_INTERVAL = timedelta(seconds=30)


def word_updates(lines: DataFrame) -> DataFrame:
    """Return one row per occurrence: ``word``, its running count ``n`` and the line's position."""
    return _running_counts(lines, n=lit(1)).select(
        "word", "n", *position_columns(lines)
    )


def shared_word_updates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per occurrence once a word is in both inputs; ``n`` is the combined count."""
    lines = union_sides(left, right)
    updates = _running_counts(
        lines, n=lit(1), right_n=(col("side") == RIGHT).cast("int")
    )
    shared = updates.filter(col("right_n").between(1, col("n") - 1))
    return shared.select("word", "n", *position_columns(lines))


def word_updates_by_interval(
    lines: DataFrame, interval: timedelta = COMMIT_INTERVAL
) -> DataFrame:
    """Return the cumulative count ``n`` per ``word`` and ``interval_start`` in which it occurs.

    Counts are as of the end of the interval. Occurrences are pre-aggregated, so a word's window
    partition has at most one row per interval (2,880 per day by default), however common the word.
    """
    word_window = Window.partitionBy("word").orderBy("interval_start")
    return (
        explode_words(
            lines.select(
                interval_start("sent_at", interval).alias("interval_start"), "value"
            )
        )
        .groupBy("word", "interval_start")
        .agg(count("*").alias("n"))
        .withColumn(
            "n", F.sum("n").over(word_window.rowsBetween(Window.unboundedPreceding, 0))
        )
    )


def _running_counts(lines: DataFrame, **weights: Column) -> DataFrame:
    """Return each occurrence of a ``word`` with per-word running sums of the lines' ``weights``.

    Occurrences far outnumber lines, so they are never shuffled. Each task gets an equal range of
    the sorted lines, plus its words' sums from earlier ranges as synthetic one-word lines.
    """
    order = ["sent_at", *position_columns(lines)]
    indexed = with_sort_index(lines.select(*order, "value"), *order)
    indexed = indexed.withColumns({"task": sort_partition_id("place"), **weights})
    totals = (
        explode_words(indexed)
        .groupBy("word", "task")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
    preceding_sums = {name: running_sum(name).before() for name in weights}
    carry_rows = scan_whole(totals, ["word"], ["task"], **preceding_sums).dropna()

    # Carry rows have a null sort index (`place`), so they sort first in their partition.
    partitioned = indexed.unionByName(
        carry_rows.withColumnRenamed("word", "value"), allowMissingColumns=True
    ).repartitionById(shuffle_partitions(lines.sparkSession), "task")
    running_sums = {name: running_sum(name) for name in weights}
    counted = scan_whole(
        explode_words(partitioned), ["word", "task"], ["place"], **running_sums
    )
    return counted.filter(col("place").isNotNull())
