"""Key and word counts. All operators except the ranking accept batch or streaming input.

Each count is one aggregation with a map-side combine, so a hot key shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    count_if,
    desc,
    least,
    row_number,
    when,
)

from tallyweir.functions.arithmetic import wrapping_sum
from tallyweir.functions.words import split_words
from tallyweir.operators.records import (
    LEFT,
    RIGHT,
    union_sides,
    drop_null_key_or_value,
    flat_map_values,
    union_state_and_batch,
)


def count_by_key(records: DataFrame) -> DataFrame:
    """Return the all-time record count ``n`` per ``key``, skipping null keys and null values."""
    return drop_null_key_or_value(records).groupBy("key").agg(count("*").alias("n"))


def explode_words(lines: DataFrame, index: str | None = None) -> DataFrame:
    """Explode each line's ``value`` into one row per ``word``, keeping the other columns."""
    return flat_map_values(lines, split_words("value"), index).withColumnRenamed(
        "value", "word"
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` of each ``word`` across all lines."""
    return explode_words(lines).groupBy("word").agg(count("*").alias("n"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum ``n`` by ``word``, wrapping on 64-bit overflow."""
    return counts.groupBy("word").agg(wrapping_sum("n").alias("n"))


def updated_counts(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the new total ``n`` per ``word`` in ``batch``. A word may have many ``state`` rows."""
    totals = union_state_and_batch(state, batch).groupBy("word")
    totals = totals.agg(F.sum("n").alias("n"), bool_and("is_old").alias("is_old"))
    return totals.filter(~col("is_old")).drop("is_old")


def count_words_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_n``, ``right_n`` and their sum ``n`` for each ``word`` in either input.

    This computes the full outer join of two word counts as a single aggregation. It saves a shuffle
    and works on streams, where Spark cannot join two streaming aggregations.
    """
    side = col("side")
    return (
        explode_words(union_sides(left.select("value"), right.select("value")))
        .groupBy("word")
        .agg(
            count_if(side == LEFT).alias("left_n"),
            count_if(side == RIGHT).alias("right_n"),
        )
        .withColumn("n", col("left_n") + col("right_n"))
    )


def count_shared_words(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of :func:`count_words_by_side` for words that occur in both inputs."""
    return count_words_by_side(left, right).filter(least("left_n", "right_n") > 0)


def count_unshared_words(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``word``, ``side`` and ``n`` for words that occur in only one input."""
    side = when(col("left_n") > 0, LEFT).otherwise(RIGHT)
    counts = count_words_by_side(left, right).filter(least("left_n", "right_n") == 0)
    return counts.select("word", side.alias("side"), "n")


def top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words as ``place`` (rank), ``word`` and ``n``.

    Ties are broken by the byte order of the word.
    """
    sort_order = [desc("n"), asc("word")]
    rank = row_number().over(Window.orderBy(*sort_order))
    return (
        counts.orderBy(*sort_order)
        .limit(limit)
        .select(rank.alias("place"), "word", "n")
    )
