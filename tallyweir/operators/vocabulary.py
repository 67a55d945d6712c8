"""Vocabulary growth metrics. Word counts never expire words, so vocabulary drives state size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from tallyweir.functions.clock import utc_day
from tallyweir.operators.counts import explode_words

FORECAST_FACTOR = 10


def growth_by_day(lines: DataFrame) -> DataFrame:
    """Count ``n_words`` occurrences, ``new_words`` and cumulative ``vocabulary`` per ``sent_day``."""
    is_word = col("word").isNotNull()
    # Grouping by word and by day separately shuffles the vocabulary once, not once per day.
    totals = (
        explode_words(lines.select(utc_day("sent_at").alias("day"), "value"))
        .groupingSets([["word"], ["day"]], "word", "day")
        .agg(F.min("day").alias("sent_day"), count("*").alias("n"))
    )
    daily_counts = totals.groupBy("sent_day").agg(
        F.sum(when(~is_word, col("n"))).alias("n_words"),
        count_if(is_word).alias("new_words"),
    )
    # The unpartitioned window is safe: there is only one row per calendar day.
    return daily_counts.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("sent_day"))
    )


def forecast_growth(growth: DataFrame, factor: float = FORECAST_FACTOR) -> DataFrame:
    """Fit Heaps' law to :func:`growth_by_day` and extrapolate to ``factor`` times the traffic.

    The model is ``vocabulary = coefficient * occurrences ** exponent``, fitted by log-log least
    squares. With fewer than two days there is no fit, and every column but ``n_points`` is null.
    """
    points = growth.select(
        ln(F.sum("n_words").over(Window.orderBy("sent_day"))).alias("x"),
        ln("vocabulary").alias("y"),
    )
    intercept = regr_intercept("y", "x")
    slope = regr_slope("y", "x")
    return points.agg(
        count("*").alias("n_points"),
        exp(intercept).alias("coefficient"),
        slope.alias("exponent"),
        exp(intercept + slope * (F.max("x") + ln(lit(factor)))).alias("forecast_words"),
    )
