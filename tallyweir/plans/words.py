"""Word count jobs for the text topics ``text_lines`` and ``reply_lines``.

All jobs tokenize with :func:`tallyweir.functions.words.split_words`, so empty tokens count as
words. Unless otherwise noted, redelivered and late rows are included.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyweir.operators import counts, history, sketches, vocabulary
from tallyweir.operators.records import LEFT, decode, deduplicate_by_position
from tallyweir.plans.places import Inputs, Outputs, LocationLike
from tallyweir.streaming.counts import (
    FrequentWords,
    SharedWords,
    TopWords,
    WatchWords,
    WordCount,
)
from tallyweir.streaming.runner import catch_up


def word_count_job(inputs: Inputs, outputs: Outputs) -> WordCount:
    """Build the job for :func:`word_count_stream`."""
    lines = inputs.topic("text_lines")
    changelog = outputs.topic("changelog")
    return WordCount(**outputs.identity, lines=lines, changelog=changelog)


def word_count_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain a running count of every word in a text topic, published as a changelog.

    Each batch of ``text_lines`` appends its updated counts to the topic ``changelog``, as a UTF-8
    key and an 8-byte count, and prints them. Counts never expire, so they only increase. Returns
    ``word`` and ``n`` as materialized from the changelog.
    """
    outputs = Outputs(spark, out_dir, "word_count_stream")
    return catch_up(word_count_job(Inputs(spark, data_dir), outputs))


def word_count_once_job(inputs: Inputs, outputs: Outputs) -> WordCount:
    """The job behind :func:`word_count_once_stream`."""
    lines = inputs.topic("text_lines")
    changelog = outputs.topic("changelog")
    return WordCount(**outputs.identity, lines=lines, changelog=changelog, once=True)


def word_count_once_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain a running word count, deduplicating redelivered records.

    Use this for at-least-once sources. ``text_lines`` is deduplicated by partition and offset, with
    state that never expires and survives restarts; the same text at another offset is counted
    again. Publishes ``changelog``, and returns its ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "word_count_once_stream")
    return catch_up(word_count_once_job(Inputs(spark, data_dir), outputs))


def shared_words_job(inputs: Inputs, outputs: Outputs) -> SharedWords:
    """Build the job for :func:`shared_words_stream`."""
    return SharedWords(
        **outputs.identity,
        left=inputs.topic("text_lines"),
        right=inputs.topic("reply_lines"),
        changelog=outputs.topic("changelog"),
    )


def shared_words_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain the combined count of each word that appears in both text topics.

    Words in ``text_lines`` and ``reply_lines`` are counted from the start, but a word is emitted to
    the topic ``changelog`` and the console only once it has appeared in both. Returns that
    changelog's ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "shared_words_stream")
    return catch_up(shared_words_job(Inputs(spark, data_dir), outputs))


def watch_updates_job(inputs: Inputs, outputs: Outputs) -> WatchWords:
    """Build the job for :func:`watch_updates_live`."""
    lines = inputs.topic("text_lines")
    transcript = outputs.folder("transcript")
    return WatchWords(**outputs.identity, lines=lines, transcript=transcript)


def watch_updates_live(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Print each batch's word count updates, to confirm that a topic is receiving data.

    Every word updated by a batch of ``text_lines`` is written to the console and ``transcript``
    with its new count. Returns the transcript: ``batch_no``, ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "watch_updates_live")
    return catch_up(watch_updates_job(Inputs(spark, data_dir), outputs))


def top_words_job(inputs: Inputs, outputs: Outputs) -> TopWords:
    """Build the job for :func:`top_words_stream`."""
    lines = inputs.topic("text_lines")
    ranking = outputs.folder("ranking")
    return TopWords(**outputs.identity, lines=lines, ranking=ranking)


def top_words_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Maintain an exact ranking of a text topic's 100 most frequent words.

    Each batch of ``text_lines`` overwrites the table ``ranking``, which a dashboard can poll. Empty
    tokens are excluded, and ties are broken by byte order. Returns ``place``, ``word`` and ``n``.
    """
    outputs = Outputs(spark, out_dir, "top_words_stream")
    return catch_up(top_words_job(Inputs(spark, data_dir), outputs))


def frequent_words_job(inputs: Inputs, outputs: Outputs) -> FrequentWords:
    """Build the job for :func:`frequent_words_approx_stream`."""
    lines = inputs.topic("text_lines")
    summary = outputs.folder("summary")
    return FrequentWords(**outputs.identity, lines=lines, summary=summary)


def frequent_words_approx_stream(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Track heavy hitters (words with at least 0.5% of all occurrences) using fixed-size state.

    Use this when the vocabulary of ``text_lines`` is too large to keep in state. The table
    ``summary`` holds 2,000 counters. Returns ``word``, the exact ``n_total`` of all occurrences,
    and ``n_estimate``, which undercounts by at most 0.05% of that total.
    """
    outputs = Outputs(spark, out_dir, "frequent_words_approx_stream")
    return catch_up(frequent_words_job(Inputs(spark, data_dir), outputs))


def word_count(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Count the words in an entire topic, and store the result.

    This is the stateless batch equivalent of the running count of ``text_lines``. Overwrites the
    table ``counts``, and returns its ``word`` and ``n``.
    """
    counts_df = counts.count_words(Inputs(spark, data_dir).text("text_lines"))
    return Outputs(spark, out_dir, "word_count").store("counts", counts_df)


def document_word_count(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Count the words in stored documents, using the same tokenization as for text topics.

    Returns ``word`` and ``n`` over the full ``text`` of all ``documents``, including duplicates.
    """
    documents_df = Inputs(spark, data_dir).read_spread("documents")
    return counts.count_words(documents_df.select(col("text").alias("value")))


def tokenize_lines(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Explode each text record into one row per word, keeping its key, timestamp and position.

    Redeliveries in ``text_lines`` are dropped. Returns the position, zero-based ``word_no``,
    ``sent_at``, ``line_key`` and ``word``.
    """
    lines_df = decode(
        deduplicate_by_position(Inputs(spark, data_dir).read("text_lines"))
    )
    return counts.explode_words(lines_df, index="word_no").select(
        "partition_no",
        "log_offset",
        "word_no",
        "sent_at",
        col("key").alias("line_key"),
        "word",
    )


def shared_words(
    spark: SparkSession, data_dir: LocationLike, out_dir: LocationLike | None = None
) -> DataFrame:
    """Sum the counts of words that appear in both text topics, and store the totals.

    Overwrites the table ``totals`` and returns it: ``word``, ``left_n`` from ``text_lines``,
    ``right_n`` from ``reply_lines``, and their sum ``n``.
    """
    totals_df = counts.count_shared_words(*_read_lines_and_replies(spark, data_dir))
    return Outputs(spark, out_dir, "shared_words").store("totals", totals_df)


def unshared_words(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """List words that appear in only one text topic and are therefore absent from shared totals.

    Returns ``word``, its count ``n``, and ``text_lines`` or ``reply_lines`` as ``source_table``.
    """
    source_table = when(col("side") == LEFT, "text_lines").otherwise("reply_lines")
    unshared_df = counts.count_unshared_words(*_read_lines_and_replies(spark, data_dir))
    return unshared_df.select("word", source_table.alias("source_table"), "n")


def word_count_history(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """List each update to the running word count, with its source record.

    ``text_lines`` is replayed by timestamp, then position, so any count can be traced to a record.
    Returns one row per occurrence: ``word``, its running count ``n`` starting at 1, and the
    record's position.
    """
    return history.word_updates(Inputs(spark, data_dir).text("text_lines"))


def shared_words_history(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """List each update to the shared-word totals, with its join side and source record.

    ``text_lines`` is the left ``side`` and ``reply_lines`` the right. Returns one row per
    occurrence once the ``word`` has appeared on both sides: its total ``n``, the side and the
    position.
    """
    return history.shared_word_updates(*_read_lines_and_replies(spark, data_dir))


def word_count_merged_updates(
    spark: SparkSession,
    data_dir: LocationLike,
    *,
    interval: timedelta = history.COMMIT_INTERVAL,
) -> DataFrame:
    """Rebuild the word count changelog with updates merged per ``interval`` (default 30 seconds).

    The row count shows the savings over publishing every update. Returns one row per ``word`` and
    ``interval_start`` in which it occurs in ``text_lines``, with the cumulative count ``n``.
    """
    return history.word_updates_by_interval(
        Inputs(spark, data_dir).text("text_lines"), interval
    )


def vocabulary_growth(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Report the daily growth of the word count table, whose entries never expire.

    Returns, per ``sent_day`` of ``text_lines``, the ``n_words`` occurrences, the ``new_words``
    first seen that day, and the cumulative ``vocabulary`` size.
    """
    return vocabulary.growth_by_day(Inputs(spark, data_dir).text("text_lines"))


def vocabulary_growth_forecast(
    spark: SparkSession,
    data_dir: LocationLike,
    *,
    factor: float = vocabulary.FORECAST_FACTOR,
) -> DataFrame:
    """Forecast the word count table's size at ``factor`` (default 10) times the volume so far.

    Fits a power law to the daily growth of ``text_lines``. Returns one row: the ``n_points`` days
    used, the fitted ``coefficient`` and ``exponent``, and ``forecast_words``.
    """
    return vocabulary.forecast_growth(vocabulary_growth(spark, data_dir), factor)


def vocabulary_overlap_approx(spark: SparkSession, data_dir: LocationLike) -> DataFrame:
    """Estimate both vocabulary sizes and their overlap, using sketches to avoid shuffling words.

    Run this before the shared-word job: ``all_words`` estimates its state size and ``both_words``
    its output size. ``left_words`` and ``right_words`` are the vocabulary sizes of ``text_lines``
    and ``reply_lines`` respectively.
    """
    return sketches.vocabulary_overlap(*_read_lines_and_replies(spark, data_dir))


def _read_lines_and_replies(
    spark: SparkSession, data_dir: LocationLike
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.text("text_lines"), inputs.text("reply_lines")
