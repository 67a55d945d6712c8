"""Streaming jobs that maintain running counts. State never expires, so no data is dropped as late."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType

from tallyweir.operators import counts, sketches
from tallyweir.operators.changelog import count_changelog, current_counts
from tallyweir.operators.records import decode
from tallyweir.sources.files import ClusterPath
from tallyweir.sources.schemas import build_schema
from tallyweir.sources.tables import BatchLog, MergedTable, VersionedTable
from tallyweir.sources.topics import Topic
from tallyweir.streaming.job import (
    StreamJob,
    fan_out,
    immutable_field,
    make_topic_writer,
    sink_field,
    source_field,
)
from tallyweir.streaming.redelivery import write_deduplicated_stream

WORD_COUNT_SCHEMA = build_schema(word=StringType(), n=LongType())
RANKED_WORD_SCHEMA = build_schema(place=IntegerType(), word=StringType(), n=LongType())

DEFAULT_TOP_N = 100


@dataclass(frozen=True, kw_only=True)
class ChangelogJob(StreamJob):
    """Base class for jobs that publish counts ``n`` as a changelog and print the updates."""

    key: ClassVar[str] = "word"

    changelog: Topic = sink_field()

    def publish(self, counts_df: DataFrame) -> DataStreamWriter:
        """Write each batch's updated rows to the changelog and the console."""
        write_changelog = make_topic_writer(
            self.changelog, lambda updates_df: count_changelog(updates_df, self.key)
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            fan_out(write_changelog, self.show)
        )

    def result(self) -> DataFrame:
        """Return the current counts, reconstructed from the published changelog."""
        return current_counts(self.changelog.read()).toDF(self.key, "n")


@dataclass(frozen=True, kw_only=True)
class WordCount(ChangelogJob):
    """Counts the words in ``lines``. Set ``once`` to deduplicate redelivered records."""

    lines: Topic = source_field()
    once: bool = immutable_field(default=False)

    def writer(self) -> DataStreamWriter:
        lines_df = decode(self.read(self.lines)).drop("key", "sent_at")
        if not self.once:
            return self.publish(counts.count_words(lines_df))
        table = MergedTable(self.home / "counts", WORD_COUNT_SCHEMA, counts.add_counts)

        def publish_totals(batch_counts_df: DataFrame, batch_no: int) -> None:
            if not table.has_batch(batch_no):
                totals_df = counts.updated_counts(
                    table.near(batch_counts_df, ["word"]), batch_counts_df
                )
                self.store_and_show(make_topic_writer(self.changelog, count_changelog))(
                    totals_df, batch_no
                )

        def update_counts(deduplicated_df: DataFrame, batch_no: int) -> None:
            fan_out(publish_totals, table.merge)(
                counts.count_words(deduplicated_df), batch_no
            )

        return write_deduplicated_stream(self, lines_df, update_counts)


@dataclass(frozen=True, kw_only=True)
class KeyCount(ChangelogJob):
    """Counts ``records`` by key."""

    key = "key"

    records: Topic = source_field()

    def writer(self) -> DataStreamWriter:
        return self.publish(counts.count_by_key(decode(self.read(self.records))))


@dataclass(frozen=True, kw_only=True)
class SharedWords(ChangelogJob):
    """Publishes the combined count of each word that appears in both topics."""

    left: Topic = source_field()
    right: Topic = source_field()

    def writer(self) -> DataStreamWriter:
        left_df = decode(self.read(self.left))
        right_df = decode(self.read(self.right))
        return self.publish(
            counts.count_shared_words(left_df, right_df).select("word", "n")
        )


@dataclass(frozen=True, kw_only=True)
class WatchWords(StreamJob):
    """Prints each batch's updated word counts and appends them to ``transcript``."""

    lines: Topic = source_field()
    transcript: ClusterPath = sink_field()

    def writer(self) -> DataStreamWriter:
        write_batch = fan_out(
            self.show, BatchLog(self.transcript, WORD_COUNT_SCHEMA).append
        )
        counts_df = counts.count_words(decode(self.read(self.lines)))
        return counts_df.writeStream.outputMode("update").foreachBatch(write_batch)

    def result(self) -> DataFrame:
        """Return all updates so far, with columns ``batch_no``, ``word`` and ``n``."""
        return (
            BatchLog(self.transcript, WORD_COUNT_SCHEMA)
            .read()
            .select("batch_no", "word", "n")
        )


@dataclass(frozen=True, kw_only=True)
class TopWords(StreamJob):
    """Maintains an exact ranking of the ``size`` most frequent words, excluding the empty string.

    Counts only increase, so a word can enter the ranking only in a batch that updates it. Each
    batch is therefore ranked against the previous top N, which avoids a full vocabulary scan.
    """

    lines: Topic = source_field()
    ranking: ClusterPath = sink_field()
    size: int = immutable_field(default=DEFAULT_TOP_N)

    def writer(self) -> DataStreamWriter:
        ranking_table = VersionedTable(self.ranking, RANKED_WORD_SCHEMA)

        def update_ranking(updates_df: DataFrame, batch_no: int) -> None:
            candidates_df = counts.top_words(updates_df, self.size).unionByName(
                self.result()
            )
            latest_counts_df = candidates_df.groupBy("word").agg(F.max("n").alias("n"))
            ranking_table.replace(
                counts.top_words(latest_counts_df, self.size), batch_no
            )

        counts_df = counts.count_words(decode(self.read(self.lines))).filter(
            col("word") != ""
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            fan_out(update_ranking)
        )

    def result(self) -> DataFrame:
        """Return the current ranking, with columns ``place``, ``word`` and ``n``."""
        return VersionedTable(self.ranking, RANKED_WORD_SCHEMA).read()


@dataclass(frozen=True, kw_only=True)
class FrequentWords(StreamJob):
    """Tracks heavy hitters in a sketch of ``size`` counters, regardless of vocabulary size."""

    lines: Topic = source_field()
    summary: ClusterPath = sink_field()
    size: int = immutable_field(default=sketches.SUMMARY_SIZE)

    def writer(self) -> DataStreamWriter:
        summary_table = VersionedTable(self.summary, WORD_COUNT_SCHEMA)

        def update_summary(batch_counts_df: DataFrame, batch_no: int) -> None:
            merged_df = sketches.merge_word_summary(
                summary_table.read(), batch_counts_df, self.size
            )
            summary_table.replace(merged_df, batch_no)

        def write_batch(lines_df: DataFrame, batch_no: int) -> None:
            fan_out(update_summary)(counts.count_words(lines_df), batch_no)

        return (
            decode(self.read(self.lines))
            .select("value")
            .writeStream.foreachBatch(write_batch)
        )

    def result(self, min_share: float = sketches.FREQUENT_SHARE) -> DataFrame:
        """Return the words that may account for at least ``min_share`` of all occurrences so far."""
        summary_df = VersionedTable(self.summary, WORD_COUNT_SCHEMA).read()
        return sketches.frequent_words(summary_df, min_share, self.size)


@dataclass(frozen=True, kw_only=True)
class RestoredWordCount(StreamJob):
    """Bootstraps a count ``table`` from the ``earlier`` changelog, then updates it from ``lines``."""

    earlier: Topic = immutable_field()
    lines: Topic = source_field()
    table: ClusterPath = sink_field()

    def writer(self) -> DataStreamWriter:
        table = self._table()
        # Batch 0 of the table holds the restored counts, so streaming batches are offset by one.
        if not table.has_batch(0):
            table.merge(current_counts(self.earlier.read()), 0)

        def update_counts(lines_df: DataFrame, batch_no: int) -> None:
            table.merge(counts.count_words(lines_df), batch_no + 1)

        return (
            decode(self.read(self.lines))
            .select("value")
            .writeStream.foreachBatch(update_counts)
        )

    def result(self) -> DataFrame:
        """Return the stored counts, with columns ``word`` and ``n``."""
        return self._table().read()

    def _table(self) -> MergedTable:
        return MergedTable(self.table, WORD_COUNT_SCHEMA, counts.add_counts)
