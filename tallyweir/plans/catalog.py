"""Registry of all ready-to-run jobs, indexed by subject and by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweir.plans import (
    changelogs,
    joins,
    objects,
    operations,
    readers,
    records,
    words,
)

Job = Callable[..., DataFrame]

SUBJECTS: dict[str, list[Job]] = {
    "Words": [
        words.word_count_stream,
        words.word_count_once_stream,
        words.shared_words_stream,
        words.watch_updates_live,
        words.top_words_stream,
        words.frequent_words_approx_stream,
        words.word_count,
        words.document_word_count,
        words.tokenize_lines,
        words.shared_words,
        words.unshared_words,
        words.word_count_history,
        words.shared_words_history,
        words.word_count_merged_updates,
        words.vocabulary_growth,
        words.vocabulary_growth_forecast,
        words.vocabulary_overlap_approx,
    ],
    "Time-window joins": [
        joins.window_join_stream,
        joins.window_join_once_stream,
        joins.window_join_counts_stream,
        joins.window_join,
        joins.window_join_on_time,
        joins.window_join_late_pairs,
        joins.window_join_unmatched,
        joins.window_join_fanout,
        joins.join_window_sweep,
        joins.copartition_audit,
        joins.copartition_topics,
        joins.join_match_groups,
        joins.word_window_join,
        joins.late_records,
        joins.lateness_quantiles_approx,
        joins.join_buffer_size,
        joins.distinct_keys_approx,
    ],
    "Changelogs": [
        changelogs.changelog_upsert_stream,
        changelogs.count_tables_join_stream,
        changelogs.word_count_restore,
        changelogs.repair_count_changelog,
        changelogs.consume_count_changelog,
        changelogs.changelog_snapshot,
        changelogs.changelog_daily_states,
        changelogs.changelog_regressions,
        changelogs.compact_changelog,
        changelogs.compaction_savings,
        changelogs.count_tables_join,
        changelogs.count_tables_join_history,
    ],
    "JSON objects and routing": [
        objects.normalize_json_stream,
        objects.object_table_upsert_stream,
        objects.ingest_json,
        objects.export_json,
        objects.json_reject_report,
        objects.object_versions,
        objects.message_counts_by_object,
        objects.route_by_key,
        objects.publish_routed_objects,
        objects.routing_balance,
    ],
    "Plain records": [
        records.consume_messages_stream,
        records.consume_from_latest,
        records.count_by_key_stream,
        records.fan_out_stream,
        records.archive_topics_stream,
        records.topic_throughput_stream,
        records.publish_and_read_back,
        records.broker_round_trip,
        records.export_records,
        records.ingest_records,
        records.swap_key_value,
        records.count_by_key,
        records.raw_record_quality,
        records.numbered_records,
        records.random_word_records,
    ],
    "Logs and reader groups": [
        readers.delivery_report,
        readers.offset_gaps,
        readers.resent_records,
        readers.replay_offsets_by_day,
        readers.consumer_lag,
        readers.commit_rewinds,
        readers.commit_delay,
        readers.resume_from_commits,
        readers.reader_positions_stream,
    ],
    "Operations": [
        operations.run_and_restart_jobs,
        operations.run_joins_with_joiner,
        operations.stream_progress_report,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in SUBJECTS.values() for job in jobs}
