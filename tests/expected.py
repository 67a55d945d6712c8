"""Map each job whose result can be expressed exactly in SQL to its reference query."""

from tallyweir.plans import (
    changelogs,
    changelogs_sql,
    joins,
    joins_sql,
    objects,
    objects_sql,
    operations,
    operations_sql,
    readers,
    readers_sql,
    records,
    records_sql,
    words,
    words_sql,
)

EXPECTED_SQL = {
    words.word_count_stream: words_sql.WORD_COUNTS,
    words.word_count_once_stream: words_sql.DISTINCT_RECORD_WORD_COUNTS,
    words.shared_words_stream: words_sql.SHARED_WORD_TOTALS,
    words.top_words_stream: words_sql.TOP_WORDS,
    words.word_count: words_sql.WORD_COUNTS,
    words.document_word_count: words_sql.DOCUMENT_WORD_COUNTS,
    words.tokenize_lines: words_sql.LINE_WORDS,
    words.shared_words: words_sql.SHARED_WORD_COUNTS,
    words.unshared_words: words_sql.UNSHARED_WORD_COUNTS,
    words.word_count_history: words_sql.WORD_UPDATES,
    words.shared_words_history: words_sql.SHARED_WORD_UPDATES,
    words.word_count_merged_updates: words_sql.MERGED_WORD_UPDATES,
    words.vocabulary_growth: words_sql.VOCABULARY_BY_DAY,
    words.vocabulary_growth_forecast: words_sql.VOCABULARY_FORECAST,
    joins.window_join_stream: joins_sql.SWAPPED_PAIRS,
    joins.window_join_once_stream: joins_sql.TRACED_PAIRS,
    joins.window_join_counts_stream: joins_sql.VALUE_COMBINATION_COUNTS,
    joins.window_join: joins_sql.SWAPPED_PAIRS,
    joins.window_join_on_time: joins_sql.ON_TIME_SWAPPED_PAIRS,
    joins.window_join_late_pairs: joins_sql.LATE_SWAPPED_PAIRS,
    joins.window_join_unmatched: joins_sql.UNMATCHED_RECORDS,
    joins.window_join_fanout: joins_sql.PAIRS_BY_KEY,
    joins.join_window_sweep: joins_sql.PAIRS_BY_WINDOW,
    joins.copartition_audit: joins_sql.SCATTERED_KEYS,
    joins.word_window_join: joins_sql.WORD_PAIR_COUNTS,
    joins.late_records: joins_sql.LATE_RECORDS,
    joins.join_buffer_size: joins_sql.BUFFERED_RECORDS_BY_HOUR,
    changelogs.changelog_upsert_stream: changelogs_sql.CURRENT_RIGHT_COUNTS,
    changelogs.count_tables_join_stream: changelogs_sql.JOINED_COUNT_TOTALS,
    changelogs.word_count_restore: changelogs_sql.RESTORED_WORD_COUNTS,
    changelogs.repair_count_changelog: changelogs_sql.COUNT_CORRECTIONS,
    changelogs.consume_count_changelog: changelogs_sql.DECODED_UPDATES,
    changelogs.changelog_snapshot: changelogs_sql.CURRENT_LEFT_COUNTS,
    changelogs.changelog_daily_states: changelogs_sql.DAILY_STATES,
    changelogs.changelog_regressions: changelogs_sql.FALLING_COUNTS,
    changelogs.compact_changelog: changelogs_sql.COMPACTED_OBJECT_RECORDS,
    changelogs.compaction_savings: changelogs_sql.COMPACTION_SAVINGS,
    changelogs.count_tables_join: changelogs_sql.JOINED_COUNTS,
    changelogs.count_tables_join_history: changelogs_sql.JOINED_COUNT_UPDATES,
    objects.normalize_json_stream: objects_sql.CANONICAL_JSON,
    objects.object_table_upsert_stream: objects_sql.CURRENT_OBJECTS,
    objects.ingest_json: objects_sql.TYPED_OBJECTS,
    objects.export_json: objects_sql.OUTBOX_JSON,
    objects.object_versions: objects_sql.OBJECT_VERSIONS,
    objects.message_counts_by_object: objects_sql.MESSAGE_COUNTS_BY_OBJECT,
    objects.route_by_key: objects_sql.ROUTING_OUTCOMES,
    objects.publish_routed_objects: objects_sql.ROUTED_OUTBOX_JSON,
    objects.routing_balance: objects_sql.PARTITION_LOADS,
    records.consume_messages_stream: records_sql.DELIVERED_MESSAGES,
    records.consume_from_latest: records_sql.MESSAGES_AFTER_END_OFFSET,
    records.count_by_key_stream: records_sql.KEY_COUNTS,
    records.fan_out_stream: records_sql.MIRRORED_RECORDS,
    records.archive_topics_stream: records_sql.ARCHIVED_RECORDS,
    records.topic_throughput_stream: records_sql.HOURLY_THROUGHPUT,
    records.export_records: records_sql.OUTBOX_BYTES,
    records.ingest_records: records_sql.TYPED_MESSAGES,
    records.swap_key_value: records_sql.SWAPPED_RECORDS,
    records.count_by_key: records_sql.KEY_COUNTS,
    records.raw_record_quality: records_sql.FIELD_QUALITY,
    records.numbered_records: records_sql.NUMBERED_RECORDS,
    records.random_word_records: records_sql.RANDOM_WORD_RECORDS,
    readers.delivery_report: readers_sql.PARTITION_SUMMARY,
    readers.offset_gaps: readers_sql.OFFSET_GAPS,
    readers.resent_records: readers_sql.RESENT_RECORDS,
    readers.replay_offsets_by_day: readers_sql.REPLAY_OFFSETS,
    readers.consumer_lag: readers_sql.GROUP_LAG,
    readers.commit_rewinds: readers_sql.REWINDS,
    readers.commit_delay: readers_sql.COMMIT_DELAYS,
    readers.reader_positions_stream: readers_sql.LAG_BY_STAGE,
    readers.resume_from_commits: readers_sql.UNREAD_RECORDS,
    operations.run_joins_with_joiner: operations_sql.COMBINED_JOIN_VALUES,
    operations.run_and_restart_jobs: operations_sql.ROWS_READ_BY_RUN,
}
