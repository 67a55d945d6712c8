"""DuckDB reference queries for the batch and streaming changelog jobs."""

from tallyweir.plans.shared_sql import (
    utc_date,
    decode_long,
    text,
    word_counts,
    wrap_to_int64,
)


def _updates_sql(table: str) -> str:
    return f"""(
        SELECT DISTINCT partition_no, log_offset, sent_at,
               {text("record_key")} AS word, {decode_long("record_value")} AS n
        FROM {table}
        WHERE record_key IS NOT NULL AND coalesce(octet_length(record_value), 8) = 8)"""


def _latest_counts_sql(table: str) -> str:
    return f"""(
        SELECT word, n, log_offset FROM {_updates_sql(table)}
        WINDOW newest_first AS (PARTITION BY word ORDER BY log_offset DESC, partition_no DESC)
        QUALIFY row_number() OVER newest_first = 1 AND n IS NOT NULL)"""


DECODED_UPDATES = f"""
SELECT DISTINCT partition_no, log_offset, {text("record_key")} AS word, {decode_long("record_value")} AS n,
       CASE WHEN record_value IS NULL THEN 'deleted'
            WHEN octet_length(record_value) = 8 THEN 'count' ELSE 'bad_length' END AS status
FROM left_counts
"""

CURRENT_LEFT_COUNTS = (
    f"SELECT word, n, log_offset FROM {_latest_counts_sql('left_counts')}"
)

CURRENT_RIGHT_COUNTS = f"SELECT word, n FROM {_latest_counts_sql('right_counts')}"

RESTORED_WORD_COUNTS = f"""
SELECT word, {wrap_to_int64("coalesce(saved.n, 0)::HUGEINT + coalesce(fresh.n, 0)")} AS n
FROM {_latest_counts_sql("left_counts")} saved FULL JOIN {word_counts("text_lines")} fresh USING (word)
"""

COUNT_CORRECTIONS = f"""
SELECT word, saved.n AS stored_n, fresh.n
FROM {_latest_counts_sql("left_counts")} saved
FULL JOIN {word_counts("(SELECT DISTINCT * FROM text_lines)")} fresh USING (word)
WHERE saved.n IS DISTINCT FROM fresh.n
"""

DAILY_STATES = f"""
WITH updates AS (SELECT *, {utc_date("sent_at")} AS sent_day FROM {_updates_sql("left_counts")}),
states AS (
    SELECT d.word, d.sent_day AS state_day,
           first(u.n ORDER BY u.log_offset DESC, u.partition_no DESC) AS n
    FROM (SELECT DISTINCT word, sent_day FROM updates) d
    JOIN updates u ON u.word = d.word AND u.sent_day <= d.sent_day
    GROUP BY d.word, d.sent_day)
SELECT *, lead(state_day) OVER (PARTITION BY word ORDER BY state_day) AS until_day FROM states
"""

FALLING_COUNTS = f"""
SELECT partition_no, log_offset, word,
       lag(n) OVER (PARTITION BY word ORDER BY log_offset, partition_no) AS previous_n, n
FROM {_updates_sql("left_counts")}
QUALIFY n < previous_n
"""

COMPACTED_OBJECT_RECORDS = """
SELECT partition_no, log_offset, sent_at, hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM object_records
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_no, record_key ORDER BY log_offset DESC) = 1
"""

COMPACTION_SAVINGS = """
WITH sized AS (
    SELECT *, octet_length(record_key) + coalesce(octet_length(record_value), 0) AS size,
           log_offset = max(log_offset) OVER (PARTITION BY partition_no, record_key) AS is_kept
    FROM (SELECT DISTINCT * FROM object_records WHERE record_key IS NOT NULL))
SELECT partition_no, count(*) AS n_records, sum(size)::BIGINT AS n_bytes,
       count(*) FILTER (is_kept) AS kept_records, sum(size) FILTER (is_kept)::BIGINT AS kept_bytes,
       count(*) FILTER (is_kept AND record_value IS NULL) AS kept_deletions
FROM sized GROUP BY partition_no
"""

JOINED_COUNTS = f"""
SELECT word, l.n AS left_n, r.n AS right_n, {wrap_to_int64("l.n::HUGEINT + r.n")} AS n
FROM {_latest_counts_sql("left_counts")} l JOIN {_latest_counts_sql("right_counts")} r USING (word)
"""

JOINED_COUNT_TOTALS = f"SELECT word, n FROM ({JOINED_COUNTS})"

JOINED_COUNT_UPDATES = f"""
WITH timed AS (
    SELECT *, if(side = 'left', [n], NULL) AS l, if(side = 'right', [n], NULL) AS r,
           max(sent_at) OVER (PARTITION BY word, side ORDER BY log_offset, partition_no) AS reached
    FROM (SELECT 'left' AS side, * FROM {_updates_sql("left_counts")}
          UNION ALL SELECT 'right', * FROM {_updates_sql("right_counts")})),
applied AS (
    SELECT *, row_number() OVER so_far AS step,
           (last_value(l IGNORE NULLS) OVER so_far)[1]::HUGEINT
           + (last_value(r IGNORE NULLS) OVER so_far)[1] AS total
    FROM timed
    WINDOW so_far AS (PARTITION BY word ORDER BY reached, side, log_offset, partition_no)),
emitted AS (
    SELECT * FROM applied
    QUALIFY coalesce(total, lag(total) OVER (PARTITION BY word ORDER BY step)) IS NOT NULL)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY step) AS update_no, side, log_offset,
       {wrap_to_int64("total")} AS n
FROM emitted
"""
