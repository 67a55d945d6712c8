"""DuckDB reference queries for the batch and streaming time-window joins and their reports."""

from tallyweir.plans.shared_sql import (
    from_epoch_ms,
    interval_index,
    to_epoch_ms,
    text,
    words,
)

_RECORDS_CTE = f"""
records AS (
    SELECT *, {text("record_key")} AS join_key, {text("record_value")} AS value,
           {to_epoch_ms("sent_at")} AS ms,
           max(ms) OVER (PARTITION BY side, partition_no ORDER BY log_offset) - ms AS late_ms,
           row_number() OVER (ORDER BY side, partition_no, log_offset) AS row_id
    FROM (SELECT 'left' AS side, * FROM left_records
          UNION ALL SELECT 'right', * FROM right_records)),
complete AS (SELECT * FROM records WHERE record_key IS NOT NULL AND record_value IS NOT NULL)
"""


def _pairs_cte(window_ms: int = 30_000) -> str:
    return f"""{_RECORDS_CTE},
pairs AS (
    SELECT l.join_key, l, r
    FROM (SELECT * FROM complete WHERE side = 'left') l
    JOIN (SELECT * FROM complete WHERE side = 'right') r
      ON l.join_key = r.join_key AND abs(l.ms - r.ms) <= {window_ms})
"""


SWAPPED_PAIRS = f"""
WITH {_pairs_cte()}
SELECT l.value || '-' || r.value AS out_key, join_key AS out_value,
       {from_epoch_ms("greatest(l.ms, r.ms)")} AS paired_at
FROM pairs
"""

PAIRED_VALUES = f"""
WITH {_pairs_cte()}
SELECT join_key, l.value AS left_value, r.value AS right_value FROM pairs
"""

ON_TIME_SWAPPED_PAIRS = (
    f"{SWAPPED_PAIRS} WHERE greatest(l.late_ms, r.late_ms) <= 86400000"
)

LATE_SWAPPED_PAIRS = f"{SWAPPED_PAIRS} WHERE greatest(l.late_ms, r.late_ms) > 86400000"

VALUE_COMBINATION_COUNTS = (
    f"SELECT out_key, count(*) AS n FROM ({SWAPPED_PAIRS}) GROUP BY out_key"
)

TRACED_PAIRS = f"""
WITH {_pairs_cte()}
SELECT DISTINCT l.partition_no AS left_partition, l.log_offset AS left_offset,
       r.partition_no AS right_partition, r.log_offset AS right_offset,
       join_key, l.value || '-' || r.value AS joined_value
FROM pairs
"""

UNMATCHED_RECORDS = f"""
WITH {_pairs_cte()}
SELECT DISTINCT side, partition_no, log_offset,
       CASE WHEN record_key IS NULL THEN 'null_key'
            WHEN record_value IS NULL THEN 'null_value'
            WHEN EXISTS (FROM complete c
                         WHERE c.join_key = records.join_key AND c.side <> records.side)
            THEN 'outside_window' ELSE 'no_such_key' END AS reason
FROM records
WHERE row_id NOT IN (SELECT unnest([l.row_id, r.row_id]) FROM pairs)
"""

PAIRS_BY_KEY = f"""
WITH {_pairs_cte()},
partners AS (SELECT l.row_id AS row_id, count(*) AS n FROM pairs GROUP BY ALL)
SELECT join_key, count(*) FILTER (side = 'left') AS left_n,
       count(*) FILTER (side = 'right') AS right_n,
       coalesce(sum(n), 0)::BIGINT AS n_pairs, coalesce(max(n), 0) AS max_partners
FROM complete LEFT JOIN partners USING (row_id)
GROUP BY join_key
"""

PAIRS_BY_WINDOW = f"""
WITH {_pairs_cte(300_000)}
SELECT window_seconds, count(join_key) AS n_pairs,
       count(DISTINCT l.row_id) AS left_matched, count(DISTINCT r.row_id) AS right_matched
FROM (SELECT unnest([0, 1, 5, 15, 30, 60, 300]) AS window_seconds)
LEFT JOIN pairs ON abs(l.ms - r.ms) <= window_seconds * 1000
GROUP BY window_seconds
"""

SCATTERED_KEYS = f"""
WITH {_pairs_cte()},
spread AS (SELECT join_key, count(DISTINCT partition_no) AS n_partitions FROM complete GROUP BY ALL)
SELECT join_key, n_partitions, count(l) AS n_pairs,
       count(*) FILTER (l.partition_no <> r.partition_no) AS missed_pairs
FROM spread LEFT JOIN pairs USING (join_key)
WHERE n_partitions > 1
GROUP BY join_key, n_partitions
"""

WORD_PAIR_COUNTS = f"""
SELECT word, count(*) AS n_pairs
FROM (SELECT word, {to_epoch_ms("sent_at")} AS ms FROM {words("text_lines")}) l
JOIN (SELECT word, {to_epoch_ms("sent_at")} AS ms FROM {words("reply_lines")}) r USING (word)
WHERE abs(l.ms - r.ms) <= 30000
GROUP BY word
"""

LATE_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT DISTINCT side, partition_no, log_offset, sent_at, late_ms
FROM records WHERE late_ms > 86400000
"""

BUFFERED_RECORDS_BY_HOUR = f"""
WITH {_RECORDS_CTE},
hourly AS (SELECT *, {interval_index("sent_at", 3_600_000_000)} AS hour_no FROM complete),
held AS (
    SELECT h.side, h.hour_no, count(*) AS n,
           sum(octet_length(record_key) + octet_length(record_value)) AS size
    FROM (SELECT DISTINCT side, hour_no FROM hourly) h
    JOIN hourly r ON r.side = h.side AND r.hour_no BETWEEN h.hour_no - 23 AND h.hour_no
    GROUP BY h.side, h.hour_no, r.record_key)
SELECT side, {from_epoch_ms("hour_no * 3600000")} AS hour_start, sum(n)::BIGINT AS held_rows,
       sum(size)::BIGINT AS held_bytes, max(n) AS max_key_rows
FROM held GROUP BY side, hour_no
"""
