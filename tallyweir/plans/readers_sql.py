"""DuckDB reference queries for the message log and consumer group jobs."""

from tallyweir.plans.shared_sql import utc_date, to_epoch_ms

_RECORDS = "(SELECT DISTINCT * FROM message_log)"


def _start_offsets_sql(subscriptions_sql: str) -> str:
    """Build a subquery of partition start offsets for each given ``group_name`` and ``topic``."""
    return f"""(
        SELECT group_name, topic, partition_no, end_offset,
               NOT coalesce(next_offset BETWEEN lowest AND end_offset, false) AS was_reset,
               if(was_reset, lowest, next_offset) AS start_offset
        FROM (SELECT topic, partition_no, min(log_offset) AS lowest,
                     max(log_offset) + 1 AS end_offset
              FROM message_log GROUP BY ALL)
        JOIN ({subscriptions_sql}) USING (topic)
        LEFT JOIN (SELECT group_name, topic, partition_no,
                          first(next_offset ORDER BY commit_no DESC) AS next_offset
                   FROM group_commits GROUP BY ALL) USING (group_name, topic, partition_no))"""


PARTITION_SUMMARY = """
SELECT topic, partition_no, count(*) AS n_rows, count(DISTINCT log_offset) AS n_records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       min(sent_at) AS earliest_at, max(sent_at) AS latest_at
FROM message_log GROUP BY topic, partition_no
"""

OFFSET_GAPS = """
SELECT topic, partition_no,
       lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) + 1 AS gap_start,
       log_offset - 1 AS gap_end, log_offset - gap_start AS n_missing
FROM message_log
QUALIFY n_missing > 0
"""

RESENT_RECORDS = f"""
SELECT topic, partition_no, log_offset,
       min(log_offset) OVER (PARTITION BY topic, partition_no, sent_at, record_key, record_value)
           AS first_offset
FROM {_RECORDS}
QUALIFY log_offset > first_offset
"""

REPLAY_OFFSETS = f"""
WITH dated AS (
    SELECT topic, partition_no, log_offset, {utc_date("sent_at")} AS sent_day FROM {_RECORDS}),
starts AS (
    SELECT topic, partition_no, replay_day,
           min(log_offset) FILTER (sent_day >= replay_day) AS start_offset
    FROM dated JOIN (SELECT DISTINCT topic, sent_day AS replay_day FROM dated) USING (topic)
    GROUP BY topic, partition_no, replay_day)
SELECT topic, partition_no, replay_day, start_offset,
       count(*) FILTER (log_offset >= start_offset) AS n_records
FROM starts JOIN dated USING (topic, partition_no)
GROUP BY topic, partition_no, replay_day, start_offset
"""

GROUP_LAG = f"""
SELECT group_name, topic, partition_no, start_offset, was_reset, end_offset,
       count(DISTINCT log_offset) FILTER (log_offset >= start_offset) AS pending
FROM {_start_offsets_sql("SELECT DISTINCT group_name, topic FROM group_commits")}
JOIN message_log USING (topic, partition_no)
GROUP BY group_name, topic, partition_no, start_offset, was_reset, end_offset
"""

UNREAD_RECORDS = f"""
SELECT topic, partition_no, log_offset, hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM {_start_offsets_sql("SELECT DISTINCT 'main_reader' AS group_name, topic FROM message_log")}
JOIN {_RECORDS} USING (topic, partition_no)
WHERE log_offset >= start_offset
"""

REWINDS = """
SELECT *, (SELECT count(DISTINCT log_offset) FROM message_log m
           WHERE m.topic = c.topic AND m.partition_no = c.partition_no
             AND m.log_offset >= c.next_offset AND m.log_offset < c.previous_offset) AS n_replayed
FROM (SELECT commit_no, group_name, topic, partition_no,
             lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_no)
                 AS previous_offset,
             next_offset
      FROM group_commits QUALIFY next_offset < previous_offset) c
"""

COMMIT_DELAYS = f"""
WITH covered AS (
    SELECT group_name, topic, sent_at, arg_min(committed_at, commit_no) AS covered_at
    FROM {_RECORDS} JOIN group_commits USING (topic, partition_no)
    WHERE next_offset > log_offset
    GROUP BY group_name, topic, partition_no, log_offset, sent_at),
delays AS (SELECT *, {to_epoch_ms("covered_at")} - {to_epoch_ms("sent_at")} AS delay FROM covered)
SELECT group_name, topic, {utc_date("sent_at")} AS sent_day, count(*) AS n_records,
       avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM delays GROUP BY group_name, topic, sent_day
"""

LAG_BY_STAGE = """
WITH staged AS (
    SELECT unnest([1, 2, 3]) AS stage_no, true AS is_read, topic, partition_no, log_offset
    FROM message_log
    UNION ALL
    SELECT unnest([2, 3]), unnest([false, true]), topic, partition_no, log_offset
    FROM later_messages),
placed AS (
    SELECT *, max(log_offset) FILTER (is_read) OVER stage + 1 AS next_offset
    FROM staged WINDOW stage AS (PARTITION BY stage_no, topic, partition_no))
SELECT stage_no, topic, partition_no, next_offset, max(log_offset) + 1 AS end_offset,
       count(DISTINCT log_offset) FILTER (coalesce(log_offset >= next_offset, true)) AS pending
FROM placed GROUP BY ALL
"""
