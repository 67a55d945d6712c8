"""DuckDB reference queries for plans that run multiple streaming jobs concurrently."""

from tallyweir.plans.changelogs_sql import JOINED_COUNTS
from tallyweir.plans.joins_sql import PAIRED_VALUES

COMBINED_JOIN_VALUES = f"""
SELECT 'window' AS job_name, * FROM ({PAIRED_VALUES})
UNION ALL SELECT 'table', word, left_n::VARCHAR, right_n::VARCHAR FROM ({JOINED_COUNTS})
"""

ROWS_READ_BY_RUN = """
WITH sizes AS (
    SELECT unnest(['word_count_stream', 'shared_words_stream']) AS job_name,
           'text_lines' AS source_table, count(*) AS n FROM text_lines
    UNION ALL SELECT 'shared_words_stream', 'reply_lines', count(*) FROM reply_lines
    UNION ALL SELECT 'window_join_stream', 'left_records', count(*) FROM left_records
    UNION ALL SELECT 'window_join_stream', 'right_records', count(*) FROM right_records)
SELECT job_name, source_table, unnest([1, 2]) AS run_no, unnest([n, 0]) AS rows_read FROM sizes
"""
