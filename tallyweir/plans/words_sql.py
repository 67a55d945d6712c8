"""DuckDB reference queries for the batch and streaming word count jobs."""

from tallyweir.plans.shared_sql import (
    from_epoch_ms,
    utc_date,
    interval_index,
    text,
    word_counts,
    words,
)

WORD_COUNTS = f"SELECT word, n FROM {word_counts('text_lines')}"

DISTINCT_RECORD_WORD_COUNTS = (
    f"SELECT word, n FROM {word_counts('(SELECT DISTINCT * FROM text_lines)')}"
)

DOCUMENT_WORD_COUNTS = (
    f"SELECT word, count(*) AS n FROM {words('documents', 'text')} GROUP BY word"
)

TOP_WORDS = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS place, word, n
FROM {word_counts("text_lines")}
WHERE word <> ''
QUALIFY place <= 100
"""

LINE_WORDS = f"""
SELECT partition_no, log_offset, word_no, sent_at, {text("record_key")} AS line_key, word
FROM {words("(SELECT DISTINCT * FROM text_lines)")}
"""

SHARED_WORD_COUNTS = f"""
SELECT word, l.n AS left_n, r.n AS right_n, l.n + r.n AS n
FROM {word_counts("text_lines")} l JOIN {word_counts("reply_lines")} r USING (word)
"""

SHARED_WORD_TOTALS = f"SELECT word, n FROM ({SHARED_WORD_COUNTS})"

UNSHARED_WORD_COUNTS = f"""
SELECT word, if(r.n IS NULL, 'text_lines', 'reply_lines') AS source_table, coalesce(l.n, r.n) AS n
FROM {word_counts("text_lines")} l FULL JOIN {word_counts("reply_lines")} r USING (word)
WHERE l.n IS NULL OR r.n IS NULL
"""

WORD_UPDATES = f"""
SELECT word, row_number() OVER (PARTITION BY word ORDER BY sent_at, partition_no, log_offset) AS n,
       partition_no, log_offset
FROM {words("text_lines")}
"""

SHARED_WORD_UPDATES = f"""
SELECT word, count(*) OVER so_far AS n, side, partition_no, log_offset
FROM (SELECT 'left' AS side, * FROM {words("text_lines")}
      UNION ALL SELECT 'right', * FROM {words("reply_lines")})
WINDOW so_far AS (PARTITION BY word ORDER BY sent_at, side, partition_no, log_offset
                  ROWS UNBOUNDED PRECEDING)
QUALIFY min(side) OVER so_far <> max(side) OVER so_far
"""

MERGED_WORD_UPDATES = f"""
SELECT word, {from_epoch_ms("interval_no * 30000")} AS interval_start,
       sum(count(*)) OVER (PARTITION BY word ORDER BY interval_no)::BIGINT AS n
FROM (SELECT word, {interval_index("sent_at", 30_000_000)} AS interval_no FROM {words("text_lines")})
GROUP BY word, interval_no
"""

VOCABULARY_BY_DAY = f"""
WITH dated AS (
    SELECT word, {utc_date("sent_at")} AS sent_day, min(sent_day) OVER (PARTITION BY word) AS first_day
    FROM {words("text_lines")}),
days AS (
    SELECT sent_day, count(*) AS n_words,
           count(DISTINCT word) FILTER (sent_day = first_day) AS new_words
    FROM dated GROUP BY sent_day)
SELECT *, sum(new_words) OVER (ORDER BY sent_day)::BIGINT AS vocabulary FROM days
"""

VOCABULARY_FORECAST = f"""
WITH points AS (
    SELECT ln(sum(n_words) OVER (ORDER BY sent_day)) AS x, ln(vocabulary) AS y
    FROM ({VOCABULARY_BY_DAY})),
fit AS (
    SELECT count(*) AS n_points, max(x) + ln(10) AS target,
           if(count(*) > 1, regr_intercept(y, x), NULL) AS a,
           if(count(*) > 1, regr_slope(y, x), NULL) AS b
    FROM points)
SELECT n_points, exp(a) AS coefficient, b AS exponent, exp(a + b * target) AS forecast_words
FROM fit
"""
