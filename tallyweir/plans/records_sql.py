"""DuckDB reference queries for the batch and streaming record jobs."""

from tallyweir.plans.shared_sql import (
    from_epoch_ms,
    utc_date,
    interval_index,
    decode_long,
    to_epoch_ms,
    text,
)


def _decoded_messages_sql(table: str) -> str:
    return f"""(
        SELECT topic, partition_no, log_offset, sent_at,
               {decode_long("record_key")} AS long_key, {text("record_value")} AS body,
               record_value IS NOT NULL AND try(decode(record_value)) IS NULL AS repaired
        FROM {table} WHERE coalesce(octet_length(record_key), 8) = 8)"""


def _random_word(length: int, seed: int) -> str:
    hash_expr = f"('0x' || md5(concat_ws(':', {seed}, record_no, i))[:8])::BIGINT"
    letter_expr = f"chr((if(i = 0, 65, 97) + {hash_expr} % 26)::INT)"
    return f"array_to_string([{letter_expr} FOR i IN range({length})], '')"


def _field_quality(table: str, field: str) -> str:
    return f"""
SELECT '{table}' AS source_table, '{field}' AS field_name, count(*) AS n_rows,
       count(*) - count({field}) AS n_null,
       count(*) FILTER (octet_length({field}) = 0) AS n_empty,
       count({field}) - count(try(decode({field}))) AS n_ill_formed,
       max(octet_length({field})) AS max_bytes
FROM {table}
"""


TYPED_MESSAGES = f"SELECT DISTINCT * FROM {_decoded_messages_sql('message_log')}"

DELIVERED_MESSAGES = (
    f"SELECT * EXCLUDE (sent_at, repaired) FROM {_decoded_messages_sql('message_log')}"
)

MESSAGES_AFTER_END_OFFSET = f"""
SELECT * EXCLUDE (sent_at, repaired) FROM {_decoded_messages_sql("later_messages")} later
WHERE NOT EXISTS (
    SELECT 1 FROM message_log earlier
    WHERE earlier.topic = later.topic AND earlier.partition_no = later.partition_no
      AND earlier.log_offset >= later.log_offset)
"""

OUTBOX_BYTES = f"""
SELECT message_id, lpad(hex(long_key), 16, '0') AS key_hex, hex(encode(body)) AS value_hex,
       {from_epoch_ms(to_epoch_ms("created_at"))} AS sent_at
FROM outbox
"""

SWAPPED_RECORDS = f"""
SELECT {text("record_value")} AS out_key, {text("record_key")} AS out_value, sent_at
FROM left_records
"""

KEY_COUNTS = f"""
SELECT {text("record_key")} AS key_text, count(*) AS n
FROM left_records WHERE record_key IS NOT NULL AND record_value IS NOT NULL
GROUP BY key_text
"""

MIRRORED_RECORDS = f"""
SELECT unnest(['primary', 'mirror']) AS sink_name, partition_no, log_offset,
       {text("record_key")} AS key_text, {text("record_value")} AS value_text
FROM right_records WHERE record_key IS NOT NULL AND record_value IS NOT NULL
"""

ARCHIVED_RECORDS = f"""
SELECT DISTINCT topic, partition_no, log_offset, sent_at, {utc_date("sent_at")} AS sent_day,
       hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM message_log
"""

HOURLY_THROUGHPUT = f"""
SELECT topic, {from_epoch_ms(interval_index("sent_at", 3_600_000_000) + " * 3600000")} AS hour_start,
       count(*) AS n_rows, coalesce(sum(octet_length(record_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM message_log GROUP BY topic, hour_start
"""

FIELD_QUALITY = "UNION ALL".join(
    _field_quality(table, field)
    for table in ("text_lines", "reply_lines", "left_records", "right_records")
    for field in ("record_key", "record_value")
)

NUMBERED_RECORDS = """
SELECT row_number() OVER () - 1 AS record_no, NULL::BIGINT AS long_key,
       'This is record ' || record_no AS body
FROM message_log
"""

RANDOM_WORD_RECORDS = f"""
SELECT record_no, {_random_word(1, 43)} AS key_text, {_random_word(5, 42)} AS value_text
FROM (SELECT row_number() OVER () - 1 AS record_no FROM left_records)
"""
