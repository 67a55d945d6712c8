"""DuckDB reference queries for the batch and streaming JSON and routing jobs."""

from tallyweir.plans.shared_sql import decode_long, text

_SPACE = r"[ \t\r\n]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_MEMBER = f"({_STRING}){_SPACE}:{_SPACE}({_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_FLAT_OBJECT = rf"^{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*)?\}}"

# An object is valid UTF-8 if its bytes are unchanged after lossy decoding and re-encoding.
_PARSED = f"""(
    WITH found AS (
        SELECT *, regexp_extract({text("record_value")}, '{_FLAT_OBJECT}') AS head
        FROM object_records),
    members AS (
        SELECT *,
               list_reverse([m::JSON ->> '$' FOR m IN regexp_extract_all(head, '{_MEMBER}', 1)])
                   AS fields,
               list_reverse([if(m LIKE '"%', m::JSON ->> '$', nullif(m, 'null'))
                             FOR m IN regexp_extract_all(head, '{_MEMBER}', 2)]) AS contents
        FROM found)
    SELECT partition_no, log_offset, record_key, record_value,
           coalesce(head <> '' AND starts_with(hex(record_value), hex(encode(head)))
                    AND list_has_all(['id', 'name'], fields), false) AS is_valid,
           if(is_valid, contents[list_position(fields, 'id')], NULL) AS object_id,
           if(is_valid, contents[list_position(fields, 'name')], NULL) AS object_name
    FROM members)"""

_UPDATES = f"""(
    SELECT DISTINCT *, {text("record_key")} AS object_key
    FROM {_PARSED}
    WHERE record_key IS NOT NULL AND (is_valid OR record_value IS NULL))"""

_WITH_NUMERIC_KEY = f"""(
    SELECT DISTINCT *, {text("record_key")} AS key_text,
           if(regexp_full_match(key_text, '[+-]?[0-9]+'), try_cast(key_text AS INT), NULL) AS number
    FROM object_records)"""


def _json_text(id_expr: str, name_expr: str) -> str:
    return f"json_object('id', {id_expr}, 'name', {name_expr})::VARCHAR"


_PAYLOAD_JSON = (
    f"if(payload IS NULL, 'null', {_json_text('payload.id', 'payload.name')})"
)

TYPED_OBJECTS = f"""
SELECT DISTINCT partition_no, log_offset, is_valid, object_id, object_name FROM {_PARSED}
"""

CANONICAL_JSON = f"""
SELECT partition_no, log_offset, {_json_text("object_id", "object_name")} AS json_text
FROM {_PARSED} WHERE is_valid
"""

OUTBOX_JSON = f"SELECT message_id, {_PAYLOAD_JSON} AS json_text FROM outbox"

CURRENT_OBJECTS = f"""
SELECT object_key, object_id, object_name FROM {_UPDATES}
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY log_offset DESC, partition_no DESC) = 1
    AND is_valid
"""

OBJECT_VERSIONS = f"""
WITH changes AS (
    SELECT *, (is_valid, object_id, object_name) AS content FROM {_UPDATES}
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY object_key ORDER BY log_offset, partition_no))
SELECT object_key, count(*) FILTER (is_valid) OVER in_order AS version_no, object_id, object_name,
       log_offset AS from_offset, lead(log_offset) OVER in_order AS to_offset
FROM changes
WINDOW in_order AS (PARTITION BY object_key ORDER BY log_offset, partition_no)
QUALIFY is_valid
"""

MESSAGE_COUNTS_BY_OBJECT = f"""
SELECT long_key, object_name, count(*) AS n
FROM (SELECT {decode_long("record_key")} AS long_key FROM message_log WHERE record_value IS NOT NULL)
JOIN ({CURRENT_OBJECTS}) ON long_key::VARCHAR = object_key
GROUP BY long_key, object_name
"""

ROUTING_OUTCOMES = f"""
SELECT partition_no, log_offset,
       CASE WHEN record_key IS NULL THEN 'null_key' WHEN number IS NULL THEN 'not_integer'
            WHEN number % 50 < 0 THEN 'negative' ELSE 'routed' END AS outcome,
       if(outcome = 'routed', number % 50, NULL) AS target_partition
FROM {_WITH_NUMERIC_KEY}
"""

ROUTED_OUTBOX_JSON = f"""
SELECT message_id, long_key, (long_key % 50)::INT AS target_partition, {_PAYLOAD_JSON} AS json_text
FROM outbox
WHERE long_key BETWEEN -2147483648 AND 2147483647 AND long_key % 50 >= 0
"""

PARTITION_LOADS = f"""
SELECT target_partition::INT AS target_partition, count(number) AS n_records,
       count(DISTINCT number) AS n_keys,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       n_records / nullif(avg(n_records) OVER (), 0) AS load_ratio
FROM range(50) targets(target_partition)
LEFT JOIN {_WITH_NUMERIC_KEY} ON number % 50 = target_partition
GROUP BY targets.target_partition
"""
