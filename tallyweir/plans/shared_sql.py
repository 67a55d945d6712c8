"""DuckDB expressions for the wire format and tokenization, shared by the ``*_sql`` modules.

The reference queries use straightforward joins and full windows to verify the optimized Spark
implementations. They expect one view per input, named as in ``INPUT_SCHEMAS``.
"""

from __future__ import annotations

# In hex, match a complete UTF-8 sequence, falling back to its longest prefix, then a single byte.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_UNIT = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}?|E0(?:[AB].{_UTF8_CONTINUATION}?)?|ED(?:[89].{_UTF8_CONTINUATION}?)?|E.{_UTF8_CONTINUATION}{{0,2}}"
    f"|F0(?:[9AB].{_UTF8_CONTINUATION}{{0,2}})?|F4(?:8.{_UTF8_CONTINUATION}{{0,2}})?|F[1-3]{_UTF8_CONTINUATION}{{0,3}}|.."
)


def text(bytes_expr: str) -> str:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    sequences_expr = f"regexp_extract_all(hex({bytes_expr}), '{_UTF8_UNIT}')"
    repaired_expr = f"list_transform({sequences_expr}, lambda u: coalesce(try(decode(unhex(u))), chr(65533)))"
    return f"coalesce(try(decode({bytes_expr})), array_to_string({repaired_expr}, ''))"


def wrap_to_int64(int_expr: str) -> str:
    """Convert a 128-bit integer to a signed 64-bit integer, wrapping on overflow."""
    return f"((({int_expr}) + {2**64 + 2**63}) % {2**64} - {2**63})::BIGINT"


def decode_long(bytes_expr: str) -> str:
    """Decode eight bytes as a signed integer; any other length yields null."""
    unsigned_expr = f"('0x' || hex({bytes_expr}))::UBIGINT::HUGEINT"
    return f"CASE WHEN octet_length({bytes_expr}) = 8 THEN {wrap_to_int64(unsigned_expr)} END"


def interval_index(timestamp_expr: str, interval_us: int) -> str:
    """Compute the index of the epoch-aligned interval that contains a timestamp."""
    epoch_us_expr = f"epoch_us({timestamp_expr})"
    return f"({epoch_us_expr} // {interval_us} - ({epoch_us_expr} % {interval_us} < 0)::INT)"


def to_epoch_ms(timestamp_expr: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return interval_index(timestamp_expr, 1000)


def from_epoch_ms(epoch_ms_expr: str) -> str:
    """Convert epoch milliseconds to a timestamp."""
    return f"make_timestamptz((({epoch_ms_expr}) * 1000)::BIGINT)"


def utc_date(timestamp_expr: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def words(table: str, text_expr: str = text("record_value")) -> str:
    """Build a subquery that explodes ``table`` to one row per ``word``, indexed by ``word_no``."""
    # DuckDB lowercases U+0130 to a plain i, whereas full Unicode case mapping adds a combining dot.
    lowercase_expr = f"lower(replace({text_expr}, chr(304), 'i' || chr(775)))"
    return rf"""(
        SELECT * EXCLUDE (line, parts), unnest(parts) AS word,
               (generate_subscripts(parts, 1) - 1)::INT AS word_no
        FROM (SELECT *, regexp_split_to_array(regexp_replace(line, '\W+$', ''), '\W+') AS parts
              FROM (SELECT *, {lowercase_expr} AS line FROM {table})
              WHERE NOT regexp_full_match(line, '\W+')))"""


def word_counts(table: str) -> str:
    """Build a subquery that returns each ``word`` in a text topic and its count ``n``."""
    return f"(SELECT word, count(*) AS n FROM {words(table)} GROUP BY word)"
