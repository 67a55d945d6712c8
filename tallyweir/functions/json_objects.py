"""Strict JSON encoding and decoding for flat objects whose fields are nullable strings.

Spark's ``from_json`` cannot validate these: it ignores unknown fields, converts nested values to
strings and rewrites ``2.50`` as ``2.5``. Flat objects form a regular language, so one regex both
validates a payload and captures its values verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    concat,
    from_json,
    json_object_keys,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.functions.wire import Codec, encode_text

OBJECT_FIELDS = ("id", "name")

# Whitespace and scalars as defined in RFC 8259. Possessive quantifiers keep matching time linear
# and stack usage constant, regardless of payload length.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
STRING_PATTERN = (
    f'"{UNESCAPED_CHARS_PATTERN}(?:{ESCAPE_PATTERN}{UNESCAPED_CHARS_PATTERN})*+"'
)
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
SCALAR_PATTERN = f"{STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

REPLACEMENT_CHARACTER = "\ufffd"


def object_json(payload: ColumnOrName) -> Column:
    """Serialize a struct to compact JSON, keeping null fields; a null struct gives ``"null"``."""
    return coalesce(to_json(payload, {"ignoreNullFields": "false"}), lit("null"))


def encode_object(payload: ColumnOrName) -> Column:
    """Encode the output of :func:`object_json` as UTF-8 bytes."""
    return encode_text(object_json(payload))


def decode_object(raw: ColumnOrName, fields: Sequence[str] = OBJECT_FIELDS) -> Column:
    """Parse a payload into a struct of strings, or return null if it is invalid.

    A valid payload starts with a strict JSON object in well-formed UTF-8 whose keys are all in
    ``fields`` and whose values are all scalars; trailing content is ignored. Numbers and booleans
    are kept verbatim, missing fields are null, and duplicate keys take the last value. An escaped
    unpaired surrogate has no UTF-8 encoding and becomes ``?``, as it does in any JVM application.
    """
    captures = _extract_groups(
        _decode_payload(raw), _object_pattern(fields), len(fields) + 1
    )

    def build_struct(tokens: Column) -> Column:
        values = [
            _decode_scalar(tokens[index]).alias(field)
            for index, field in enumerate(fields)
        ]
        return when(tokens[len(fields)] == "}", struct(*values))

    # Passing the captures through a lambda evaluates the regex once instead of once per reference.
    return transform(array(captures), build_struct)[0]


def payload_outcome(raw: ColumnOrName, fields: Sequence[str] = OBJECT_FIELDS) -> Column:
    """Return ``valid``, or the first reason :func:`decode_object` rejects the payload.

    The reasons are ``no_payload``, ``empty``, ``not_object``, ``malformed``, ``unknown_field`` and
    ``nested_value``.
    """
    text = _decode_payload(raw)
    # Mask non-ASCII characters, because Spark's parser mistakes some of them for hex digits.
    ascii_text = regexp_replace(text, r"\P{ASCII}", "~")
    parsed = from_json(ascii_text, "corrupt string", STRICT_JSON_OPTIONS)
    unknown_fields = array_except(json_object_keys(text), lit(list(fields)))
    return (
        when(text.isNull(), "no_payload")
        .when(text.rlike(_object_pattern(fields)), "valid")
        .when(text.rlike(rf"\A{WHITESPACE_PATTERN}\z"), "empty")
        .when(~text.rlike(rf"\A{WHITESPACE_PATTERN}\{{"), "not_object")
        .when(parsed["corrupt"].isNotNull(), "malformed")
        .when(array_size(unknown_fields) > 0, "unknown_field")
        .otherwise("nested_value")
    )


def object_codec(fields: Sequence[str]) -> Codec:
    """Create a codec for JSON objects with the given string fields."""
    return Codec(encode_object, partial(decode_object, fields=fields))


OBJECT = object_codec(OBJECT_FIELDS)


def _object_pattern(fields: Sequence[str]) -> str:
    """Build a regex for valid payloads, capturing each field's last value and the closing brace."""
    member = "|".join(
        f'"{_name_pattern(field)}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}({SCALAR_PATTERN})'
        for field in fields
    )
    separator = rf'{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}(?=")|(?=\}}))'
    return rf"\A{WHITESPACE_PATTERN}\{{{WHITESPACE_PATTERN}(?:(?:{member}){separator})*+(\}})"


def _name_pattern(field: str) -> str:
    """Build a regex for a field name, allowing any character to be a Unicode escape."""
    if not (field.isascii() and field.isidentifier()):
        raise ValueError(f"a field name must be an ASCII identifier: {field!r}")
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in field)


def _extract_groups(text: Column, pattern: str, num_groups: int) -> Column:
    """Extract all capture groups of an anchored regex in one match. Groups must not contain NUL."""
    replacement = "\x00".join(f"${group + 1}" for group in range(num_groups))
    return split(regexp_replace(text, rf"(?s)(?:{pattern}|\A).*", replacement), "\x00")


def _decode_scalar(token: Column) -> Column:
    """Decode a JSON scalar to a string; return null for ``null`` or a missing value."""
    unescaped = from_json(concat(lit("["), token, lit("]")), "array<string>")[0]
    return (
        when(token.contains("\\"), unescaped)
        .when(token.startswith('"'), token.substr(lit(2), length(token) - 2))
        .when(~token.isin("", "null"), token)
    )


def _decode_payload(raw: ColumnOrName) -> Column:
    """Decode a payload as UTF-8, replacing each invalid sequence with NUL.

    JSON forbids an unescaped NUL, so invalid bytes fail validation inside the object but are
    ignored after it. A correctly encoded U+FFFD is temporarily swapped for U+0001 to preserve it.
    """
    text = as_column(raw).cast("string")
    masked = _replace(_replace(text, "\x01", "\x00"), REPLACEMENT_CHARACTER, "\x01")
    sanitized = _replace(make_valid_utf8(masked), REPLACEMENT_CHARACTER, "\x00")
    return coalesce(
        try_validate_utf8(text), _replace(sanitized, "\x01", REPLACEMENT_CHARACTER)
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
