"""The wire format of keys and values: UTF-8 text and signed 8-byte big-endian integers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    is_valid_utf8,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column

LONG_BYTES = 8


@dataclass(frozen=True)
class Codec:
    """A binary encoder and decoder for one type. ``decode`` returns null for undecodable bytes."""

    encode: Callable[[ColumnOrName], Column]
    decode: Callable[[ColumnOrName], Column]


def encode_text(text: ColumnOrName) -> Column:
    """Encode a string as UTF-8 bytes."""
    return as_column(text).cast("binary")


def decode_text(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(as_column(raw).cast("string"))


def is_ill_formed(raw: ColumnOrName) -> Column:
    """Check for invalid UTF-8 that :func:`decode_text` would replace; return false for null."""
    raw = as_column(raw)
    return raw.isNotNull() & ~is_valid_utf8(raw.cast("string"))


def encode_long(number: ColumnOrName) -> Column:
    """Encode an integer as eight big-endian two's-complement bytes."""
    return unhex(lpad(F.hex(as_column(number).cast("long")), 2 * LONG_BYTES, "0"))


def decode_long(raw: ColumnOrName) -> Column:
    """Decode eight big-endian bytes as a signed integer; return null for any other length."""
    return when(octet_length(raw) == LONG_BYTES, conv(F.hex(raw), 16, -10).cast("long"))


def digest(*fields: ColumnOrName) -> Column:
    """Compute a SHA-256 content hash of ``fields``. Null and empty values hash differently."""
    field_hashes = [coalesce(sha2(field, 256), lit("")) for field in fields]
    return unhex(sha2(concat_ws(":", *field_hashes), 256))


BYTES = Codec(as_column, as_column)
TEXT = Codec(encode_text, decode_text)
LONG = Codec(encode_long, decode_long)
