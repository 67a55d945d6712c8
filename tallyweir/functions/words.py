"""Word tokenization and random word generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    char,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    md5,
    regexp_extract_all,
    substring,
)

from tallyweir.functions.columns import ColumnOrName

# Matches a run of ASCII word characters, or an empty token at the start of a string that is empty
# or has separators before its first word.
WORD_PATTERN = r"\w+|\A(?=\W++\w|\z)"

ALPHABET_SIZE = 26


def split_words(text: ColumnOrName) -> Column:
    """Split text into lowercase words, preserving order; return null for null input.

    Any character other than ``a-z``, ``0-9`` and ``_`` is a separator, including accented letters.
    Leading separators produce one empty token and trailing ones produce none, so ``" Zo's ve!"``
    becomes ``["", "zo", "s", "ve"]`` and ``"?!"`` becomes ``[]``. This matches JVM string
    splitting, so counts agree with tables maintained by JVM applications.
    """
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def random_word(record_no: ColumnOrName, length: int, seed: int) -> Column:
    """Generate a capitalised word deterministically from ``seed`` and ``record_no``.

    Each letter is sampled uniformly using the MD5 of ``seed:record_no:position``, so the result is
    stable across task retries and cluster sizes.
    """

    def generate_letter(position: int) -> Column:
        digest = md5(concat_ws(":", lit(seed), record_no, lit(position)))
        hash_value = conv(substring(digest, 1, 8), 16, 10).cast("long")
        return char(hash_value % ALPHABET_SIZE + ord("a" if position else "A"))

    return concat(*map(generate_letter, range(length)))
