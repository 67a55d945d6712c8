"""Test the BPE transducer against tiktoken and the streaming decoder against ``bytes.decode``."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import byte_bpe
from tallyweir.llm.byte_bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    Encoder,
    MergeTransducer,
    decode_stream,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_ranks,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
SPACES = "\t\n\x0b\x0c\r\x1c\x1f \x85\xa0  \u200b   \u3000\ufeff"
FRAGMENTS = [
    *SPACES,
    *"  aeT07=-.é漢😀\x00",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "привет",
]


@cache
def vocabulary(name=DEFAULT_RANKS):
    ranks = load_ranks(Path(os.environ["TOKENIZER_DIR"], name))
    return ranks, Encoder(ranks), build_tiktoken_encoding(ranks)


def build_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_token_ids_match_tiktoken(name, texts):
    _, encoder, reference = vocabulary(name)
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [reference.encode_ordinary(text) for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_arbitrary_merge_order_matches_tiktoken(tokens, text):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    actual = MergeTransducer(ranks).encode(pa.array([text.encode()]))
    assert actual.to_pylist() == [build_tiktoken_encoding(ranks).encode_ordinary(text)]


def test_lookahead_is_bounded_for_long_pieces():
    ranks, _, reference = vocabulary()
    transducer = MergeTransducer(ranks)
    pieces = ["a" * 5000, "=" * 5000]
    pieces += [
        "".join(random.Random(n).choices("etaoin", k=n)) for n in [*range(300), 5000]
    ]
    actual = transducer.encode(pa.array(pieces).cast(pa.binary()))
    assert actual.to_pylist() == [reference.encode_ordinary(piece) for piece in pieces]
    assert transducer.lookahead <= 2 * max(map(len, ranks))


def test_matches_tiktoken_with_state_eviction_and_custom_pattern(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_TRANSITIONS", 5)
    ranks = vocabulary()[0]
    texts = ["the quick  brown fox", "the lazy dog, the fox"]
    for pattern in (SPLIT_PATTERN, r"\S+\s*|\s+"):
        actual = Encoder(ranks, pattern).encode(pa.array(texts)).to_pylist()
        assert actual == [
            build_tiktoken_encoding(ranks, pattern).encode_ordinary(text)
            for text in texts
        ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_streaming_decode_matches_full_decode_for_any_chunking(chunks):
    chunks = [bytes(chunk) for chunk in chunks]
    assert "".join(decode_stream(chunks)) == b"".join(chunks).decode(errors="replace")


def test_multibyte_character_is_emitted_on_last_byte():
    assert list(decode_stream([b"a\xf0\x9f", b"\x98", b"\x80\xc3"])) == [
        "a",
        "",
        "😀",
        "\ufffd",
    ]


def test_edge_case_rows_round_trip(spark):
    ranks, _, reference = vocabulary()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A very long text. 漢😀 " * 20_000]
    rows = [(None, text, "old", "kept") for text in texts]
    docs = create_documents_df(
        spark, rows, "doc_id bigint, text string, token_ids string, row string"
    )
    actual = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert [row.token_ids for row in actual] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [(row.decoded, row.row) for row in actual] == [
        (text or "", "kept") for text in texts
    ]
    round_trip_df = encode_and_decode(docs, ranks)
    assert round_trip_df.select(*actual[0].asDict()).collect() == actual
    packed = [struct.pack(f"<{len(row.token_ids)}I", *row.token_ids) for row in actual]
    assert [row.packed_ids for row in round_trip_df.collect()] == packed
    assert decode_tokens(encode_texts(docs.limit(0), ranks), ranks).collect() == []


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_characters(spark):
    rows = [(None,), ([],), ([97, None, -1, 9999, 98],), ([0xC3],), ([0xC3, 0xA9],)]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>"), SINGLE_BYTES
    )
    texts = [row.decoded for row in decoded_df.collect()]
    assert texts == ["", "", "a\ufffd\ufffd\ufffdb", "\ufffd", "é"]


def test_invalid_utf8_is_encoded_byte_for_byte(spark):
    docs = spark.sql("SELECT cast(x'61ff20c3' AS string) AS text")
    assert encode_texts(docs, SINGLE_BYTES).first().token_ids == [
        0x61,
        0xFF,
        0x20,
        0xC3,
    ]
