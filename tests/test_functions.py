"""Tests for column functions against fixed cases and Python's built-in codecs.

All malformed text and JSON in this module is synthetic test data.
"""

import json
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, size, timestamp_micros
from pyspark.sql.types import BinaryType, LongType, StringType

from tallyweir.functions import arithmetic, clock, json_objects, routing, words
from tallyweir.functions.wire import LONG, TEXT, digest, is_ill_formed
from tallyweir.session import default_settings
from tallyweir.sources.schemas import OBJECT_VALUE_SCHEMA, build_schema
from tests.brute_force import EPOCH, classify_payload
from tests.odd_tables import MAX_LONG, MIN_LONG, SAMPLE_NAMES, SAMPLE_PAYLOADS
from tests.support import create_dataframe, collect_rows, wire


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    """Yield a helper that applies a column function to a list of values, preserving order."""

    def evaluate(column_fn, values, data_type):
        rows = [{"index": index, "x": value} for index, value in enumerate(values)]
        df = create_dataframe(
            spark, rows, build_schema(index=LongType(), x=data_type)
        ).repartition(2)
        results = df.select("index", column_fn(col("x")).alias("y")).orderBy("index")
        return [row["y"] for row in collect_rows(results)]

    with default_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_split_words(apply):
    cases = {
        "Hello World": ["hello", "world"],
        "hello, world!": ["hello", "world"],
        " lead": ["", "lead"],
        "": [""],
        "!!!": [],
        "\n": [],
        "a_b 42": ["a_b", "42"],
        "don't": ["don", "t"],
        "Café über": ["caf", "ber"],
        "Éa": ["", "a"],
        "a  b\n": ["a", "b"],
        "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}x": ["i", "x"],
        "300\N{KELVIN SIGN}": ["300k"],
        "\N{ROCKET}up": ["", "up"],
        None: None,
    }
    assert apply(words.split_words, cases, StringType()) == list(cases.values())


def test_split_words_does_not_truncate_long_text(apply):
    texts = ["ab " * 200_000, " " * 500_000 + "z", "?" * 500_000]
    assert apply(lambda x: size(words.split_words(x)), texts, StringType()) == [
        200_000,
        2,
        0,
    ]


def test_random_words_are_reproducible(apply):
    generated = apply(lambda x: words.random_word(x, 5, 42), [0, 1, 2], LongType())
    assert generated == ["Sitat", "Rfvgr", "Fehhl"]


def test_long_codec_round_trips_and_rejects_invalid_lengths(apply):
    numbers = [0, 256, -1, MAX_LONG, MIN_LONG, None]
    encoded = [wire(number) for number in numbers]
    assert apply(LONG.encode, numbers, LongType()) == encoded
    assert apply(LONG.decode, encoded, BinaryType()) == numbers
    assert (
        apply(LONG.decode, [b"", b"1234567", b"\xff" * 9], BinaryType()) == [None] * 3
    )


def test_invalid_utf8_replacement_matches_python(apply):
    rng = random.Random(0)
    alphabet = bytes.fromhex("61 80 82 8f 90 9f a0 bd bf c0 c2 e0 e2 ed ef f0 f4 f5 ff")
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]
    texts = [payload.decode(errors="replace") for payload in payloads]
    assert apply(TEXT.decode, payloads, BinaryType()) == texts
    ill_formed_flags = [
        text.encode() != payload for text, payload in zip(texts, payloads)
    ]
    assert apply(is_ill_formed, [*payloads, None], BinaryType()) == [
        *ill_formed_flags,
        False,
    ]


def test_digest_distinguishes_nulls_empty_strings_and_field_boundaries(apply):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
    ]
    digests = apply(lambda x: digest(x["id"], x["name"]), pairs, OBJECT_VALUE_SCHEMA)
    assert len(set(digests)) == len(pairs)


def test_sums_wrap_at_64_bits(apply, spark):
    pairs = [(MAX_LONG, 5), (MIN_LONG, -1), (MIN_LONG, MIN_LONG), (2, -3), (1, None)]
    schema = build_schema(a=LongType(), b=LongType())
    sums = apply(lambda x: arithmetic.wrapping_add(x["a"], x["b"]), pairs, schema)
    assert sums == [MIN_LONG + 4, MAX_LONG, 0, -1, None]
    totals = spark.range(3).select(arithmetic.wrapping_sum(lit(MAX_LONG)))
    assert totals.first()[0] == MAX_LONG - 2


def test_pre_epoch_timestamps_are_floored(apply):
    micros = [-1, 0, 86_399_999_999, -86_400_000_001]
    days = apply(lambda x: clock.utc_day(timestamp_micros(x)), micros, LongType())
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1969, 12, 30),
    ]
    truncated = apply(
        lambda x: clock.truncate_to_millis(timestamp_micros(x)), [-1], LongType()
    )
    assert truncated == [EPOCH - timedelta(milliseconds=1)]


def test_negative_durations_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        clock.millis(timedelta(seconds=-1))


def test_parse_int_accepts_only_ascii_int32(apply):
    valid = {"0": 0, "+7": 7, "-7": -7, "0" * 40 + "12": 12, "-2147483648": -(2**31)}
    invalid = [
        " 7",
        "7\n",
        "7.0",
        "A",
        "2147483648",
        "",
        "-",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        None,
    ]
    assert apply(routing.parse_int, valid, StringType()) == list(valid.values())
    assert apply(routing.parse_int, invalid, StringType()) == [None] * len(invalid)


def test_valid_payloads_are_decoded(apply):
    cases = {
        '{"id":"1","name":"a"}': ("1", "a"),
        '{"id":"1"} junk': ("1", None),
        "{}": (None, None),
        '{"id":2.50,"name":true}': ("2.50", "true"),
        '{"id":"{x}"}': ("{x}", None),
        '{"id":"1","id":"2"}': ("2", None),
        '{"name":"\\",\\"id\\":\\"1"}': (None, '","id":"1'),
        '{"id":"' + "a\\n" * 50_000 + '"}': ("a\n" * 50_000, None),
        "{" + '"id":1,' * 50_000 + '"name":2}': ("1", "2"),
    }
    objects = apply(json_objects.decode_object, map(wire, cases), BinaryType())
    assert [tuple(obj.values()) for obj in objects] == list(cases.values())


def test_invalid_payloads_are_rejected_with_reason(apply):
    cases = {
        None: "no_payload",
        b"": "empty",
        b" \n": "empty",
        b"null": "not_object",
        b'[{"id":"1"}]': "not_object",
        b"\xef\xbb\xbf{}": "not_object",
        b"\x00\x00}": "not_object",
        b"{bad": "malformed",
        b"{'id':'1'}": "malformed",
        b'{"x":[NaN]}': "malformed",
        b'{"x":["\xff"]}': "malformed",
        b'{"id":"1","x":2}': "unknown_field",
        b'{"corrupt":"x","id":[]}': "unknown_field",
        b'{"id":{"a":1},"id":"1"}\xff': "nested_value",
        b'{"id":' + b"[" * 2000 + b"]" * 2000 + b"}": "nested_value",
    }
    assert apply(json_objects.payload_outcome, cases, BinaryType()) == list(
        cases.values()
    )
    assert apply(json_objects.decode_object, cases, BinaryType()) == [None] * len(cases)


def test_fuzzed_payload_results_match_python_parser(apply):
    rng = random.Random(0)
    seeds = [wire(payload) for payload in SAMPLE_PAYLOADS if payload] + [
        b'{"id":[1,{"a":"b"}],"x":1.5}'
    ]
    fragments = [bytes([byte]) for byte in b'{}[]",:\\/ \n0-.eEu\x00\x01\x7f\xff\xc3']
    fragments += [
        b'"id"',
        b',"name":',
        b"null",
        b"\\u00e9",
        b"\xef\xbf\xbd",
        b"\xc5\x81",
        b"",
    ]

    def generate_fuzzed_payload() -> bytes:
        payload = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(payload) + 1)
            prefix = payload[:position] + rng.choice(fragments)
            payload = prefix + payload[position + rng.randrange(3) :]
        return payload

    payloads = sorted({generate_fuzzed_payload() for _ in range(20_000)})
    outcomes = apply(json_objects.payload_outcome, payloads, BinaryType())
    objects = apply(json_objects.decode_object, payloads, BinaryType())
    results = zip(payloads, zip(outcomes, objects))
    assert [
        (raw, actual) for raw, actual in results if actual != classify_payload(raw)
    ] == []
    assert len(set(outcomes)) == 6


def test_objects_round_trip_through_json(apply):
    objects = [
        {"id": object_id, "name": name}
        for object_id in SAMPLE_NAMES
        for name in SAMPLE_NAMES
    ]
    encoded = apply(json_objects.encode_object, objects, OBJECT_VALUE_SCHEMA)
    assert [json.loads(payload) for payload in encoded] == objects
    assert apply(json_objects.decode_object, encoded, BinaryType()) == objects


def test_exported_json_is_canonical(apply):
    objects = [{"id": "1", "name": None}, None, {"id": "\x1f/\x7f", "name": "é\t"}]
    assert apply(json_objects.object_json, objects, OBJECT_VALUE_SCHEMA) == [
        '{"id":"1","name":null}',
        "null",
        '{"id":"\\u001F/\x7f","name":"é\\t"}',
    ]


def test_object_codec_supports_custom_schemas(apply):
    codec = json_objects.object_codec([f"field_{index}" for index in range(12)])
    decoded, rejected = apply(
        codec.decode, [b'{"field_11":1,"field_1":2}', b'{"id":1}'], BinaryType()
    )
    assert {key: text for key, text in decoded.items() if text} == {
        "field_1": "2",
        "field_11": "1",
    }
    assert rejected is None
    with pytest.raises(ValueError, match="identifier"):
        json_objects.decode_object("x", ["a.b"])
