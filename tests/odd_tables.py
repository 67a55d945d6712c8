"""Generate small random input tables with many edge cases.

All data is synthetic, including the malformed text and JSON.
"""

import random

from tests.support import DAY_MS, HOUR_MS, START_TIME, at, record

MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)
EPOCH_MS = -int(START_TIME.timestamp() * 1000)

KEYS = ["hot"] * 6 + ["Hot", "hot ", "", "a", "é", b"k\xff", b"k\xfe", "k\ufffd", None]
VALUES = [
    "a",
    "b-c",
    "a-b",
    "c",
    "",
    " ",
    "\U0001f680",
    b"\xe2\x82",
    b"\xed\xa0\x80",
    None,
]
WORDS = ["the"] * 6 + [
    "The",
    "a_b",
    "42",
    "don't",
    "Café",
    "\u0130x",
    "300\u212a",
    "\u03a3",
]
SEPARATORS = [" ", " ", ", ", "\n", "\r\n", "\ufeff", "?!", "\x00", "\u2028"]
COUNTS = [
    0,
    1,
    1,
    2,
    7,
    -1,
    MAX_LONG,
    MIN_LONG,
    None,
    None,
    b"",
    b"1234567",
    b"123456789",
]
VALID_INT_KEYS = ["7"] * 5 + [
    "+7",
    "007",
    "-7",
    "-50",
    "0",
    "-0",
    "57",
    "2147483647",
    "-2147483648",
]
INVALID_INT_KEYS = [
    "2147483648",
    " 7",
    "7\n",
    "7.0",
    "7e0",
    "+",
    "\u0667",
    "",
    b"7\xff",
    None,
]
LONG_KEYS = [
    7,
    7,
    7,
    0,
    57,
    -7,
    -50,
    2**31,
    -(2**31),
    50 * 2**32,
    MAX_LONG,
    MIN_LONG,
    None,
    None,
]
SAMPLE_NAMES = [
    "plain",
    "",
    "2.50",
    "null",
    'q"b\\s/',
    "\b\t\n\f\r\x00\x1f\x7f",
    "\u2028\U0001f680",
    None,
]
SAMPLE_TOPICS = ["news", "news", "news", "News", "007", "", "a/b=c %41", "é"]
SAMPLE_PAYLOADS = [
    *['{"id":"1","name":"a"}'] * 5,
    '{"name":"a","id":"1"} tail',
    ' \r\n{ "id" : 2.50 ,\t"name" : false }',
    '{"id":-0,"name":1E+2}',
    '{"\\u0069d":"\\"\\\\\\/\\u0001\\ud83d\\ude80"}',
    '{"id":"0","name":"n","id":null}',
    '{"id":"null","name":""}',
    '{"id":"\ufffd"}',
    b'{"id":"1"}\xff',
    "{}",
    "{}",
    None,
    None,
    b'{"id":"\xff"}',
    '{"id":{},"id":"1"}',
    '{"ID":"1"}',
    '{"id":"1",}',
    '{"id":01}',
    '{"id":"a\nb"}',
    "{'id':'1'}",
    "null",
    "[]",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Odd seeds place timestamps around the Unix epoch."""
    rng = random.Random(seed)
    base_ms = EPOCH_MS - DAY_MS if seed % 2 else 0

    def generate_time_ms() -> float:
        burst_ms = rng.choice([0, 0, 0, 1, 23, 24, 24, 25, 48, 73, 74]) * HOUR_MS
        boundary_ms = rng.choice(
            [0, 1, -1, 29_999, 30_000, 30_001, 60_000, 120_000, 300_000]
        )
        jitter_ms = rng.randrange(-40, 40) * 25_000
        return (
            base_ms
            + burst_ms
            + rng.choice([boundary_ms, jitter_ms])
            + rng.choice([0, 0, 0.999])
        )

    def generate_line() -> str | bytes | None:
        words = rng.choices([*WORDS, f"w{rng.randrange(150)}"], k=rng.randrange(7))
        text = "".join(rng.choice(SEPARATORS) + word for word in words)
        return rng.choice(
            [text, text[1:], text[1:], text + "!", text.encode() + b"\xffz", None]
        )

    def generate_records(size: int, keys, value_factory, **extra_columns) -> list[dict]:
        last_offsets = {0: 0, 1: 0, 7: 2**40 - 20}
        rows: list[dict] = []
        for _ in range(size):
            partition = rng.choice([0, 0, 1, 7])
            row = record(
                0,
                rng.choice(keys),
                value_factory(),
                generate_time_ms(),
                partition,
                **extra_columns,
            )
            for _ in range(rng.choice([1, 1, 1, 1, 3])):
                last_offsets[partition] += rng.choice([1, 1, 1, 1, 2, 63, 64, 200])
                rows += [{**row, "log_offset": last_offsets[partition]}] * rng.choice(
                    [1, 1, 1, 2]
                )
        return rows + [rng.choice(rows)] * (size // 4)

    def make_sampler(choices):
        return lambda: rng.choice(choices)

    message_log = [
        row
        for name in sorted(set(SAMPLE_TOPICS))
        for row in generate_records(
            20 * SAMPLE_TOPICS.count(name),
            [*LONG_KEYS, b"", b"123"],
            generate_line,
            topic=name,
        )
    ]

    def generate_commit(commit_no: int) -> dict:
        consumed_record = rng.choice(message_log)
        next_offset = consumed_record["log_offset"] + rng.choice([0, 1])
        return {
            "commit_no": commit_no,
            "group_name": rng.choice(["main_reader", "main_reader", "Main_reader", ""]),
            "topic": rng.choice([consumed_record["topic"]] * 9 + ["gone"]),
            "partition_no": rng.choice([consumed_record["partition_no"]] * 9 + [99]),
            "next_offset": rng.choice([next_offset] * 7 + [None, -1, MAX_LONG]),
            "committed_at": at(generate_time_ms()),
        }

    def generate_message(message_id: int) -> dict:
        payload = {"id": rng.choice(SAMPLE_NAMES), "name": rng.choice(SAMPLE_NAMES)}
        return {
            "message_id": message_id,
            "long_key": rng.choice(LONG_KEYS),
            "body": rng.choice(SAMPLE_NAMES),
            "payload": rng.choice([payload, payload, payload, None]),
            "created_at": at(generate_time_ms()),
        }

    count_keys = KEYS + ["the", "42", *"bcdefgh"]
    tables = {
        "text_lines": generate_records(120, KEYS, generate_line),
        "reply_lines": generate_records(80, KEYS, generate_line),
        "left_records": generate_records(
            160, [*KEYS, "left only"], make_sampler(VALUES)
        ),
        "right_records": generate_records(
            120, [*KEYS, "right only"], make_sampler(VALUES)
        ),
        "left_counts": generate_records(120, count_keys, make_sampler(COUNTS)),
        "right_counts": generate_records(100, count_keys, make_sampler(COUNTS)),
        "object_records": generate_records(
            200, VALID_INT_KEYS + INVALID_INT_KEYS, make_sampler(SAMPLE_PAYLOADS)
        ),
        "message_log": message_log,
        "group_commits": [
            generate_commit(commit_no) for commit_no in rng.sample(range(-50, 900), 150)
        ],
        "outbox": [
            generate_message(message_id)
            for message_id in [MIN_LONG, MAX_LONG, *range(-20, 280, 3)]
        ],
        "documents": [
            {"text": text} for text in [*WORDS, *SEPARATORS, " ".join(WORDS), "", None]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    later_messages = [
        row
        for name in [*sorted(set(SAMPLE_TOPICS))[1:], "newcomer"]
        for row in generate_records(
            50, [*LONG_KEYS, b"", b"123"], generate_line, topic=name
        )
    ]
    tables["later_messages"] = rng.sample(
        later_messages + message_log[:10], len(later_messages) + 10
    )
    return tables
