"""Small test corpora. All texts are synthetic."""

import random
from contextlib import contextmanager

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one  two\n",
    "Über ÜBER über",
    "no\u00a0break\u2003here\x1c\x85",
    "\x00" * 70,
    "\x00" * 55 + "x",
    "😀 é 漢字 " * 30,
    "la " * 200,
    "la " * 120,
]


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 400
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_alphabetic_words(rng: random.Random, num_words: int) -> list[str]:
    """Like :func:`generate_words`, but with digits replaced by letters."""
    return [
        word.translate(str.maketrans("0123456789", "bcdfgjkmpq"))
        for word in generate_words(rng, num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), 10**6
        )
    return words


def overlapping_corpus(seed: int, size: int = 150) -> list[tuple[int, str | None]]:
    """Generate unique texts, exact and near duplicates, excerpts and edge cases with shuffled IDs."""
    rng = random.Random(seed)
    passage = generate_words(rng, 70)
    docs = [generate_words(rng, 120)]
    while len(docs) < size:
        existing_doc = rng.choice(docs)
        new_doc = generate_words(rng, rng.randrange(20, 160))
        docs.append(
            rng.choice(
                [
                    new_doc,
                    existing_doc,
                    apply_random_edits(rng, existing_doc, rng.randrange(1, 7)),
                    new_doc[: rng.randrange(25)] + passage,
                    existing_doc[rng.randrange(len(existing_doc)) :] + new_doc,
                ]
            )
        )
    texts = [
        rng.choice([" ", " ", " ", "\n", " \t"]).join(words) for words in docs
    ] + 2 * EDGE_CASE_TEXTS
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def create_documents_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, schema)


@contextmanager
def configured(spark, key: str, value):
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)
