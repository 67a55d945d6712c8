"""Byte-level byte-pair encoding (BPE) with a transducer-based encoder and a streaming decoder."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyweir.llm import arrays
from tallyweir.llm.arrays import TextBuffer
from tallyweir.llm.udfs import batch_udf

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Cache size limits per Python worker. A cache is reset after it exceeds its limit.
MAX_TRANSITIONS = 400_000
MAX_PATHS = 40_000

# The transducer's alphabet is the 256 byte values plus an end-of-piece marker.
END, SYMBOLS = 256, 257
MIN_VECTORIZED_PIECES = 64
TOKEN_IDS_TYPE = pa.list_(pa.int32())

TOKENS_PER_FEED = 2048
REPLACEMENT_CHARACTER = "\ufffd"

IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Bytes that can start a whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)

# Well-formed UTF-8 per the Unicode standard: (lead bytes, valid second bytes, sequence length).
CONTINUATION_BYTES = range(0x80, 0xC0)
UTF8_FORMS = (
    (range(0xC2, 0xE0), CONTINUATION_BYTES, 2),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), 3),
    (range(0xE1, 0xED), CONTINUATION_BYTES, 3),
    (range(0xED, 0xEE), range(0x80, 0xA0), 3),
    (range(0xEE, 0xF0), CONTINUATION_BYTES, 3),
    (range(0xF0, 0xF1), range(0x90, 0xC0), 4),
    (range(0xF1, 0xF4), CONTINUATION_BYTES, 4),
    (range(0xF4, 0xF5), range(0x80, 0x90), 4),
)

Ranks = Mapping[bytes, int]
ColumnFunction = Callable[[pa.Array], pa.Array]


def load_ranks(path: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Load tokens and ranks from a ``.tiktoken`` file, by default the one in ``TOKENIZER_DIR``.

    The file is read only on the driver.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    fields = (line.partition(b" ") for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in fields}


def encode_texts(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in the full ``text``.

    There are no special tokens. Null text produces an empty list, and invalid UTF-8 is encoded as
    raw bytes. All rows and columns are preserved, except that an existing ``token_ids`` is
    replaced. The fixed-size vocabulary is broadcast, and no shuffle is needed.
    """
    encode = _broadcast_encoder(docs.sparkSession, ranks, pattern)
    return docs.withColumn(
        "token_ids", batch_udf(docs.sparkSession, encode, "array<int>")("text")
    )


def decode_tokens(rows: DataFrame, ranks: Ranks) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, using an :class:`IncrementalUtf8Decoder`.

    Each unknown id, null id or invalid byte sequence decodes to U+FFFD. A null list decodes to an
    empty string. All rows and columns are preserved, except that an existing ``decoded`` is
    replaced.
    """
    decode_udf = batch_udf(
        rows.sparkSession, _broadcast_decoder(rows.sparkSession, ranks), "string"
    )
    return rows.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single Python UDF.

    Also adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, which is how
    training jobs usually read them.
    """
    spark = docs.sparkSession
    encode = _broadcast_encoder(spark, ranks, pattern)
    decode = _broadcast_decoder(spark, ranks)
    output_cols = ["token_ids", "packed_ids", "decoded"]

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        data = ids.values.to_numpy().astype("<u4").view(np.uint8)
        packed = TextBuffer(data, 4 * ids.offsets.to_numpy().astype(np.int64)).column()
        return pa.StructArray.from_arrays(
            [ids, packed.cast(pa.binary()), decode(ids)], output_cols
        )

    round_trip_udf = batch_udf(
        spark, round_trip, "token_ids array<int>, packed_ids binary, decoded string"
    )
    result_df = docs.drop(*output_cols).select(
        struct("*").alias("row"), round_trip_udf("text").alias("found")
    )
    return result_df.select("row.*", "found.*")


def _broadcast_encoder(
    spark: SparkSession, ranks: Ranks, pattern: str
) -> ColumnFunction:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Workers reuse broadcast values across tasks, so the encoder's cached states are reused too.
    broadcast = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["ranks"], pattern)
        return broadcast.value["encoder"].encode(texts)

    return encode


def _broadcast_decoder(spark: SparkSession, ranks: Ranks) -> ColumnFunction:
    id_to_token = [REPLACEMENT_CHARACTER.encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        id_to_token[rank] = token
    broadcast = spark.sparkContext.broadcast(pa.array(id_to_token, pa.large_binary()))
    return lambda id_lists: _decode_token_lists(id_lists, broadcast.value)


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the text completed by each chunk of token bytes, then flush the decoder."""
    decoder = IncrementalUtf8Decoder()
    yield from map(decoder.feed, chunks)
    yield decoder.finish()


def _decode_token_lists(id_lists: pa.Array, id_to_token: pa.Array) -> pa.Array:
    unknown_id = len(id_to_token) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    offsets = arrays.offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).tolist()

    def iter_chunks(start: int, end: int) -> Iterator[bytes]:
        for pos in range(start, end, TOKENS_PER_FEED):
            chunk_ids = ids[pos : min(pos + TOKENS_PER_FEED, end)]
            tokens = id_to_token.take(
                np.minimum(chunk_ids.astype(np.uint64), unknown_id)
            )
            yield tokens.buffers()[2].slice(0, tokens.total_values_length).to_pybytes()

    texts = (
        "".join(decode_stream(iter_chunks(*span))) for span in zip(offsets, offsets[1:])
    )
    return pa.array(texts, pa.string())


class IncrementalUtf8Decoder:
    """Decodes UTF-8 incrementally, buffering characters that are split across tokens."""

    def __init__(self) -> None:
        self._held = bytearray()
        self._allowed = CONTINUATION_BYTES
        self._length = 0

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        text, start = "", 0
        while self._held and start < len(data):
            text = text + self._step(data[start])
            start = start + 1
        # The decoder has no state between characters, so complete ones can be decoded in bulk.
        tail = range(max(start, len(data) - 3), len(data))
        end = max((pos for pos in tail if data[pos] >= 0xC0), default=len(data))
        text += data[start:end].decode(errors="replace")
        return text + "".join(map(self._step, data[end:]))

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if it held an incomplete character."""
        was_incomplete, self._held = bool(self._held), bytearray()
        return REPLACEMENT_CHARACTER * was_incomplete

    def _step(self, byte: int) -> str:
        if self._held and byte in self._allowed:
            self._held.append(byte)
            self._allowed = CONTINUATION_BYTES
            if len(self._held) < self._length:
                return ""
            character, self._held = self._held.decode(), bytearray()
            return character
        replacement = self.finish()
        for lead_bytes, second_bytes, length in UTF8_FORMS:
            if byte in lead_bytes:
                self._held, self._allowed, self._length = (
                    bytearray([byte]),
                    second_bytes,
                    length,
                )
                return replacement
        return replacement + (chr(byte) if byte < 0x80 else REPLACEMENT_CHARACTER)


class MergeTransducer:
    """Reads a pre-tokenized piece byte by byte, emitting tokens once no later byte can change them.

    A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its
    own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). This defines an
    automaton that nondeterministically chooses where the current token starts. Each deterministic
    state represents all remaining candidates and is keyed by the bytes not yet emitted. Tokens
    common to all candidates are emitted, so the vocabulary bounds the lookahead. States are built
    lazily.
    """

    def __init__(self, ranks: Ranks) -> None:
        self._ranks = ranks
        self._stems = {token[:size] for token in ranks for size in range(len(token))}
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = pa.array([[rank] for rank in ranks.values()], TOKEN_IDS_TYPE)
        self._forget()

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        data, offsets = TextBuffer.of(pieces)
        symbols = np.insert(data.astype(np.int32), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        transition_ids = self._run(symbols, offsets)
        ids_by_symbol = arrays.to_list_array(
            np.array(self._counts), np.array(self._emitted)
        ).take(transition_ids)
        merged = pa.ListArray.from_arrays(
            ids_by_symbol.offsets.take(offsets), ids_by_symbol.values
        )
        # A piece in the vocabulary encodes as that token, even if no merge sequence produces it.
        token_indices = pc.add(pc.index_in(pieces, self._tokens), len(merged))
        indices = pc.coalesce(token_indices, np.arange(len(merged)))
        return pa.concat_arrays([merged, self._token_ids]).take(indices)

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._pending))

    def _forget(self) -> None:
        # State ids are multiples of ``SYMBOLS``, so ``state + symbol`` is a unique transition key.
        self._pending, self._states = [b""], {b"": 0}
        self._transitions: dict[int, int] = {}
        self._targets, self._counts, self._emitted = array("q"), array("i"), array("i")
        self._encodings: dict[bytes, tuple[bytes, ...]] = {b"": ()}
        self._neighbours: dict[int, bool] = {}

    def _run(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the transition id for each symbol, vectorizing across pieces until few remain."""
        transition_ids = np.empty(len(symbols), np.int32)
        cache = self._transitions
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(offsets) - 1, np.int64)
        while len(positions) > MIN_VECTORIZED_PIECES:
            keys = pa.array(states + symbols[positions]).dictionary_encode()
            unique_keys = keys.dictionary.to_numpy().tolist()
            unique_ids = np.fromiter(map(cache.get, unique_keys, repeat(-1)), np.int32)
            for i in np.flatnonzero(unique_ids < 0):
                unique_ids[i] = self._determinise(unique_keys[i])
            transition_ids[positions] = unique_ids[keys.indices.to_numpy()]
            has_next = positions + 1 < ends
            states = np.frombuffer(self._targets, np.int64)[
                transition_ids[positions[has_next]]
            ]
            positions = positions[has_next] + 1
            ends = ends[has_next]
        for start, end, state in zip(positions, ends, states.tolist()):
            for i, symbol in enumerate(symbols[start:end].tolist(), start):
                key = state + symbol
                transition_ids[i] = transition_id = (
                    cache[key] if key in cache else self._determinise(key)
                )
                state = self._targets[transition_id]
        return transition_ids

    def _determinise(self, key: int) -> int:
        """Compute and cache a transition's target state and emitted tokens, and return its id."""
        if len(self._encodings) > MAX_PATHS:
            self._encodings = {b"": ()}
        buffer, symbol = self._pending[key // SYMBOLS], key % SYMBOLS
        if symbol == END:
            emitted = self._encoding(buffer)
        else:
            buffer += bytes([symbol])
            splits = [
                pos for pos in range(len(buffer) + 1) if buffer[pos:] in self._stems
            ]
            emitted = os.path.commonprefix(
                [self._encoding(buffer[:pos]) for pos in splits]
            )
        pending = buffer[sum(map(len, emitted)) :]
        if pending not in self._states:
            self._states[pending] = len(self._pending) * SYMBOLS
            self._pending.append(pending)
        self._targets.append(self._states[pending])
        self._counts.append(len(emitted))
        self._emitted.extend(map(self._ranks.get, emitted))
        return self._transitions.setdefault(key, len(self._transitions))

    def _encoding(self, data: bytes) -> tuple[bytes, ...]:
        """Return the unique automaton path with a token boundary at the end of ``data``."""
        if data not in self._encodings:
            last_token_starts = (
                pos for pos in range(len(data)) if data[pos:] in self._ranks
            )
            paths = (
                (*self._encoding(data[:pos]), data[pos:]) for pos in last_token_starts
            )
            self._encodings[data] = next(
                path for path in paths if self._may_adjoin(path[-2:])
            )
        return self._encodings[data]

    def _may_adjoin(self, tokens: tuple[bytes, ...]) -> bool:
        """Check whether applying BPE merges to the bytes of ``tokens`` reproduces ``tokens``."""
        pair_key = sum(
            (self._ranks[token] + 1) << (32 * i) for i, token in enumerate(tokens)
        )
        if pair_key not in self._neighbours:
            parts = [bytes([byte]) for byte in b"".join(tokens)]
            ranks = self._ranks
            while merges := [
                (ranks[merged], pos)
                for pos, merged in enumerate(map(bytes.__add__, parts, parts[1:]))
                if merged in ranks
            ]:
                _, pos = min(merges)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._neighbours[pair_key] = tuple(parts) == tokens
        return self._neighbours[pair_key]


class Encoder:
    """Encodes columns of text, running the transducer once for each distinct word."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> None:
        self._transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        texts = TextBuffer.of(column)
        is_default_pattern = self._pattern.pattern == SPLIT_PATTERN
        splits = (
            np.append(texts.bounds, _find_safe_split_points(texts.data))
            if is_default_pattern
            else texts.bounds
        )
        splits = arrays.sorted_unique(splits)
        chunks = TextBuffer(texts.data, splits).column().dictionary_encode()
        pieces = self._split(chunks.dictionary, is_default_pattern)
        ids_by_chunk = _concat_lists(
            self._transducer.encode(pieces.values), pieces.offsets
        )
        return _concat_lists(
            ids_by_chunk.take(chunks.indices), np.searchsorted(splits, texts.bounds)
        )

    def _split(self, chunks: pa.Array, is_default_pattern: bool) -> pa.Array:
        """Pre-tokenize each chunk. With the default pattern, a plain word is a single piece."""

        def pretokenize(chunk: bytes) -> list[bytes]:
            matches = self._pattern.finditer(chunk.decode("utf-8", "surrogateescape"))
            return [match[0].encode("utf-8", "surrogateescape") for match in matches]

        is_word = pc.match_substring_regex(chunks.view(pa.large_string()), r"^ ?\pL+$")
        is_single_piece = np.asarray(is_word) & is_default_pattern
        unsplit = arrays.to_list_array(np.ones(len(chunks), int), chunks)
        split = pa.array(
            map(pretokenize, chunks.filter(~is_single_piece).to_numpy(False)),
            unsplit.type,
        )
        indices = np.where(
            is_single_piece,
            np.arange(len(unsplit)),
            len(unsplit) + np.cumsum(~is_single_piece) - 1,
        )
        return pa.concat_arrays([unsplit, split]).take(indices)


def _concat_lists(lists: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets where ``SPLIT_PATTERN`` starts a piece regardless of the surrounding text.

    These are spaces followed by non-whitespace, and periods or commas after an ASCII letter.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return np.append(
        spaces[~IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]],
        before_punct[IS_LETTER[data[before_punct]]] + 1,
    )
