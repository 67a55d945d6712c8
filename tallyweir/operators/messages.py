"""Encode, decode and reconcile messages: records with an 8-byte integer key and a text or JSON value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, unix_millis, when

from tallyweir.functions.clock import truncate_to_millis
from tallyweir.functions.wire import LONG, TEXT, Codec, digest, is_ill_formed
from tallyweir.operators.records import (
    LEFT,
    union_sides,
    decode,
    is_unreadable,
    split_rejected,
)

OUTBOX_CONTENT = ("long_key", "body", "payload", "created_at")


def encode_messages(
    outbox: DataFrame, value_col: str = "body", codec: Codec = TEXT
) -> DataFrame:
    """Encode outbox rows as raw records, taking the record value from ``value_col``."""
    encoded_cols = {
        "record_key": LONG.encode("long_key"),
        "record_value": codec.encode(value_col),
        "sent_at": truncate_to_millis("created_at"),
    }
    return outbox.withColumns(encoded_cols).drop(*OUTBOX_CONTENT)


def decode_messages(raw: DataFrame) -> DataFrame:
    """Decode raw bytes into ``long_key`` and ``body``, flagging malformed bodies as ``repaired``."""
    flagged = raw.withColumn("repaired", is_ill_formed("record_value"))
    return decode(flagged, key=LONG).withColumnsRenamed(
        {"key": "long_key", "value": "body"}
    )


def split_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into decoded messages and rejected raw records whose key is not an 8-byte integer."""
    valid, rejected = split_rejected(
        raw, when(is_unreadable("record_key", LONG), "bad_key_length")
    )
    return decode_messages(valid), rejected


def reconcile(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return the received count (``n_received``) and delivery outcome per ``message_id``.

    The ``outcome`` is ``delivered``, ``duplicated``, ``altered``, ``lost`` or ``unexpected``.
    """
    sent_at_ms = unix_millis("sent_at").cast("string")
    content_hash = digest("record_key", "record_value", sent_at_ms).alias("content")
    is_sent = col("side") == LEFT
    delivery_stats = (
        union_sides(
            sent.select("message_id", content_hash),
            received.select("message_id", content_hash),
        )
        .groupBy("message_id")
        .agg(
            bool_or(is_sent).alias("was_sent"),
            count_if(~is_sent).alias("n_received"),
            (F.min("content") == F.max("content")).alias("is_intact"),
        )
    )
    outcome = (
        when(~col("was_sent"), "unexpected")
        .when(col("n_received") == 0, "lost")
        .when(~col("is_intact"), "altered")
        .when(col("n_received") > 1, "duplicated")
        .otherwise("delivered")
    )
    return delivery_stats.select("message_id", "n_received", outcome.alias("outcome"))
