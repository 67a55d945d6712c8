"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MILLISECOND = timedelta(milliseconds=1)


def ms_of(row: dict) -> int:
    return (row["sent_at"] - EPOCH) // MILLISECOND


def distinct(rows: list[dict]) -> list[dict]:
    return list({repr(row): row for row in rows}.values())


def count_words(rows: list[dict]) -> Counter:
    counts: Counter = Counter()
    for payload in (
        row["record_value"] for row in rows if row["record_value"] is not None
    ):
        line = payload.decode(errors="replace").lower()
        tokens = re.split(r"\W+", line, flags=re.ASCII)
        while line and tokens and not tokens[-1]:
            tokens.pop()
        counts.update(tokens)
    return counts


def classify_payload(payload: bytes | None) -> tuple[str, dict | None]:
    """Return the payload's validation outcome and, if it is valid, the parsed object."""
    if payload is None:
        return "no_payload", None
    text = payload.decode(errors="surrogateescape").lstrip(" \t\r\n")
    if not text.startswith("{"):
        return ("not_object" if text else "empty"), None
    parser = json.JSONDecoder(
        object_pairs_hook=list, parse_int=str, parse_float=str, parse_constant=int
    )
    try:
        members, end = parser.raw_decode(text)
        text[:end].encode()
    except ValueError:
        return "malformed", None
    if any(name not in ("id", "name") for name, _ in members):
        return "unknown_field", None
    if any(isinstance(value, list) for _, value in members):
        return "nested_value", None
    return "valid", {
        "id": None,
        "name": None,
        **{name: _sanitize_scalar(value) for name, value in members},
    }


def _sanitize_scalar(scalar: str | bool | None) -> str | None:
    if isinstance(scalar, bool):
        return json.dumps(scalar)
    # Replace unpaired surrogates, which UTF-8 cannot encode.
    return scalar and scalar.encode(errors="replace").decode()


def compute_sorted_lateness(rows: list[dict]) -> list[int]:
    """Return the lateness of each distinct record in milliseconds, in ascending order."""
    records = distinct(rows)

    def compute_lateness(record: dict) -> int:
        partition_records = (
            other
            for other in records
            if other["partition_no"] == record["partition_no"]
        )
        records_up_to_offset = (
            other
            for other in partition_records
            if other["log_offset"] <= record["log_offset"]
        )
        return max(map(ms_of, records_up_to_offset)) - ms_of(record)

    return sorted(map(compute_lateness, records))


def match_groups(
    left: list[dict], right: list[dict], window_ms: int = 30_000
) -> list[tuple]:
    """Find the connected components of the joined pairs using flood fill."""
    nodes_by_key = defaultdict(set)
    for side, rows in enumerate((left, right)):
        for index, row in enumerate(distinct(rows)):
            if row["record_key"] is not None and row["record_value"] is not None:
                nodes_by_key[row["record_key"].decode(errors="replace")].add(
                    (side, ms_of(row), index)
                )
    groups = []
    for key, unvisited in nodes_by_key.items():
        while unvisited:
            group = [unvisited.pop()]
            for side, event_ms, _ in group:
                neighbors = {
                    node
                    for node in unvisited
                    if node[0] != side and abs(node[1] - event_ms) <= window_ms
                }
                unvisited -= neighbors
                group += neighbors
            sides, timestamps, _ = zip(*group)
            start_time, end_time = (
                EPOCH + agg_fn(timestamps) * MILLISECOND for agg_fn in (min, max)
            )
            if len(group) > 1:
                groups.append(
                    (key, start_time, end_time, sides.count(0), sides.count(1))
                )
    return groups
