"""Tests for jobs on Kafka topics, using a fake connector instead of a real broker."""

import json
from collections import defaultdict

import pytest
from pyspark import cloudpickle

from tallyweir.operators.messages import reconcile
from tallyweir.plans import joins, objects, records
from tallyweir.plans.operations import start_jobs
from tallyweir.plans.places import Locations
from tallyweir.sources import topics
from tallyweir.sources.schemas import MESSAGE_RECORD_SCHEMA
from tallyweir.sources.topics import FetchLimit, open_topic
from tests import stand_in_connector
from tests.expected import EXPECTED_SQL
from tests.odd_tables import generate_edge_case_tables
from tests.stand_in_connector import FakeKafkaDataSource
from tests.support import (
    DAY_MS,
    assert_matches_sql,
    assert_rows_equal,
    at,
    append_input_files,
    create_dataframe,
    record,
    collect_rows,
)

OUTBOX = generate_edge_case_tables(seed=2)["outbox"]


@pytest.fixture
def address(spark, tmp_path, monkeypatch):
    """Return a function that builds a topic address on the fake broker."""
    cloudpickle.register_pickle_by_value(stand_in_connector)
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "BROKER_FORMAT", FakeKafkaDataSource.name())
    append_input_files(tmp_path, outbox=OUTBOX)
    return lambda topic: f"kafka://broker.invalid:9092/{topic}?folder={tmp_path}"


def test_topic_address_and_repr_exclude_options(spark):
    # This is a dummy password.
    topic = open_topic(
        spark, "kafka://a.invalid:1,b.invalid:2/x,y?kafka.ssl.key.password=made-up"
    )
    assert topic.address == "kafka://a.invalid:1,b.invalid:2/x,y"
    assert topic.options == {"kafka.ssl.key.password": "made-up"}
    assert "made-up" not in repr(topic)
    with pytest.raises(ValueError, match="broker address"):
        open_topic(spark, "kafka://a.invalid:1")


def test_broker_round_trip_delivers_all_messages(spark, tmp_path, address):
    outputs = Locations("", {"broker_round_trip/probe": address("probe")})
    expected = [(row["message_id"], 1, "delivered", "broker") for row in OUTBOX]
    assert_rows_equal(records.broker_round_trip(spark, tmp_path, outputs), expected)


def test_reconcile_classifies_delivery_outcomes(spark):
    def create_messages(*contents):
        rows = [
            record(0, 1, value, message_id=message_id) for message_id, value in contents
        ]
        return create_dataframe(spark, rows, MESSAGE_RECORD_SCHEMA)

    sent = create_messages((1, "a"), (2, "a"), (3, ""), (4, "a"))
    received = create_messages((1, "a"), (2, "a"), (2, "a"), (3, None), (5, "a"))
    outcomes = ["delivered", "duplicated", "altered", "lost", "unexpected"]
    assert_rows_equal(
        reconcile(sent, received), zip(range(1, 6), [1, 2, 1, 0, 1], outcomes)
    )


def test_publish_preserves_message_order_per_key(spark, tmp_path, address):
    outputs = Locations("", {"publish_and_read_back/messages": address("messages")})
    ids_by_key = defaultdict(list)
    for row in collect_rows(
        records.publish_and_read_back(spark, tmp_path, outputs).orderBy("log_offset")
    ):
        ids_by_key[row["long_key"]].append(row["message_id"])
    assert sum(map(len, ids_by_key.values())) == len(OUTBOX)
    assert all(ids == sorted(ids) for key, ids in ids_by_key.items() if key is not None)


def test_routed_records_are_written_to_target_partition(spark, tmp_path, address):
    outputs = Locations(
        f"{tmp_path}/out", {"publish_routed_objects/records": address("routed")}
    )
    job = objects.publish_routed_objects
    assert (
        assert_matches_sql(job(spark, tmp_path, outputs), tmp_path, EXPECTED_SQL[job])
        > 0
    )


def test_kafka_to_kafka_word_count_resumes_from_checkpoint(spark, tmp_path, address):
    overrides = {
        "text_lines": address("lines"),
        "word_count_stream/changelog": address("counts"),
    }
    locations = Locations(f"{tmp_path}/out", overrides)
    limit = FetchLimit(max_records=500)
    for line in ("one two", "two"):
        open_topic(spark, address("lines")).append(
            create_dataframe(spark, [record(0, None, line)])
        )
        (job,) = start_jobs(
            spark, ["word_count_stream"], locations, locations, fetch_limit=limit
        )
    options = json.loads((tmp_path / "options.json").read_text())
    assert_rows_equal(job.result(), [("one", 1), ("two", 2)])
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert (options["startingoffsets"], options["maxoffsetspertrigger"]) == (
        "earliest",
        "500",
    )


def test_joins_kafka_source_with_file_source(spark, tmp_path, address):
    backlog = [record(0, "k", "old"), record(1, "k", "new", 9 * DAY_MS)]
    open_topic(spark, address("left")).append(create_dataframe(spark, backlog))
    append_input_files(tmp_path, right_records=backlog)
    inputs = Locations(str(tmp_path), {"left_records": address("left")})
    pairs = joins.window_join_stream(spark, inputs)
    assert_rows_equal(
        pairs, [("old-old", "k", at(0)), ("new-new", "k", at(9 * DAY_MS))]
    )


def test_batch_read_omits_streaming_options(spark, tmp_path, address):
    topic = open_topic(
        spark, address("lines") + "&startingOffsets=latest&maxOffsetsPerTrigger=5"
    )
    topic.append(create_dataframe(spark, [record(0, None, "line")]))
    assert topic.read().count() == 1
    options = json.loads((tmp_path / "options.json").read_text())
    assert not {"startingoffsets", "maxoffsetspertrigger"} & set(options)


def test_backlog_pairs_are_printed_with_kafka_sink(spark, tmp_path, address, console):
    backlog = [record(0, "k", "old"), record(1, "k", "new", 9 * DAY_MS)]
    append_input_files(tmp_path, left_records=backlog, right_records=backlog)
    outputs = Locations(
        f"{tmp_path}/out", {"window_join_stream/pairs": address("pairs")}
    )
    assert joins.window_join_stream(spark, tmp_path, outputs).count() == 2
    assert sorted(line.split("|")[2] for line in console().splitlines()) == [
        "new-new",
        "old-old",
    ]
