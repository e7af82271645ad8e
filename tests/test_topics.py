"""Tests for topic address parsing, consuming and publishing. Brokers and messages are fake."""

import json

import pytest

from cambista import schemas
from cambista.plans.valuation.stages import encoded_donations, message_texts
from cambista.sources.sinks import AVAILABLE_NOW, read_batches
from cambista.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from cambista.streaming.conversion.job import read_converted, start_conversion
from cambista.streaming.conversion.stages import printed_donation_texts
from cambista.streaming.topics.follow import start_following, tail_donation_topic
from cambista.streaming.topics.publish import publish_donations, publish_quotes
from tests.broker import FakeKafkaConnector
from tests.builders import (
    ORIGIN_EPOCH,
    at,
    make_donation_json,
    make_df,
    make_message_rows,
    make_quote_json,
    publish_messages,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows, read_input_table

DONATION_FIELDS = [
    "donation_id",
    "campaign_id",
    "amount_ars",
    "donor_type",
    "timestamp",
]


def test_open_topic_parses_kafka_address_into_connector_options():
    topic = open_topic(
        "kafka://one:9092,two:9092/gifts?batch_limit=500&kafka.client.id=test"
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.client.id": "test",
    }
    assert topic.sink_options() == common_options | {"topic": "gifts"}
    assert topic.source_options("latest") == common_options | {
        "subscribe": "gifts",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_open_topic_returns_folder_topic_for_non_kafka_address():
    assert open_topic("hdfs:///gifts?batch_limit=2") == FolderTopic("hdfs:///gifts", 2)


@pytest.mark.parametrize(
    "address", ["kafka://one:9092", "kafka:///gifts", "/gifts?colour=red"]
)
def test_open_topic_rejects_malformed_address(address):
    with pytest.raises(ValueError):
        open_topic(address)


def test_kafka_records_round_trip_with_unique_message_ids(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    rows = [
        (None, b"\xff", partition, offset, at(0))
        for partition in (0, 1)
        for offset in (0, 1, 2**40)
    ]
    messages_df = from_kafka_records(make_df(spark, schema, rows))
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGE_SCHEMA, []).dtypes
    assert len(set(collect_sorted_rows(messages_df, "message_id"))) == len(rows)
    assert collect_sorted_rows(to_kafka_records(messages_df), "key", "value") == [
        row[:2] for row in rows
    ]


@pytest.fixture
def kafka_topic(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaConnector)
    monkeypatch.setattr("cambista.sources.topics.CONNECTOR", FakeKafkaConnector.name())
    return lambda name: KafkaTopic(str(tmp_path), name)


def publish(spark, topic, *texts):
    topic.publish(make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(texts)))


def test_conversion_job_runs_on_kafka_topics(spark, kafka_topic, tmp_path):
    donation_topic = kafka_topic("donations")
    quote_topic = kafka_topic("quotes")
    publish(spark, donation_topic, make_donation_json("a", 20), b"\xff")
    publish(spark, quote_topic, make_quote_json(10, 500.0))
    assert collect_sorted_rows(donation_topic.read(spark), "message_id") == [(0,), (1,)]
    paths = f"{tmp_path}/output", f"{tmp_path}/state"
    start_conversion(
        spark, donation_topic, quote_topic, *paths, AVAILABLE_NOW, table=None
    ).awaitTermination()
    assert collect_sorted_rows(
        read_converted(spark, paths[0]), "donation_id", "amount_usd"
    ) == [("a", 2.0)]


def test_kafka_tail_starts_at_latest_offset(spark, kafka_topic, tmp_path):
    topic = kafka_topic("donations")
    paths = (f"{tmp_path}/state", f"{tmp_path}/seen")
    publish(spark, topic, "backlog")
    query = start_following(spark, topic, "text", *paths, skip_backlog=True)
    try:
        query.processAllAvailable()
        publish(spark, topic, "later")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(read_batches(spark, paths[1], "value_text STRING")) == [
        ("later",)
    ]


def test_start_following_prints_schema_and_each_batch(spark, tmp_path, capsys):
    publish_messages(tmp_path, make_donation_json("first", 0), "not json")
    publish_messages(tmp_path, make_donation_json("second", 1))
    topic = FolderTopic(str(tmp_path), batch_limit=1)
    start_following(spark, topic, "donations", trigger=AVAILABLE_NOW).awaitTermination()
    stdout = capsys.readouterr().out
    for text in (
        "amount_ars: double",
        "Batch: 0",
        "first",
        "NULL",
        "Batch: 1",
        "second",
    ):
        assert text in stdout


def test_tail_skips_backlog_only_on_first_start(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    paths = (f"{tmp_path}/state", f"{tmp_path}/seen")
    for text in ("backlog", "while stopped", "later"):
        publish_messages(tmp_path / "topic", text)
        query = start_following(
            spark, topic, "text", *paths, AVAILABLE_NOW, skip_backlog=True
        )
        query.awaitTermination()
    output_df = read_batches(spark, paths[1], "value_text STRING")
    assert collect_sorted_rows(output_df) == [("later",), ("while stopped",)]


def test_tail_stores_single_start_position_regardless_of_backlog_size(spark, tmp_path):
    for _ in range(30):
        publish_messages(tmp_path / "topic", "backlog")
    FolderTopic(f"{tmp_path}/topic").tail(spark, str(tmp_path))
    assert len(json.loads((tmp_path / "start.json").read_text())) == 1


def test_rejects_reusing_output_with_different_checkpoint(spark, tmp_path):
    publish_messages(tmp_path / "topic", "hello")
    topic = FolderTopic(f"{tmp_path}/topic")
    output_path = f"{tmp_path}/seen"
    start_following(
        spark, topic, "text", f"{tmp_path}/a", output_path, AVAILABLE_NOW
    ).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        start_following(
            spark, topic, "text", f"{tmp_path}/b", output_path, AVAILABLE_NOW
        )


def read_stored_messages(data_dir, topic):
    """Return (received_at, id, key, value) per message, with key and value decoded as text."""
    columns = "received_at", "message_id", "message_key", "message_value"
    return [
        (
            *row[:2],
            *(None if raw is None else raw.decode(errors="replace") for raw in row[2:]),
        )
        for row in collect_sorted_rows(read_input_table(data_dir, topic), *columns)
    ]


def test_message_texts_cover_both_topics(spark, awkward_dir):
    topics = schemas.DONATION_TOPIC, schemas.QUOTE_TOPIC
    expected = [
        (topic, *row[1:])
        for topic in topics
        for row in read_stored_messages(awkward_dir, topic)
    ]
    assert_rows_equal(collect_sorted_rows(message_texts(spark, awkward_dir)), expected)


def test_console_output_includes_every_donation_message(spark, awkward_dir):
    expected = [
        row[1:] for row in read_stored_messages(awkward_dir, schemas.DONATION_TOPIC)
    ]
    assert_rows_equal(
        collect_sorted_rows(printed_donation_texts(spark, awkward_dir)), expected
    )


def test_tail_returns_only_messages_received_after_midpoint(spark, awkward_dir):
    messages = read_stored_messages(awkward_dir, schemas.DONATION_TOPIC)
    min_time = min(row[0] for row in messages)
    max_time = max(row[0] for row in messages)
    expected = [
        row[1:] for row in messages if row[0] > min_time + (max_time - min_time) // 2
    ]
    assert_rows_equal(
        collect_sorted_rows(tail_donation_topic(spark, awkward_dir)), expected
    )


def parse_donation_values(text):
    payload = json.loads(text)
    assert list(payload) == DONATION_FIELDS
    amount = payload["amount_ars"]
    return tuple((payload | {"amount_ars": amount and float(amount)}).values())


def test_published_donations_match_donation_history(spark, awkward_dir):
    donation_history = read_input_table(awkward_dir, "donation_history")
    expected = [
        (*values, event_time and (event_time - at(-ORIGIN_EPOCH)).total_seconds())
        for *values, event_time in collect_sorted_rows(
            donation_history, *DONATION_FIELDS[:-1], "event_time"
        )
    ]
    published_rows = collect_sorted_rows(publish_donations(spark, awkward_dir))
    assert_rows_equal([row[1:] for row in published_rows], expected)
    for rows in (
        published_rows,
        collect_sorted_rows(encoded_donations(spark, awkward_dir)),
    ):
        assert_rows_equal([parse_donation_values(row[0]) for row in rows], expected)


def parse_json_object(text):
    try:
        value = json.loads(text or "", parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_number_at_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, float) else None


def test_published_quotes_match_prices_from_successful_responses(spark, awkward_dir):
    expected = [
        (
            timestamp,
            provider,
            get_number_at_path(body, "blue.ask"),
            get_number_at_path(body, "mep.al30.24hs.price"),
        )
        for _, provider, timestamp, status, text in collect_sorted_rows(
            read_input_table(awkward_dir, "rate_responses")
        )
        if status
        and not 400 <= status <= 599
        and (body := parse_json_object(text)) is not None
    ]
    published_rows = collect_sorted_rows(publish_quotes(spark, awkward_dir))
    assert_rows_equal([row[1:] for row in published_rows], expected)
    for text, timestamp, provider, *_ in published_rows:
        payload = json.loads(text)
        assert list(payload.pop("rates")) == ["blue", "mep"]
        assert payload == {"timestamp": timestamp, "provider": provider}
