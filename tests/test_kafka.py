"""Kafka's columns against the envelope of captured topics."""

import pytest

from keyline.sources.kafka import from_kafka, kafka_options, to_kafka
from keyline.sources.topics import QUOTE_EVENTS, TOPIC_SCHEMAS, WORD_STORE_CHANGELOG, table_path
from tests.builders import at

KAFKA_SOURCE = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int, headers array<struct<key: string, value: binary>>")


def test_records_get_the_envelope_and_go_back(spark):
    rows = [(b"k", "\u00e9".encode(), "t", 3, 2**40, at(1), 0, [("trace", b"x")]), (None, None, "t", 0, 1, at(2), 0, None)]
    source = spark.createDataFrame(rows, KAFKA_SOURCE)
    quotes = from_kafka(source, TOPIC_SCHEMAS[QUOTE_EVENTS])
    assert [(f.name, f.dataType.simpleString()) for f in quotes.schema] == [
        (f.name, f.dataType.simpleString()) for f in TOPIC_SCHEMAS[QUOTE_EVENTS]]
    assert [tuple(r) for r in quotes.collect()] == [
        (3, 2**40, at(1), "k", "\u00e9", [("trace", "x")]), (0, 1, at(2), None, None, [])]
    counts = from_kafka(source, TOPIC_SCHEMAS[WORD_STORE_CHANGELOG])
    assert bytes(counts.first().payload) == "\u00e9".encode() and "headers" not in counts.columns
    assert [tuple(r) for r in to_kafka(quotes).collect()] == [(b"k", "\u00e9".encode()), (None, None)]


def test_locations_name_servers_topic_and_options():
    path = table_path("kafka://one:9092,two:9092?maxOffsetsPerTrigger=10", QUOTE_EVENTS)
    assert kafka_options(path, "subscribe") == {
        "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": QUOTE_EVENTS, "maxOffsetsPerTrigger": "10"}
    with pytest.raises(ValueError):
        kafka_options("kafka://one:9092", "topic")
