"""Kafka topics as captured topics.

A location ``kafka://host:9092,host2:9092/topic?option=value`` stands for a topic;
everything after ``?`` is passed to Spark's Kafka source or sink, such as
``maxOffsetsPerTrigger``. Spark needs its ``spark-sql-kafka`` package for it.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_kafka(location: str) -> bool:
    return location.startswith("kafka://")


def kafka_options(location: str, topic_option: str) -> dict[str, str]:
    """Spark options of a location; the topic is named by ``subscribe`` to read, ``topic`` to write."""
    parts = urlsplit(location)
    topic = parts.path.strip("/")
    if not parts.netloc or not topic:
        raise ValueError(f"{location}: expected kafka://servers/topic")
    return {"kafka.bootstrap.servers": parts.netloc, topic_option: topic, **dict(parse_qsl(parts.query))}


def from_kafka(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of Spark's Kafka source in the envelope ``schema`` of a topic."""
    columns = {
        "topic_partition": F.col("partition"),
        "topic_offset": F.col("offset"),
        "ts": F.col("timestamp"),
        "record_key": F.col("key").cast("string"),
        "payload": F.col("value").cast(schema["payload"].dataType),
    }
    if "headers" in schema.names:
        columns["headers"] = F.transform(F.coalesce("headers", F.array()), lambda h: F.struct(
            h["key"].alias("name"), h["value"].cast("string").alias("content")))
    return records.select(*[columns[name].alias(name) for name in schema.names])


def to_kafka(records: DataFrame, value: str = "payload") -> DataFrame:
    """Keyed records as rows for Spark's Kafka sink; Kafka assigns partition and offset."""
    return records.select(F.col("record_key").cast("binary").alias("key"),
                          F.col(value).cast("binary").alias("value"))
