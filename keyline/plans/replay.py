"""Publishing captured topics to a message broker, so that jobs can run on live topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.sources.topics import CONTACT_CHANGELOG, QUOTE_EVENTS, TEXT_LINES, distinct_records, read_table

#: The broker topic of each captured table.
TOPICS = {TEXT_LINES: "TextLinesTopic", QUOTE_EVENTS: "quotes_created", CONTACT_CHANGELOG: "contact_details"}


def topic_replay(spark: SparkSession, data_dir: str, topics: dict[str, str] = TOPICS) -> DataFrame:
    """Every captured record once, as it is handed to the broker: null and broken payloads too."""
    def records(table: str, topic: str) -> DataFrame:
        found = distinct_records(read_table(spark, data_dir, table))
        content = F.transform("headers", lambda h: F.struct(h["name"].alias("key"), h["content"].cast("binary").alias("value"))) \
            if "headers" in found.columns else F.array()
        return found.select(
            F.lit(topic).alias("topic"), "topic_partition", F.col("topic_offset").alias("source_offset"), "ts",
            F.col("record_key").cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"),
            content.cast("array<struct<key: string, value: binary>>").alias("headers"))

    return reduce(DataFrame.unionByName, [records(*pair) for pair in topics.items()])


def in_log_order(records: DataFrame) -> DataFrame:
    """Rows for Spark's Kafka sink: one task sends a topic partition's records, by their offset."""
    dealt = records.repartition("topic", "topic_partition").sortWithinPartitions("topic", "topic_partition", "source_offset")
    return dealt.select("topic", F.col("topic_partition").alias("partition"), "key", "value", "headers")


def publish_topics(spark: SparkSession, data_dir: str, servers: str, topics: dict[str, str] = TOPICS) -> None:
    """Send the captured topics to a broker. It gives each record a new offset and the time of sending."""
    (in_log_order(topic_replay(spark, data_dir, topics)).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("includeHeaders", "true").save())
