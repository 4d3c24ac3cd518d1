"""Topic envelopes: the fixed schemas of captured log records.

A captured record is one row ``topic_partition, topic_offset, ts, record_key,
payload`` (plus ``headers`` for quote events). A record is identified by
``(topic_partition, topic_offset)``; the capture is at-least-once, so the same
record may appear as several identical rows. Order-sensitive jobs use
``seq = struct(ts, partition, offset)``.

Wherever a folder is expected, ``kafka://servers`` reads or writes live topics instead.
``kafka://servers?quote_events=quotes_created`` names the topic that stands for a folder.
"""

from __future__ import annotations

import os
import time
from urllib.parse import parse_qsl, urlencode

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.sources.kafka import from_kafka, is_kafka, kafka_options, to_kafka

TEXT_LINES = "text_lines"
QUOTE_EVENTS = "quote_events"
CONTACT_CHANGELOG = "contact_changelog"
REQUEST_STORE_CHANGELOG = "request_store_changelog"
WORD_STORE_CHANGELOG = "word_store_changelog"

RECORD_ID = ["topic_partition", "topic_offset"]
CHANGELOG_PARTITIONS = 16


def _envelope(payload_type: T.DataType, headers: bool = False) -> T.StructType:
    fields = [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("payload", payload_type),
    ]
    if headers:
        header = T.StructType([T.StructField("name", T.StringType()),
                               T.StructField("content", T.StringType())])
        fields.append(T.StructField("headers", T.ArrayType(header)))
    return T.StructType(fields)


TOPIC_SCHEMAS: dict[str, T.StructType] = {
    TEXT_LINES: _envelope(T.StringType()),
    QUOTE_EVENTS: _envelope(T.StringType(), headers=True),
    CONTACT_CHANGELOG: _envelope(T.StringType()),
    REQUEST_STORE_CHANGELOG: _envelope(T.StringType()),
    WORD_STORE_CHANGELOG: _envelope(T.BinaryType()),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a captured topic under a data folder, or of the live topic on Kafka servers."""
    if is_kafka(base_dir):
        servers, _, query = base_dir.partition("?")
        options = dict(parse_qsl(query))
        topic = options.get(name, name)
        rest = urlencode({key: value for key, value in options.items() if key not in TOPIC_SCHEMAS})
        return f"{servers.rstrip('/')}/{topic}" + (f"?{rest}" if rest else "")
    return os.path.join(base_dir, f"{name}.parquet")


def _check_schema(actual: T.StructType, expected: T.StructType, where: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    for field in expected.fields:
        if field.name not in have:
            raise ValueError(f"{where}: column {field.name!r} is missing")
        if have[field.name].simpleString() != field.dataType.simpleString():
            raise ValueError(
                f"{where}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_topic(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a captured topic as a batch DataFrame with its envelope schema.

    Fails when a column is missing or has another type. Only the envelope
    columns are read, so later projections prune the Parquet scan further.
    """
    expected = TOPIC_SCHEMAS[name]
    if is_kafka(path):
        return from_kafka(spark.read.format("kafka").options(**kafka_options(path, "subscribe")).load(), expected)
    df = spark.read.parquet(path)
    _check_schema(df.schema, expected, path)
    return df.select(*[F.col(f.name) for f in expected.fields])


def read_topic_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read new files of a captured topic folder as a stream.

    File streams need a fixed schema: the files already in the folder are
    checked against the envelope when the stream is defined (a missing column
    or another type fails), and new files are read with the envelope schema.
    """
    if is_kafka(path):
        options = {"startingOffsets": "earliest", **kafka_options(path, "subscribe")}
        return from_kafka(spark.readStream.format("kafka").options(**options).load(), TOPIC_SCHEMAS[name])
    try:
        existing = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        existing = None  # an empty folder has no schema yet
    if existing is not None:
        _check_schema(existing, TOPIC_SCHEMAS[name], path)
    reader = spark.readStream.schema(TOPIC_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one captured topic of a data folder."""
    return read_topic(spark, table_path(base_dir, name), name)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: repeated capture rows of a record are identical."""
    return df.dropDuplicates(RECORD_ID)


def seq_col(ts: str = "ts", partition: str = "topic_partition",
            offset: str = "topic_offset") -> Column:
    """The order of records across partitions: producer time, then position."""
    return F.struct(F.col(ts).alias("ts"), F.col(partition).alias("partition"),
                    F.col(offset).alias("offset"))


def as_changelog(records: DataFrame, *order: str, partitions: int = CHANGELOG_PARTITIONS) -> DataFrame:
    """Keyed records as records of a changelog topic, those of one key by ``order``.

    A key always falls into the same partition. Offsets start at the clock time of the
    write, so those of later writes are higher, after a restart too.
    """
    first_offset = int(time.time() * 1000) << 22
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = records.repartition(partitions, "record_key").sortWithinPartitions("record_key", *order)
    return dealt.select(F.spark_partition_id().alias("topic_partition"), (F.lit(first_offset) + row).alias("topic_offset"),
                        "ts", "record_key", "payload")


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append keyed records (``record_key``, ``payload``, ...) to a topic."""
    if is_kafka(path):
        to_kafka(df).write.format("kafka").options(**kafka_options(path, "topic")).save()
        return
    df.write.mode(mode).parquet(path)
