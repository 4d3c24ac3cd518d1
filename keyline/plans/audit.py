"""Capture checks across all topics of a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.audit import merge_ranges, partition_audit
from keyline.sources.folders import is_complete, subfolders
from keyline.sources.topics import (
    CONTACT_CHANGELOG, QUOTE_EVENTS, REQUEST_STORE_CHANGELOG, TEXT_LINES, WORD_STORE_CHANGELOG,
    read_table,
)

AUDITED_TOPICS = (TEXT_LINES, QUOTE_EVENTS, CONTACT_CHANGELOG, REQUEST_STORE_CHANGELOG,
                  WORD_STORE_CHANGELOG)


def capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: repeated rows, offset gaps, null values and keys, time range."""
    parts = [partition_audit(read_table(spark, data_dir, name).select(
        "topic_partition", "topic_offset", "ts", "record_key", "payload"), name)
        for name in AUDITED_TOPICS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


RANGE_KEYS = ["table_name", "topic_partition"]


def captured_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured row of all topics as a range of one offset."""
    offset = F.col("topic_offset")
    return reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "topic_partition", offset.alias("first_offset"),
            offset.alias("last_offset"), F.lit(1).cast("bigint").alias("row_count"))
        for name in AUDITED_TOPICS])


def captured_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offsets captured of each topic partition, as ranges without a gap."""
    return merge_ranges(captured_records(spark, data_dir), RANGE_KEYS)


def _accounts(spark: SparkSession, path: str) -> list[str]:
    return [name for name in subfolders(spark, path) if is_complete(spark, f"{path}/{name}")]


def read_captured_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The stored account of captured offsets, as its last finished run left it."""
    return spark.read.parquet(f"{path}/{_accounts(spark, path)[-1]}")


def extend_captured_ranges(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Add a new capture to the stored account of captured offsets and return the account.

    Earlier captures are not read again. Each run writes the account anew beside the older ones,
    and one that a crash cut short doesn't count. A record captured again only adds a copy.
    """
    pieces = captured_records(spark, data_dir)
    if _accounts(spark, path):
        rows = F.col("last_offset") - F.col("first_offset") + 1 + F.col("copies")
        pieces = pieces.unionByName(read_captured_ranges(spark, path).withColumn("row_count", rows)
                                    .select(*pieces.columns))
    merge_ranges(pieces, RANGE_KEYS).write.parquet(f"{path}/run-{len(subfolders(spark, path)):08d}")
    return read_captured_ranges(spark, path)
