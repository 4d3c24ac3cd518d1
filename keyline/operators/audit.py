"""Checks on captured topics before jobs read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.ranking import running_max, running_max_before

# Offsets per block in which ranges are merged before the blocks are.
OFFSET_BLOCK = 1_000_000


def partition_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per topic partition: rows, records, repeats, offset range and gaps, nulls, time range.

    Records are first reduced per (partition, offset) -- a well spread
    shuffle -- and only then per partition, so a partition holding a third
    of all rows does not become one huge task.
    """
    per_record = df.groupBy("topic_partition", "topic_offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("payload").isNull().cast("int")).alias("_null_value"),
        F.max(F.col("record_key").isNull().cast("int")).alias("_null_key"),
        F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts"))
    per_part = per_record.groupBy("topic_partition").agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("topic_offset").alias("min_offset"),
        F.max("topic_offset").alias("max_offset"),
        F.sum("_null_value").cast("bigint").alias("null_values"),
        F.sum("_null_key").cast("bigint").alias("null_keys"),
        F.min("_min_ts").alias("min_ts"), F.max("_max_ts").alias("max_ts"))
    return per_part.select(
        F.lit(table_name).alias("table_name"), "topic_partition", "row_count", "records",
        (F.col("row_count") - F.col("records")).alias("repeated_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
        "null_values", "null_keys", "min_ts", "max_ts")


def merge_ranges(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Join pieces of offsets that touch or overlap into the longest ranges, per ``keys``.

    A piece is ``first_offset, last_offset, row_count``; a single record is one with equal offsets.
    The result also has ``copies``, the rows beyond the first of each offset, and
    ``missing_before``, the offsets between a range and the one before it (null for the first).
    Pieces are joined within blocks of offsets first, so a long partition is spread over tasks.
    """
    block = F.floor(F.col("first_offset") / F.lit(OFFSET_BLOCK))
    ordered = Window.partitionBy(*keys, "_block").orderBy("first_offset")
    reached = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    joined = (pieces.withColumn("_block", block).withColumn("_apart", apart)
              .withColumn("_run", F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(*keys, "_block", "_run").agg(
                  F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                  F.sum("row_count").alias("row_count")).drop("_block", "_run"))
    # Across blocks: a range begins where nothing before it reaches.
    seen = running_max_before(joined, keys, "first_offset", "last_offset", block, "_reached")
    begins = F.col("_reached").isNull() | (F.col("first_offset") > F.col("_reached") + 1)
    marked = seen.withColumns({"_begin": F.when(begins, F.col("first_offset")),
                               "_missing": F.when(begins, F.col("first_offset") - F.col("_reached") - 1)})
    ranges = (running_max(marked, keys, "first_offset", "_begin", block, "_start").groupBy(*keys, "_start").agg(
        F.max("last_offset").alias("last_offset"), F.sum("row_count").alias("row_count"),
        F.max("_missing").alias("missing_before")).withColumnRenamed("_start", "first_offset"))
    copies = F.col("row_count") - (F.col("last_offset") - F.col("first_offset") + 1)
    return ranges.select(*keys, "first_offset", "last_offset", copies.alias("copies"), "missing_before")


def missing_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The offsets between captured ranges, both ends included, to be fetched again."""
    return ranges.where("missing_before > 0").select(
        *keys, (F.col("first_offset") - F.col("missing_before")).alias("first_offset"),
        (F.col("first_offset") - 1).alias("last_offset"))
