"""Ordered scans per key that stay parallel when one key is hot.

A window over all rows of a key runs in one task. When a key may own a third
of all rows, the order is cut into buckets (for example hours of the first
order column): per-(key, bucket) aggregates give each bucket its carry-in,
and the row-level scan runs per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, key_cols: list[str], order_cols: list[Column],
                  bucket: Column, name: str = "running") -> DataFrame:
    """1-based position of each row among its key's rows in ``order_cols`` order.

    ``bucket`` must not decrease along the order (e.g. the hour of the first
    order column).
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*key_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(w_prev), F.lit(0))).drop("_n")
    w_row = Window.partitionBy(*key_cols, "_bucket").orderBy(*order_cols)
    ranked = b.withColumn("_pos", F.row_number().over(w_row))
    return (ranked.join(offsets, [*key_cols, "_bucket"])
            .withColumn(name, (F.col("_pos") + F.col("_before")).cast("bigint"))
            .drop("_bucket", "_pos", "_before"))


def running_max_before(df: DataFrame, key_cols: list[str], order_col: str, value_col: str,
                       block: Column, name: str) -> DataFrame:
    """Greatest ``value_col`` over the key's rows strictly earlier in ``order_col``.

    ``block`` must not decrease along ``order_col`` (for example the offset
    divided by a block size); the result is null for a key's first row.
    """
    b = df.withColumn("_block", block)
    per_block = b.groupBy(*key_cols, "_block").agg(F.max(value_col).alias("_bmax"))
    w_prev = Window.partitionBy(*key_cols).orderBy("_block").rangeBetween(
        Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_bmax").over(w_prev)).drop("_bmax")
    w_row = (Window.partitionBy(*key_cols, "_block").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    scanned = b.withColumn("_inner", F.max(value_col).over(w_row))
    return (scanned.join(carry, [*key_cols, "_block"])
            .withColumn(name, F.greatest("_inner", "_carry"))
            .drop("_block", "_inner", "_carry"))


def running_max(df: DataFrame, key_cols: list[str], order_col: str, value_col: str, block: Column,
                name: str) -> DataFrame:
    """Greatest ``value_col`` over the key's rows up to each row in ``order_col``."""
    before = running_max_before(df, key_cols, order_col, value_col, block, "_before")
    return before.withColumn(name, F.greatest(value_col, "_before")).drop("_before")


def top_k(df: DataFrame, order_cols: list[Column], k: int, rank_name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows by ``order_cols`` with a gap-free rank 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so memory stays bounded by k.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)))
