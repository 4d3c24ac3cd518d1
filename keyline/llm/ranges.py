"""Tables spread over tasks by ranges of their sort key, so that no key has to fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.session import checkpoint_dir

#: Most rows of a table that joins may copy to every executor; larger ones are joined by shuffling.
SMALL = 200_000


def sorted_ranges(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Sort ``rows`` across and within partitions and add ``part``, the partition's number.

    Rows that are equal in the whole of ``order`` share a partition; rows that are equal
    in its first columns only may be spread over several. The rows are written to the
    checkpoint folder before, since the bounds of the ranges take a pass of their own.
    """
    checkpoint_dir(rows.sparkSession)
    return (rows.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()))


def lookup(table: DataFrame) -> DataFrame:
    """``table`` marked for copying to every executor if it has few enough rows; it is counted first."""
    return F.broadcast(table) if table.count() <= SMALL else table
