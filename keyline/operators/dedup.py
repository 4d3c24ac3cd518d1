"""First record per key, with the number of suppressed later records.

``min_by`` over a struct is a two-phase aggregate: every map task keeps only
its first row and partial count per key, so a key that owns a third of all
rows costs no more in the shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | Column, order: Column,
                  counter: str = "deduplicatedNumber", counter_type: str = "bigint") -> DataFrame:
    """One row per key: its first row by ``order`` and ``counter`` = rows - 1.

    Rows with a null key form one group of their own; filter them first when
    a null key means "no key".
    """
    cols = df.columns
    key_col = F.col(key) if isinstance(key, str) else key
    agg = df.groupBy(key_col.alias("_key")).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_first"),
        F.count(F.lit(1)).alias("_n"))
    return agg.select(*[F.col("_first")[c].alias(c) for c in cols],
                      (F.col("_n") - 1).cast(counter_type).alias(counter))
