"""Bounded-memory summaries: frequent items (Misra-Gries) and totals.

``frequent_items`` keeps at most ``k`` counters per task while it streams
through Arrow batches, then merges the per-task summaries: add the counters,
keep the ``k`` largest and subtract the (k+1)-th largest. The merged estimate
undercounts every item by at most N / (k + 1), where N is the number of items
(Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def frequent_items(df: DataFrame, item_col: str, k: int) -> DataFrame:
    """Items with a count estimate ``estimate`` (double), at most ``k`` rows.

    Every item with a true count above N / (k + 1) is present, and each
    estimate is at most N / (k + 1) below the true count.
    """
    schema = T.StructType([T.StructField("item", T.StringType()),
                           T.StructField("cnt", T.LongType())])

    def reduce(counts: pd.Series) -> pd.Series:
        # Keep at most k counters: subtract the (k+1)-th largest, drop the rest.
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1, keep="all").iloc[k]
        return counts[counts > cut] - cut

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            column = pdf["item"].dropna()
            if column.empty:
                continue
            summary = summary.add(column.value_counts(), fill_value=0).astype("int64")
            summary = reduce(summary)
        if len(summary):
            yield pd.DataFrame({"item": summary.index.astype(str), "cnt": summary.values.astype("int64")})

    local = df.select(F.col(item_col).cast("string").alias("item")).mapInPandas(summarize, schema)
    merged = local.groupBy("item").agg(F.sum("cnt").alias("cnt"))
    # Keep the k largest counters and subtract the (k+1)-th largest (0 if fewer).
    order = [F.col("cnt").desc(), F.col("item")]
    head = merged.orderBy(*order).limit(k + 1)
    w = Window.orderBy(*order)
    ranked = head.withColumn("_r", F.row_number().over(w))
    cut = F.coalesce(F.max(F.when(F.col("_r") == k + 1, F.col("cnt"))).over(Window.partitionBy()), F.lit(0))
    return (ranked.withColumn("estimate", (F.col("cnt") - cut).cast("double"))
            .where((F.col("_r") <= k) & (F.col("estimate") > 0))
            .select("item", "estimate"))
