"""Enrichment joins of an event stream with a keyed table.

``lookup_join`` is an inner equi-join against the current table. No broadcast
hint is forced: adaptive execution broadcasts the table only when its runtime
size is under the configured threshold and otherwise keeps a sort-merge join,
whose skewed partitions (a hot user) are split by the skew-join rule.

``asof_lookup`` gives each event the table version current at the event's
time. A plain window over all rows of a key would send a hot key to one task,
so time is cut into buckets: each bucket's carry-in (the best version of all
earlier buckets) comes from a small per-(key, bucket) aggregate, and the
per-row scan runs per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(events: DataFrame, table: DataFrame, event_key: str, table_key: str) -> DataFrame:
    """Events with a non-null key matched exactly to a table key; others dropped."""
    return events.where(F.col(event_key).isNotNull()).join(
        table, F.col(event_key) == F.col(table_key), "inner")


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def next_lookup(events: DataFrame, versions: DataFrame, event_key: str, event_ts: str,
                version_key: str, version_ts: str, payload: Column) -> DataFrame:
    """Attach to each event, as ``following``, the first version at or after its time.

    It is :func:`asof_lookup` with time running backwards. Events without such a
    version get null; events with a null key are dropped.
    """
    def backwards(ts: str) -> Column:
        return F.timestamp_micros(-F.unix_micros(ts))

    found = asof_lookup(events.withColumn("_backwards", backwards(event_ts)),
                        versions.withColumn("_backwards", backwards(version_ts)),
                        event_key, "_backwards", version_key, "_backwards",
                        rank=F.col("_backwards"), payload=payload)
    return found.withColumnRenamed("current", "following").drop("_backwards")


def asof_lookup(events: DataFrame, versions: DataFrame, event_key: str, event_ts: str,
                version_key: str, version_ts: str, rank: Column, payload: Column,
                bucket_seconds: int = 60) -> DataFrame:
    """Attach to each event the best version with ``version_ts <= event_ts``.

    One task scans at most one key's rows of ``bucket_seconds``.

    ``rank`` orders candidate versions (the highest wins, e.g. the offset) and
    ``payload`` is the version value returned in column ``current``; a version
    written at the same time as an event counts as earlier. Events without a
    candidate get a null ``current``; events with a null key are dropped.
    """
    ev = events.withColumn("_b", _bucket(F.col(event_ts), bucket_seconds))
    ver = (versions.where(F.col(version_key).isNotNull())
           .select(F.col(version_key).alias("_k"), F.col(version_ts).alias("_t"),
                   F.struct(rank.alias("rank"), payload.alias("value")).alias("_v"))
           .withColumn("_b", _bucket(F.col("_t"), bucket_seconds)))

    # Best version inside each (key, bucket), then the best of all earlier buckets.
    per_bucket = ver.groupBy("_k", "_b").agg(F.max("_v").alias("_bv"))
    event_buckets = ev.where(F.col(event_key).isNotNull()).select(
        F.col(event_key).alias("_k"), "_b").distinct()
    marks = per_bucket.unionByName(
        event_buckets.withColumn("_bv", F.lit(None).cast(per_bucket.schema["_bv"].dataType)))
    w = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carry = (marks.withColumn("_carry", F.max("_bv").over(w))
             .groupBy("_k", "_b").agg(F.max("_carry").alias("_carry")))

    # Inside a bucket: versions first on equal times, then a running maximum.
    ev_rows = (ev.where(F.col(event_key).isNotNull())
               .withColumn("_k", F.col(event_key)).withColumn("_side", F.lit(1))
               .withColumn("_v", F.lit(None).cast(ver.schema["_v"].dataType)))
    ver_rows = ver.select("_k", "_b", F.lit(0).alias("_side"), F.col("_t").alias("_tv"), "_v")
    union = ev_rows.unionByName(ver_rows, allowMissingColumns=True)
    order_ts = F.coalesce(F.col(event_ts), F.col("_tv"))
    w2 = (Window.partitionBy("_k", "_b").orderBy(order_ts, F.col("_side"))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = union.withColumn("_run", F.max("_v").over(w2)).where(F.col("_side") == 1)
    result = (scanned.join(carry, ["_k", "_b"], "left")
              .withColumn("current", F.greatest(F.col("_run"), F.col("_carry"))["value"]))
    return result.drop("_k", "_b", "_side", "_v", "_tv", "_run", "_carry")
