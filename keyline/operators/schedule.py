"""Delayed, exactly-once release of the first request per key.

Semantics of the release: the first request of a key (by ``order``) sets the
deadline ``scheduledAt = first ts + delay``. Due checks run on ticks at every
whole multiple of ``tick`` since the epoch; a request is released at the first
tick strictly after its deadline, once ever. Later requests only raise the
counter and never move the deadline. The released record carries the number of
the key's other requests seen before the releasing tick.

The batch form below computes this without replaying ticks. Requests are first
reduced per (key, tick bucket) -- one row per key and second -- so a key that
owns a third of all requests is already small when it reaches the per-key
stage; the counts before the release tick are then sums over those buckets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def release_tick(deadline: Column, tick_seconds: int) -> Column:
    """First tick strictly after ``deadline``."""
    tick = tick_seconds * 1_000_000
    return F.timestamp_micros((F.floor(_micros(deadline) / F.lit(tick)) + 1) * F.lit(tick))


def with_deadline(df: DataFrame, clock: Column, delay_seconds: int,
                  name: str = "scheduledAt") -> DataFrame:
    """Stamp each row with a due time: ``clock`` (a record time or the wall clock) plus a delay."""
    return df.withColumn(name, clock + F.make_dt_interval(secs=F.lit(delay_seconds)))


def is_due(forwarded: Column, scheduled_at: Column, now: Column) -> Column:
    """Unsent and strictly past its deadline; a missing deadline is never due."""
    return ~forwarded & F.coalesce(scheduled_at < now, F.lit(False))


def release_due(store: DataFrame, now: datetime | str | Column,
                forwarded: str = "forwarded", scheduled_at: str = "scheduledAt") -> DataFrame:
    """Mark the due rows of a request store: ``due`` and ``next_forwarded``.

    Rows with ``due`` true are the release; ``next_forwarded`` is the store
    after the release (the upsert of the released rows as sent).
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    due = is_due(F.col(forwarded), F.col(scheduled_at), now_col)
    return store.withColumn("due", due).withColumn("next_forwarded", F.col(forwarded) | F.col("due"))


def delayed_release(requests: DataFrame, key: str, ts: str, order: Column,
                    payload_cols: list[str], delay_seconds: int, tick_seconds: int = 1,
                    restored: DataFrame | None = None, restart: datetime | str | None = None,
                    as_of: datetime | str | None = None) -> DataFrame:
    """Per key: the held first request, its deadline and releasing tick, and counts.

    Output columns: ``key``, the first request's ``payload_cols``, ``first_ts``,
    ``scheduledAt``, ``released_at`` (null if never released), ``total``
    (requests of the key), ``before_release`` (requests with ts before
    ``released_at``), ``restored`` and ``restored_counter``; with ``as_of``
    also ``upto_as_of`` (requests with ts at or before ``as_of``).

    ``restored`` is a store recovered from a changelog, with columns ``key``,
    ``payload_cols``, ``deduplicatedNumber``, ``scheduledAt`` and ``forwarded``.
    A restored key is never scheduled anew: it keeps its payload and deadline,
    is released at the first tick at or after ``restart`` that is strictly
    after its deadline unless it was already sent, and its requests only raise
    its counter.

    The plan is one pass: requests are reduced per (key, tick), restored keys
    join as marker rows, a window per key finds the first request and the
    releasing tick, and a per-key aggregate (on the same partitioning) sums
    the tick counts before that tick.
    """
    tick = tick_seconds * 1_000_000
    bucket = F.floor(_micros(F.col(ts)) / F.lit(tick)).cast("bigint")
    first_struct = F.struct(order.alias("_o"), F.col(ts).alias("_ts"),
                            *[F.col(c).alias(c) for c in payload_cols])
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else None
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(first_struct).alias("_first")]
    aggs.append((F.count_if(F.col(ts) <= as_of_col) if as_of is not None
                 else F.lit(0).cast("bigint")).alias("_n_asof"))
    per_tick = (requests.where(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("_key"), bucket.alias("_b")).agg(*aggs))

    if restored is not None:
        state = F.struct(*[F.col(c) for c in payload_cols], "deduplicatedNumber",
                         "scheduledAt", "forwarded")
        markers = restored.select(
            F.col(key).alias("_key"), F.lit(None).cast("bigint").alias("_b"),
            F.lit(0).cast("bigint").alias("_n"),
            F.lit(None).cast(per_tick.schema["_first"].dataType).alias("_first"),
            F.lit(0).cast("bigint").alias("_n_asof"), state.alias("_r"))
        rows = per_tick.withColumn("_r", F.lit(None).cast(markers.schema["_r"].dataType)) \
            .unionByName(markers)
    else:
        rows = per_tick.withColumn("_r", F.lit(None))

    per_key = Window.partitionBy("_key")
    rows = rows.withColumn("_kfirst", F.min("_first").over(per_key)) \
        .withColumn("_kr", F.max("_r").over(per_key))
    new_deadline = F.col("_kfirst._ts") + F.make_dt_interval(secs=F.lit(delay_seconds))
    is_restored = F.col("_kr").isNotNull()
    if restored is not None:
        restart_tick = F.timestamp_micros(
            F.ceil(_micros(F.lit(restart).cast("timestamp")) / F.lit(tick)) * F.lit(tick))
        restored_release = F.when(
            ~F.col("_kr.forwarded") & F.col("_kr.scheduledAt").isNotNull(),
            F.greatest(restart_tick, release_tick(F.col("_kr.scheduledAt"), tick_seconds)))
        deadline = F.when(is_restored, F.col("_kr.scheduledAt")).otherwise(new_deadline)
        released = F.when(is_restored, restored_release) \
            .otherwise(release_tick(new_deadline, tick_seconds))
        counter = F.coalesce(F.col("_kr.deduplicatedNumber").cast("bigint"), F.lit(0).cast("bigint"))
    else:
        deadline = new_deadline
        released = release_tick(new_deadline, tick_seconds)
        counter = F.lit(0).cast("bigint")
    rows = rows.withColumn("_deadline", deadline).withColumn("_released", released)
    release_bucket = F.floor(_micros(F.col("_released")) / F.lit(tick))
    before = F.when(F.col("_released").isNull() | (F.col("_b") < release_bucket), F.col("_n")) \
        .otherwise(0)
    out = rows.groupBy("_key").agg(
        F.first("_kfirst").alias("_kfirst"), F.first("_kr").alias("_kr"),
        F.first("_deadline").alias("scheduledAt"), F.first("_released").alias("released_at"),
        F.sum("_n").cast("bigint").alias("total"),
        F.sum(before).cast("bigint").alias("before_release"),
        F.sum("_n_asof").cast("bigint").alias("upto_as_of"))
    payload = [F.when(is_restored, F.col("_kr")[c]).otherwise(F.col("_kfirst")[c]).alias(c)
               for c in payload_cols] if restored is not None else \
        [F.col("_kfirst")[c].alias(c) for c in payload_cols]
    restored_sent = F.col("_kr.forwarded") if restored is not None else F.lit(None).cast("boolean")
    cols = [F.col("_key").alias(key), *payload, F.col("_kfirst._ts").alias("first_ts"),
            "scheduledAt", "released_at", "total", "before_release",
            is_restored.alias("restored"), counter.alias("restored_counter"),
            restored_sent.alias("restored_forwarded")]
    if as_of is not None:
        cols.append("upto_as_of")
    return out.select(*cols)
