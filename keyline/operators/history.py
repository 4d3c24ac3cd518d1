"""Histories: the periods in which each value of a key was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.operators.joins import asof_lookup, next_lookup


def valid_periods(versions: DataFrame, key: str, ts: str, order: Column, value: Column) -> DataFrame:
    """``key, value, valid_from, valid_to`` for each stretch of versions with the same value.

    ``value`` is a struct, or null where a version deletes the key. Of versions at the same
    time only the last by ``order`` counts. ``valid_to`` is when another value or a delete
    follows, null if neither does. The version before and the change after are looked up by
    time, so a key with very many versions is spread over tasks.
    """
    moment = F.expr("INTERVAL '0.000001' SECOND")
    states = versions.groupBy(F.col(key).alias("_key"), F.col(ts).alias("_ts")).agg(
        F.max_by(F.struct(value.alias("value")), order).alias("_state"))
    looked = asof_lookup(states.withColumn("_before", F.col("_ts") - moment), states, "_key", "_before", "_key", "_ts",
                         rank=F.col("_ts"), payload=F.col("_state"))
    changes = looked.where(~F.col("_state.value").eqNullSafe(F.col("current.value"))).select("_key", "_ts", "_state")
    begun = changes.where(F.col("_state.value").isNotNull()).withColumn("_after", F.col("_ts") + moment)
    ended = next_lookup(begun, changes, "_key", "_after", "_key", "_ts", payload=F.col("_ts"))
    return ended.select(F.col("_key").alias(key), F.col("_state.value").alias("value"), F.col("_ts").alias("valid_from"),
                        F.col("following").alias("valid_to"))
