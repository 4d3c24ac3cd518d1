"""Reading the keyed state of a streaming query as a table.

The state store of a checkpoint can be read in batch with the ``statestore``
data source, for lookups by key or full scans, without stopping the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def state_table(spark: SparkSession, checkpoint: str, state_var: str | None = None,
                operator_id: int = 0) -> DataFrame:
    """Rows of ``key``, ``value`` (and ``partition_id``) from a query's state store.

    ``state_var`` names the state variable of a ``transformWithState``
    processor (for example ``count`` or ``held``); leave it out for the state
    of a streaming aggregation.
    """
    spark.streams.active  # the state store coordinator lives with the stream manager
    reader = spark.read.format("statestore").option("operatorId", str(operator_id))
    if state_var:
        reader = reader.option("stateVarName", state_var)
    return reader.load(checkpoint)


def pending_timers(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """Timers that the keys of a running query wait for: ``key, fires_at``."""
    spark.streams.active
    timers = (spark.read.format("statestore").option("operatorId", str(operator_id))
              .option("readRegisteredTimers", "true").load(checkpoint))
    return timers.select("key", F.timestamp_millis("expiration_timestamp_ms").alias("fires_at"))


def state_changes(spark: SparkSession, checkpoint: str, state_var: str, first_batch: int = 0,
                  operator_id: int = 0) -> DataFrame:
    """Changes of a query's keyed state from a micro-batch on: ``batch_id, change_type, key, value``."""
    spark.streams.active
    return (spark.read.format("statestore").option("operatorId", str(operator_id)).option("stateVarName", state_var)
            .option("readChangeFeed", "true").option("changeStartBatchId", str(first_batch)).load(checkpoint))


def held_requests(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """Users whose request a running delayed release still holds: ``userId, waiting, released_at``.

    ``checkpoint`` is that of the release query. The query goes on meanwhile.
    """
    held = state_table(spark, checkpoint, "held", operator_id).select("value.*")
    timers = pending_timers(spark, checkpoint, operator_id).select(F.col("key.userId").alias("userId"),
                                                                   F.col("fires_at").alias("released_at"))
    return held.where("not forwarded").join(timers, "userId").select(
        "userId", F.col("before").cast("int").alias("waiting"), "released_at")
