"""Running user logic over each key's records in order, with keyed state and timers.

Spark's ``transformWithState`` is the stateful operator, on rows or on data frames; this
module only adds the record order. :func:`stateful_process` hands a processor each key's rows of a
micro-batch sorted by the order columns. A batch DataFrame is run as a stream that ends:
its rows are stored in slices of time, each slice is a micro-batch, and a clock record
after the last one lets every timer fire.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues,
)

from keyline.session import JOB_CONF, checkpoint_dir

DEFAULT_ORDER = ("ts_ms", "topic_partition", "topic_offset")
#: Rows of a batch in one micro-batch. A key's rows of a micro-batch are sorted in memory.
SLICE_ROWS = 5_000_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_END = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


class InOrder(StatefulProcessor):
    """Wrap a processor so that each call sees the key's rows in order."""

    def __init__(self, inner: StatefulProcessor, order: list[str]):
        self.inner = inner
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.inner.init(handle)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        frames = [pdf for pdf in rows if len(pdf)]
        if frames:
            pdf = pd.concat(frames, ignore_index=True)
            order = [c for c in self.order if c in pdf.columns]
            pdf = pdf.sort_values(order, kind="mergesort") if order else pdf
            yield from self.inner.handleInputRows(key, iter([pdf]), timerValues)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.inner.handleExpiredTimer(key, timerValues, expiredTimerInfo)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues: TimerValues) -> None:
        self.inner.handleInitialState(key, initialState, timerValues)

    def close(self) -> None:
        self.inner.close()


class RowsInOrder(InOrder):
    """The same for a processor that takes and gives rows."""

    def handleInputRows(self, key, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        def place(row: Row) -> list[tuple]:
            return [(row[c] is None, row[c]) for c in self.order]

        return self.inner.handleInputRows(key, iter(sorted(rows, key=place)), timerValues)


def stateful_process(df: DataFrame, key: str | list[str], processor: StatefulProcessor,
                     output_schema: T.StructType | str, time_mode: str = "EventTime",
                     order: tuple[str, ...] = DEFAULT_ORDER, output_mode: str = "Append",
                     initial_state=None, slice_rows: int = SLICE_ROWS, as_rows: bool = False) -> DataFrame:
    """Run ``processor`` over each key's records in ``order``; works on streams and batches.

    The processor may keep any keyed state, register timers and emit any
    number of rows with any columns of ``output_schema`` (so it can re-key).
    It takes and gives data frames or, with ``as_rows``, single rows, which is several
    times faster where most keys have few records.
    On a batch, ``order`` starts with the event time in epoch milliseconds, and the
    result is computed when this is called.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def run(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(*keys)
        run_keyed, ordered = ((groups.transformWithState, RowsInOrder) if as_rows
                              else (groups.transformWithStateInPandas, InOrder))
        return run_keyed(ordered(processor, [c for c in order if c in rows.columns]), output_schema, output_mode,
                         time_mode, initialState=initial_state)

    return run(df) if df.isStreaming else _as_stream(df, run, output_schema, order[0], slice_rows)


def _as_stream(df: DataFrame, run, output_schema: T.StructType | str, time: str, slice_rows: int) -> DataFrame:
    """Feed a batch to a streaming query slice by slice of its time, then let its clock run out."""
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4()}"
    df.withColumn("_clock", F.timestamp_millis(time)).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    slices = max(1, -(-rows.count() // slice_rows))
    bounds = rows.approxQuantile(time, [k / slices for k in range(1, slices)], 0.01) if slices > 1 else []
    end = spark.range(1).select(*[(F.lit(_END) if f.name == "_clock" else F.lit(None)).cast(f.dataType).alias(f.name)
                                  for f in rows.schema.fields])
    spark.conf.set(_STATE_STORE, JOB_CONF[_STATE_STORE])
    rows.limit(0).write.parquet(f"{folder}/input")  # a stream needs its folder
    stream = spark.readStream.schema(rows.schema).parquet(f"{folder}/input").withWatermark("_clock", "0 seconds")
    # Without the clock among its columns, no row counts as late.
    result = run(stream.where(F.col("_clock") < F.lit(_END)).drop("_clock"))
    for low, high in zip([None, *bounds], [*bounds, None]):
        part = rows.where((F.lit(True) if low is None else F.col(time) > low) & (F.lit(True) if high is None else F.col(time) <= high))
        (part if high is not None else part.unionByName(end)).write.mode("append").parquet(f"{folder}/input")
        query = (result.writeStream.format("parquet").option("path", f"{folder}/output")
                 .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.schema(output_schema).parquet(f"{folder}/output")
