"""The generic keyed-process hook, on batches and streams."""

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from keyline.plans import leads
from keyline.streaming.stateful import stateful_process
from tests.compare import diff, spark_rows
from tests.builders import at


def test_release_logic_through_the_hook_equals_the_release_job(spark, data_dir):
    got = spark_rows(leads.stateful_process(spark, data_dir))
    expected = spark_rows(leads.leads_scheduled(spark, data_dir))
    assert got == expected, diff(got, expected)


class GapAlert(StatefulProcessor):
    """Made-up user logic: per key, emit a row under a new key when a record
    follows the previous one by more than a minute, and a timer row one minute
    after the last record."""

    def init(self, handle):
        self.handle = handle
        self.last = handle.getValueState("last", "ms long")

    def handleInputRows(self, key, rows, timerValues):
        out = []
        for pdf in rows:
            for ms in pdf["ts_ms"]:
                if self.last.exists():
                    prev = self.last.get()[0]
                    if ms - prev > 60_000:
                        out.append((f"gap:{key[0]}", int(ms - prev)))
                    self.handle.deleteTimer(prev + 60_000)
                self.last.update((int(ms),))
                self.handle.registerTimer(int(ms) + 60_000)
        if out:
            yield pd.DataFrame(out, columns=["alert_key", "value"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield pd.DataFrame([(f"idle:{key[0]}", expiredTimerInfo.getExpiryTimeInMs())],
                           columns=["alert_key", "value"])

    def close(self):
        pass


def test_hook_orders_rows_and_fires_timers_on_batch(spark):
    # Rows deliberately out of order: the hook sorts each key's rows by time.
    times = [0, 200, 10, 30, 400]
    rows = [("a", int((at(t) - at(0)).total_seconds() * 1000), 0, i) for i, t in enumerate(times)]
    rows.append(("b", 5000, 0, 9))
    df = spark.createDataFrame(rows, "k string, ts_ms long, topic_partition int, topic_offset long")
    schema = T.StructType([T.StructField("alert_key", T.StringType()), T.StructField("value", T.LongType())])
    got = sorted(map(tuple, stateful_process(df, "k", GapAlert(), schema).collect()))
    assert got == sorted([("gap:a", 170_000), ("gap:a", 200_000), ("idle:a", 460_000),
                          ("idle:b", 65_000)])


class GapAlertOnRows(GapAlert):
    """The same made-up logic on single rows instead of data frames."""

    def handleInputRows(self, key, rows, timerValues):
        for pdf in super().handleInputRows(key, iter([pd.DataFrame([r.asDict() for r in rows])]), timerValues):
            yield from (Row(**r) for r in pdf.to_dict("records"))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield Row(alert_key=f"idle:{key[0]}", value=expiredTimerInfo.getExpiryTimeInMs())


def test_hook_hands_single_rows_in_order_to_a_processor_of_rows(spark):
    rows = [("a", ms, 0, at) for at, ms in enumerate([0, 200_000, 10_000, 30_000, 400_000])] + [("b", 5000, None, 9), ("b", 5000, 1, 3)]
    df = spark.createDataFrame(rows, "k string, ts_ms long, topic_partition int, topic_offset long")
    got = stateful_process(df, "k", GapAlertOnRows(), "alert_key string, value long", as_rows=True)
    assert sorted(map(tuple, got.collect())) == [("gap:a", 170_000), ("gap:a", 200_000), ("idle:a", 460_000), ("idle:b", 65_000)]
