"""Jobs on the delayed release: its store as a log, its delay as a choice, its published records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.conform import conform, from_tree
from keyline.operators.ranking import running_count
from keyline.plans.common import AUDIT_MOMENT, hour_start
from keyline.plans.leads import (
    ONE_DAY_SECONDS, RELEASE_DELAY_SECONDS, REQUEST_FIELDS, leads_scheduled, matched_requests, publish_released, schedule,
)
from keyline.session import checkpoint_dir

DAY_SECONDS = 86_400
_DETAILS = T.StructType([T.StructField("name", T.StringType()), T.StructField("telephoneNumber", T.StringType())])


def _request_type(time: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("userId", T.StringType()), T.StructField("quotesNumber", T.IntegerType()),
        T.StructField("reference", T.StringType()), T.StructField("contactDetails", _DETAILS),
        T.StructField("deduplicatedNumber", T.IntegerType()), T.StructField("scheduledAt", time),
        T.StructField("forwarded", T.BooleanType())])


#: What a published contact request holds, and its JSON, which has the time as epoch milliseconds.
REQUEST_TYPE, PUBLISHED_TYPE = _request_type(T.TimestampType()), _request_type(T.LongType())


def request_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the delayed-release store, numbered per user, with the stored request after it.

    A user's first request is stored unsent, each later one raises its counter, and the release
    marks it as sent. The last change up to any moment is the store at that moment, so a job that
    restores it releases the rest as if it had never stopped.
    """
    matched = matched_requests(spark, data_dir)
    held = schedule(matched, RELEASE_DELAY_SECONDS).select(
        "userId", *REQUEST_FIELDS, "scheduledAt", "released_at", "before_release")
    order = [F.col("ts"), F.col("topic_partition"), F.col("topic_offset")]
    requests = running_count(matched.select("userId", "ts", "topic_partition", "topic_offset"), ["userId"], order,
                             F.date_trunc("minute", "ts"), name="requests").select("userId", "ts", "requests")
    # A request at the time of the release comes after it.
    forwarded = F.col("ts") >= F.col("released_at")
    counted = requests.join(held, "userId").withColumns(
        {"forwarded": forwarded, "change_no": F.col("requests") + forwarded.cast("bigint")})
    sent = held.withColumns({"ts": F.col("released_at"), "requests": F.col("before_release"), "forwarded": F.lit(True),
                             "change_no": F.col("before_release") + 1})
    changes = counted.unionByName(sent).withColumn("deduplicatedNumber", (F.col("requests") - 1).cast("int"))
    return publish_released(changes.withColumn("released_at", F.col("ts")), "change_no").select(
        "record_key", "change_no", "ts", "payload")


def release_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicates collected, and users with any, for each release delay that collects more than a shorter one.

    A request that comes k whole seconds after its user's first one is counted from a delay of k
    seconds on. So requests are counted once by k, and running sums answer for all delays.
    """
    second = F.floor(F.unix_micros("ts") / 1_000_000)
    per_second = matched_requests(spark, data_dir).groupBy("userId", second.alias("second")).agg(F.count("*").alias("n"))
    of_user = Window.partitionBy("userId")
    later = (per_second.withColumn("delay_seconds", F.col("second") - F.min("second").over(of_user))
             .withColumn("n", F.col("n") - (F.col("delay_seconds") == 0).cast("int"))
             # A user counts from the delay that collects the first duplicate.
             .withColumn("soonest", F.min(F.when(F.col("n") > 0, F.col("delay_seconds"))).over(of_user)))
    checkpoint_dir(spark)
    # One row a delay, stored since it is read twice.
    steps = (later.groupBy("delay_seconds").agg(F.sum("n").alias("duplicates"), F.count_if(F.col("delay_seconds") == F.col("soonest")).alias("users"))
             .where("duplicates > 0 or delay_seconds = 0").withColumn("day", F.floor(F.col("delay_seconds") / DAY_SECONDS)).checkpoint())
    # The sums run within days of delay; what the days before add is one row a day.
    days = steps.groupBy("day").agg(F.sum("duplicates").alias("_d"), F.sum("users").alias("_u"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_d", "_u")])
    within = Window.partitionBy("day").orderBy("delay_seconds")
    return steps.join(days, "day").select(
        "delay_seconds", (F.sum("duplicates").over(within) + F.col("_d")).cast("bigint").alias("duplicates"),
        (F.sum("users").over(within) + F.col("_u")).cast("bigint").alias("users"))


def read_requests(records: DataFrame) -> DataFrame:
    """Published contact requests read back from their JSON: ``record_key`` and the fields of the request.

    A record that is no contact request has nulls in all fields.
    """
    read = records.select("record_key", from_tree(F.try_parse_json("payload"), PUBLISHED_TYPE).alias("request"))
    fields = read.select("record_key", "request.*").withColumn("scheduledAt", F.timestamp_millis("scheduledAt"))
    return conform(fields, T.StructType([read.schema["record_key"], *REQUEST_TYPE]))


def compare_requests(published: DataFrame, released: DataFrame) -> DataFrame:
    """Published records read back, with ``matches``: whether the released request of that key is the same."""
    read = read_requests(published)
    fields = read.columns[1:]
    sent = released.select("record_key", F.struct(
        *[F.timestamp_millis(F.unix_millis(c)).alias(c) if c == "scheduledAt" else F.col(c) for c in fields]).alias("sent"))
    same = F.lit(True)
    for field in fields:
        same = same & F.col(field).eqNullSafe(F.col("sent")[field])
    return read.join(sent, "record_key", "left").select(*read.columns, (F.col("sent").isNotNull() & same).alias("matches"))


def unpublished_requests(published: DataFrame, released: DataFrame) -> DataFrame:
    """Released requests that no published record stands for."""
    return released.join(published.select("record_key"), "record_key", "left_anti")


def contact_requests_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published contact request read back from its record and compared with the released one."""
    released = leads_scheduled(spark, data_dir)
    return compare_requests(publish_released(released), released)


def release_forecast(spark: SparkSession, data_dir: str, as_of: str = AUDIT_MOMENT) -> DataFrame:
    """Held requests that the one-day release will send in each coming hour, as seen at ``as_of``.

    For a running job, :func:`keyline.streaming.state.held_requests` lists the same users.
    """
    held = schedule(matched_requests(spark, data_dir), ONE_DAY_SECONDS, as_of=as_of)
    moment = F.lit(as_of).cast("timestamp")
    waiting = held.where((F.col("first_ts") <= moment) & (F.col("released_at") > moment))
    return waiting.groupBy(hour_start(F.col("released_at")).alias("hour_start")).agg(
        F.count("*").alias("requests"), F.sum(F.col("upto_as_of") - 1).cast("bigint").alias("duplicates"))
