"""Marketing jobs: which campaigns bring quotes and users, and how often users come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.decode import QUOTE_COLUMNS, accepted, classify_quotes
from keyline.plans.common import ensure_json_settings
from keyline.plans.contacts import contact_decode, contact_table
from keyline.plans.leads import live_lookup
from keyline.plans.quotes import quote_decode
from keyline.sources.topics import QUOTE_EVENTS, distinct_records, read_table, seq_col

#: Payload members that name where a quote came from, with the member that holds each.
ORIGIN = {"campaign": "meta", "channel": None}
# A visit ends when the user sends nothing for this long.
VISIT_PAUSE_MICROS = 30 * 60 * 1_000_000


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, contact requests and users per campaign and channel; null stands for none named.

    A user with a request counts once: for the first request that names a campaign, else for the
    first one. Quotes are counted per user and origin before contacts are looked up, so a very
    busy user is one row per origin there.
    """
    ensure_json_settings(spark)
    records = distinct_records(read_table(spark, data_dir, QUOTE_EVENTS).where(F.col("payload").isNotNull()))
    quotes = accepted(classify_quotes(records, labels=ORIGIN), [*QUOTE_COLUMNS, *ORIGIN])
    known = contact_table(spark, data_dir).select(F.col("record_key").alias("_contact"))
    per_user = (quotes.withColumn("channel", F.trim(F.lower("channel"))).groupBy("userId", *ORIGIN)
                .agg(F.count("*").alias("quotes"), F.min(seq_col()).alias("_first"))
                .join(known, F.col("userId") == F.col("_contact"), "left"))
    matched = F.col("_contact").isNotNull()
    counted = per_user.select(*ORIGIN, "quotes", F.when(matched, F.col("quotes")).otherwise(0).alias("requests"),
                              F.lit(0).alias("users"))
    credited = (per_user.where(matched).groupBy("userId").agg(
        F.min_by(F.struct(*ORIGIN), F.struct(F.col("campaign").isNull(), "_first")).alias("_origin"))
        .select("_origin.*", F.lit(0).alias("quotes"), F.lit(0).alias("requests"), F.lit(1).alias("users")))
    return counted.unionByName(credited).groupBy(*ORIGIN).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("quotes", "requests", "users")])


def quote_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's quotes grouped into visits: a pause of 30 minutes or more begins a new one.

    Quotes in the same half hour of the clock always belong together, so the pauses are looked
    for between half hours and a very busy user has few rows to put in order.
    """
    half_hour = F.floor(F.unix_micros("ts") / F.lit(VISIT_PAUSE_MICROS))
    quotes = quote_decode(spark, data_dir).where(F.col("userId").isNotNull())
    times = quotes.groupBy("userId", half_hour.alias("_half_hour")).agg(
        F.min(F.unix_micros("ts")).alias("_from"), F.max(F.unix_micros("ts")).alias("_to"))
    ordered = Window.partitionBy("userId").orderBy("_half_hour")
    pause = F.col("_from") - F.lag("_to").over(ordered)
    visits = (times.withColumn("_new", F.coalesce(pause >= VISIT_PAUSE_MICROS, F.lit(True)).cast("int"))
              .select("userId", "_half_hour", F.sum("_new").over(ordered).alias("visit_no")))
    looked = live_lookup(quotes, contact_decode(spark, data_dir)).withColumn("_half_hour", half_hour)
    requested = F.coalesce(~F.col("current.deleted"), F.lit(False)).cast("int")
    return looked.join(visits, ["userId", "_half_hour"]).groupBy("userId", "visit_no").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("quotes"),
        F.count_distinct("eventId").alias("events"), F.sum("quotesNumber").alias("quotes_number"),
        F.sum(requested).alias("requests"))
