"""Corrections: contact details that changed after a user's contact request was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.joins import asof_lookup
from keyline.operators.ranking import running_count
from keyline.plans.arrivals import present_contacts
from keyline.plans.contacts import contact_decode
from keyline.plans.leads import contact_details, encode_requests, live_lookup
from keyline.plans.quotes import quote_decode
from keyline.session import checkpoint_dir
from keyline.sources.folders import exists
from keyline.sources.topics import as_changelog, write_topic


def request_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each change of a user's contact details after their first contact request.

    Every request carries the details current at its time and every change is sent, so the
    details last sent are always those that the contact had before. A delete sends nothing; a
    contact created again with the same details does not either.
    """
    checkpoint_dir(spark)
    # Each step is read several times by the next one, so it is stored; else the decoding would run dozens of times.
    quotes = quote_decode(spark, data_dir).select("userId", "ts", "topic_partition", "topic_offset").checkpoint()
    versions = contact_decode(spark, data_dir).checkpoint()
    requests = live_lookup(quotes, versions).where(~F.col("current.deleted")).drop("current").checkpoint()
    numbered = running_count(requests, ["userId"], [F.col("ts"), F.col("topic_partition"), F.col("topic_offset")],
                             F.date_trunc("minute", "ts"), name="requests")
    states = present_contacts(versions).select(
        "userId", "ts", F.col("current.topic_offset").alias("contact_offset"),
        contact_details("current.name", "current.telephoneNumber").alias("contactDetails"),
        (F.col("ts") - F.expr("INTERVAL '0.000001' SECOND")).alias("_before")).checkpoint()
    changed = (asof_lookup(states, states, "userId", "_before", "userId", "ts", rank=F.col("ts"),
                           payload=F.col("contactDetails"))
               .withColumnRenamed("current", "previousDetails")
               .where(F.col("previousDetails").isNotNull() & ~F.col("contactDetails").eqNullSafe(F.col("previousDetails")))
               .checkpoint())
    told = asof_lookup(changed, numbered, "userId", "_before", "userId", "ts", rank=F.col("requests"),
                       payload=F.col("requests")).where(F.col("current").isNotNull())
    return told.select(F.col("userId").alias("record_key"), "ts", "contact_offset", "contactDetails",
                       "previousDetails", F.col("current").alias("requests"))


def send_corrections(spark: SparkSession, data_dir: str, path: str) -> None:
    """Append the corrections that are not yet in the topic folder ``path``, as JSON records keyed by user.

    What was sent is read from the folder itself, so a run after a crash sends the rest and
    nothing twice.
    """
    members = [F.col("record_key").alias("userId"), F.col("contactDetails"), F.col("previousDetails")]
    due = encode_requests(request_corrections(spark, data_dir), members).select("record_key", "ts", "payload")
    if exists(spark, path):
        sent = spark.read.schema("record_key string, ts timestamp").parquet(path)
        due = due.join(sent, ["record_key", "ts"], "left_anti")
    write_topic(as_changelog(due, "ts"), path)
