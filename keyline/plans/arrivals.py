"""Lead jobs in which a quote meets a changing contact table: by order of arrival, or once the contact comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.conform import present_values
from keyline.operators.decode import QUOTE_COLUMNS, accepted, classify_contacts, classify_quotes, contact_versions
from keyline.operators.joins import asof_lookup, next_lookup
from keyline.operators.ranking import running_max
from keyline.plans.common import ensure_json_settings, millis_between
from keyline.plans.contacts import contact_decode
from keyline.plans.leads import contact_details, live_lookup
from keyline.plans.quotes import OFFSET_BLOCK, quote_decode
from keyline.sources.topics import CONTACT_CHANGELOG, QUOTE_EVENTS, distinct_records, read_table


def by_arrival(records: DataFrame) -> DataFrame:
    """Records with ``ts`` moved to when they arrived.

    A partition hands out its records by offset, so none arrives before those in
    front of it: its arrival is the latest producer time up to its offset.
    """
    return running_max(records, ["topic_partition"], "topic_offset", "ts",
                       F.floor(F.col("topic_offset") / F.lit(OFFSET_BLOCK)), "ts")


def leads_enriched_live_stream_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes enriched with the contact version that had arrived before them.

    Unlike :func:`keyline.plans.leads.leads_enriched_live`, which goes by producer
    time, this is what a running join gives when records come late.
    """
    ensure_json_settings(spark)
    quotes = accepted(classify_quotes(by_arrival(distinct_records(read_table(spark, data_dir, QUOTE_EVENTS)))),
                      QUOTE_COLUMNS)
    versions = contact_versions(classify_contacts(by_arrival(distinct_records(
        read_table(spark, data_dir, CONTACT_CHANGELOG)))))
    looked = asof_lookup(quotes, versions, "userId", "ts", "record_key", "ts",
                         rank=F.struct("ts", "topic_partition", "topic_offset"),
                         payload=F.struct("deleted", "id", "name", "telephoneNumber", "topic_offset"))
    return looked.where(~F.col("current.deleted")).select(
        "topic_partition", "topic_offset", "record_key", F.col("current.id").alias("userId"), "quotesNumber",
        "reference", contact_details("current.name", "current.telephoneNumber").alias("contactDetails"),
        F.col("current.topic_offset").alias("contact_offset"), F.col("ts").alias("arrived_at"))


def present_contacts(versions: DataFrame) -> DataFrame:
    """The contact table after each moment at which a user's record was written: ``userId, ts, current``.

    Moments at which the contact is deleted are left out.
    """
    moments = versions.select(F.col("record_key").alias("userId"), "ts").distinct()
    return live_lookup(moments, versions).where(~F.col("current.deleted"))


def leads_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that the live join loses: quotes without a contact, matched once it exists.

    Each waits for the next moment at which the user's contact is there, however long, and
    takes the version current then. Quotes whose contact never comes give no row.
    """
    quotes, versions = quote_decode(spark, data_dir), contact_decode(spark, data_dir)
    missed = (live_lookup(quotes, versions).where(F.col("current").isNull() | F.col("current.deleted"))
              .drop("current"))
    found = next_lookup(missed, present_contacts(versions).select(F.col("userId").alias("user"), F.col("ts").alias("at"), "current"),
                        "userId", "ts", "user", "at", payload=F.struct("at", "current"))
    contact = F.col("following.current")
    request = F.struct(
        "topic_partition", "topic_offset", "record_key", contact["id"].alias("userId"), "quotesNumber", "reference",
        F.struct(contact["name"].alias("name"), contact["telephoneNumber"].alias("telephoneNumber"))
        .alias("contactDetails"),
        contact["topic_offset"].alias("contact_offset"), F.col("following.at").alias("matched_at"),
        millis_between(F.col("following.at"), F.col("ts")).alias("waited_ms"))
    return present_values(found.select(F.when(F.col("following").isNotNull(), request).alias("request")), "request")
