"""Encoded contact requests decode back to the rows they were made from."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.plans import leads
from tests.compare import diff, spark_rows

DETAILS = T.StructType([T.StructField("name", T.StringType()),
                        T.StructField("telephoneNumber", T.StringType())])
ENRICHED = T.StructType([T.StructField("userId", T.StringType()),
                         T.StructField("quotesNumber", T.IntegerType()),
                         T.StructField("reference", T.StringType()),
                         T.StructField("contactDetails", DETAILS)])
RELEASED = T.StructType([*ENRICHED.fields,
                         T.StructField("deduplicatedNumber", T.IntegerType()),
                         T.StructField("scheduledAt", T.LongType()),
                         T.StructField("forwarded", T.BooleanType())])


def test_request_encode_round_trip(spark, data_dir):
    encoded = leads.request_encode(spark, data_dir)
    decoded = encoded.select("topic_partition", "topic_offset", "record_key",
                             F.from_json("payload", ENRICHED).alias("r")).select(
        "topic_partition", "topic_offset", "record_key", "r.userId", "r.quotesNumber", "r.reference",
        F.coalesce("r.contactDetails", F.struct(F.lit(None).cast("string").alias("name"),
                                                F.lit(None).cast("string").alias("telephoneNumber")))
        .alias("contactDetails"))
    got, expected = spark_rows(decoded), spark_rows(leads.leads_enriched(spark, data_dir))
    assert got == expected, diff(got, expected)
    # Null members are left out rather than written as null.
    assert encoded.where(F.col("payload").contains(":null")).count() == 0


def test_released_requests_round_trip(spark, data_dir):
    published = leads.leads_scheduled_publish(spark, data_dir)
    decoded = published.select("record_key", "ts", F.from_json("payload", RELEASED).alias("r")).select(
        "record_key", "r.userId", "r.quotesNumber", "r.reference", "r.contactDetails",
        "r.deduplicatedNumber", F.timestamp_millis("r.scheduledAt").alias("scheduledAt"),
        "r.forwarded", F.col("ts").alias("released_at"))
    released = leads.leads_scheduled(spark, data_dir)
    got, expected = spark_rows(decoded), spark_rows(released)
    assert got == expected, diff(got, expected)
