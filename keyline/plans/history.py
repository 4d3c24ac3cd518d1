"""Contact jobs over time: when each set of details was valid, and the erasure of deleted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.history import valid_periods
from keyline.plans.contacts import CONTACT_FIELDS, classified_contacts, contact_decode
from keyline.plans.leads import contact_details, encode_requests, live_lookup
from keyline.plans.quotes import quote_decode
from keyline.sources.folders import is_complete, subfolders
from keyline.sources.topics import RECORD_ID


def periods_of(versions: DataFrame) -> DataFrame:
    """Periods of decoded contact versions."""
    details = F.when(~F.col("deleted"), F.struct(*CONTACT_FIELDS))
    found = valid_periods(versions, "record_key", "ts", F.struct(*RECORD_ID), details)
    return found.select("record_key", *[F.col("value")[c].alias(c) for c in CONTACT_FIELDS], "valid_from", "valid_to")


def contact_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period in which each set of contact details was valid."""
    return periods_of(contact_decode(spark, data_dir))


def extend_contact_history(spark: SparkSession, data_dir: str, path: str) -> int:
    """Bring the stored history table at ``path`` up to date with the contact changelog.

    Only contacts with new records are worked out again; the others stay as they are stored.
    Each run adds a folder and changes none, and counts once its last file is written, so a
    crash leaves the table as it was. Returns how many contacts were written.
    """
    versions = contact_decode(spark, data_dir)
    records = classified_contacts(spark, data_dir).select("topic_partition", "topic_offset", "record_key")
    marks = _finished(spark, path)
    if marks:
        seen = (spark.read.parquet(*[f"{path}/marks/{run}" for run in marks]).groupBy("topic_partition")
                .agg(F.max("last_offset").alias("last_offset")))
        fresh = records.join(seen, "topic_partition", "left").where("last_offset is null or topic_offset > last_offset")
    else:
        fresh = records
    # The marks are taken before the periods, so records that come meanwhile are read again next time.
    ends = fresh.groupBy("topic_partition").agg(F.max("topic_offset").alias("last_offset")).collect()
    if not ends:
        return 0
    keys = fresh.select("record_key").distinct()
    run = f"run={len(subfolders(spark, f'{path}/periods')):08d}"
    # A contact whose periods have all gone is stored without dates, to replace the older ones.
    changed = periods_of(versions.join(keys, "record_key", "left_semi"))
    keys.join(changed, "record_key", "left").write.parquet(f"{path}/periods/{run}")
    spark.createDataFrame(ends, "topic_partition int, last_offset long").coalesce(1).write.parquet(f"{path}/marks/{run}")
    return spark.read.parquet(f"{path}/periods/{run}").select("record_key").distinct().count()


def _finished(spark: SparkSession, path: str) -> list[str]:
    return [run for run in subfolders(spark, f"{path}/marks") if is_complete(spark, f"{path}/marks/{run}")]


def read_contact_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history table: each contact's periods from the last finished run that wrote it."""
    runs = _finished(spark, path)
    stored = spark.read.option("basePath", f"{path}/periods").parquet(*[f"{path}/periods/{run}" for run in runs])
    last = stored.groupBy("record_key").agg(F.max("run").alias("run"))
    return (stored.join(last, ["record_key", "run"]).where("valid_from is not null")
            .select("record_key", *CONTACT_FIELDS, "valid_from", "valid_to"))


def contact_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests of the live join, without the details of contacts that were deleted afterwards.

    A contact that was created again stays erased from what was published before.
    """
    versions = contact_decode(spark, data_dir)
    live = live_lookup(quote_decode(spark, data_dir), versions).where(~F.col("current.deleted"))
    deletes = versions.where("deleted").groupBy(F.col("record_key").alias("_deleted")).agg(
        F.max("topic_offset").alias("_last"))
    judged = live.join(deletes, F.col("userId") == F.col("_deleted"), "left").withColumn(
        "erased", F.coalesce(F.col("_last") > F.col("current.topic_offset"), F.lit(False)))
    details = contact_details("current.name", "current.telephoneNumber")
    return judged.select("topic_partition", "topic_offset", "record_key", F.col("current.id").alias("userId"),
                         "quotesNumber", "reference", F.when(~F.col("erased"), details).alias("contactDetails"), "erased")


def write_without_erased(spark: SparkSession, data_dir: str, requests: str, path: str) -> int:
    """Copy a folder of published contact requests to ``path`` without the erased details.

    The copy has the same records. Those of erased contacts are encoded anew without
    ``contactDetails``, the others keep their payload. Afterwards the old folder can be
    replaced by the copy; deleting it is left to its owner. Returns the number of records erased.
    """
    members = [F.col(c) for c in ["userId", "quotesNumber", "reference", "contactDetails"]]
    erased = encode_requests(contact_erasure(spark, data_dir).where("erased"), members)
    stored = spark.read.parquet(requests)
    copy = (stored.join(erased.select(*RECORD_ID, F.col("payload").alias("_without")), RECORD_ID, "left")
            .withColumn("payload", F.coalesce("_without", "payload")))
    copy.select(*stored.columns).write.parquet(path)
    before, after = stored.select(*RECORD_ID, F.col("payload").alias("_old")), spark.read.parquet(path)
    return after.join(before, RECORD_ID).where("payload <> _old").count()
